SELECT * FROM {detected_mitigated_active} WHERE event_type <> 'DetectedVulnerability'
