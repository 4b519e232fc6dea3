SELECT hostname, cve_id, severity, source_detection FROM {findings}
