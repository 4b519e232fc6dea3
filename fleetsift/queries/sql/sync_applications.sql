SELECT
    product_hash, product_id, product_name, scores.risk_level, scores.score AS risk_score,
    coalesce([t FOR t IN scores.impact_terms
        IF contains(t, 'HighVulnerabilityCVSS')][-1], '') AS cvss_flag,
    coalesce([t FOR t IN scores.impact_terms
        IF contains(t, 'HighPredictedAttackSurface')][-1], '') AS attack_surface_flag,
    coalesce([t FOR t IN scores.exploitability_notes
        IF contains(t, '#has_patch')][-1], '') AS patch_flag,
    coalesce([t FOR t IN scores.exploitability_notes
        IF contains(t, '#new_vulnerability_published')][-1], '') AS exploit_flag,
    CASE WHEN updated_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(updated_ms) END AS updated_at
FROM first_rated_applications
WHERE scores.risk_level IN ('Low', 'Medium', 'High')
