SELECT * FROM load_exploit_scores QUALIFY score_date = max(score_date) OVER (PARTITION BY cve)
