-- The last scanner poll of each date, and infinity for the run that sees everything.
SELECT max(run_at) AS cutoff FROM scanner_assets GROUP BY run_at::DATE
UNION ALL
SELECT TIMESTAMP 'infinity'
