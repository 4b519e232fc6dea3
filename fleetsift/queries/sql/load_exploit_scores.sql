WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS score_date
    FROM score_lines
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY score_date)
), pieces AS (
    SELECT seq, score_date,
        [regexp_replace(f, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            FOR f IN string_split(line_text, ',')] AS fields
    FROM dated
    WHERE score_date >= DATE '0001-01-01' AND NOT starts_with(line_text, '#')
)
SELECT score_date, fields[1] AS cve,
    TRY_CAST(fields[2] AS DOUBLE) AS epss, TRY_CAST(fields[3] AS DOUBLE) AS percentile
FROM pieces
WHERE len(fields) = 3 AND cve <> '' AND epss <= 1 AND percentile <= 1
    AND regexp_full_match(fields[2], '(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND regexp_full_match(fields[3], '(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
QUALIFY row_number() OVER (PARTITION BY score_date, cve ORDER BY seq) = 1
