WITH buckets AS (
    SELECT run_at, endpoint_hash, endpoint_name, b.id AS patch_name, b.children AS facts,
        flatten([n.children FOR n IN b.children IF contains(n.name, 'externalReferenceIds')])
            AS links
    FROM (SELECT *, unnest(patch_buckets) AS b FROM patch_answer_pages)
    WHERE b.id IS NOT NULL
), picked AS (
    SELECT *,
        [n.id FOR n IN facts IF contains(n.name, 'patchReleaseDates')][-1] AS released,
        [n.id FOR n IN links IF contains(n.name, 'patchIds')][-1] AS patch,
        [n.id FOR n IN flatten([l.children FOR l IN links])
            IF contains(n.name, 'externalReferenceSourceIds')][-1] AS source
    FROM buckets
)
SELECT
    run_at, endpoint_hash, endpoint_name, patch_name,
    coalesce([n.id FOR n IN facts IF contains(n.name, 'sensitivityLevelRanks')][-1], '')
        AS severity_level,
    coalesce([n.id FOR n IN facts IF contains(n.name, 'sensitivityLevelNames')][-1], '')
        AS severity_name,
    coalesce([n.id FOR n IN facts IF contains(n.name, 'patchDescriptions')][-1], '') AS description,
    if(regexp_full_match(released, '[0-9]{13}'), epoch_ms(released::BIGINT), run_at) AS released_at,
    if(regexp_full_match(patch, '[0-9]{1,18}'), patch::BIGINT, NULL) AS patch_id,
    if(regexp_full_match(source, '[0-9]{1,18}'), source::BIGINT, NULL) AS source_id
FROM picked
