WITH documents AS (
    SELECT seq, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM attribute_pages
), entries AS (
    SELECT seq, place,
        entry -> '$.endpointAttributesEndpoint' AS endpoint,
        entry -> '$.endpointAttributesAttribute' AS attribute
    FROM documents,
        unnest(json_extract(document, '$.serverResponseObject[*]')) WITH ORDINALITY e(entry, place)
), fields AS (
    SELECT seq, place,
        CASE WHEN json_type(endpoint, '$.endpointId') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(endpoint ->> '$.endpointId' AS BIGINT) END AS endpoint_id,
        attribute ->> '$.attributeAttributeSource.attributeSourceName' AS attribute_name,
        attribute ->> '$.attributeExternalId' AS attribute_value,
        endpoint ->> '$.endpointName' AS endpoint_name,
        endpoint ->> '$.endpointHash' AS endpoint_hash
    FROM entries
)
SELECT * EXCLUDE (seq, place)
FROM fields
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY endpoint_id, attribute_name, attribute_value ORDER BY seq, place) = 1
