SELECT endpoint_id, kind, term, endpoint_name, description, score
FROM (
    SELECT endpoint_id, endpoint_name, 'exploitability' AS kind, place, factor.term,
        factor.description, NULL::DOUBLE AS score
    FROM listed_endpoints, unnest(scores.exploitability_factors) WITH ORDINALITY f(factor, place)
    UNION ALL
    SELECT endpoint_id, endpoint_name, 'impact', place, factor.term, NULL, factor.score
    FROM listed_endpoints, unnest(scores.impact_factors) WITH ORDINALITY f(factor, place)
)
WHERE term IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint_id, kind, term ORDER BY place) = 1
