-- Previous-release unit ids with their current id, or null and 'ambiguous' when several units carry them.
SELECT old_object_id,
       CASE WHEN count(DISTINCT object_id) = 1 THEN min(object_id) END AS object_id,
       CAST(count(DISTINCT object_id) AS BIGINT) AS candidates,
       CASE WHEN count(DISTINCT object_id) = 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM unit_registry
WHERE old_object_id IS NOT NULL
GROUP BY old_object_id
