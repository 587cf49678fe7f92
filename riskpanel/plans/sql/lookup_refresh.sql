-- Districts of the unit registry: lookup name, else the most common trimmed spelling (ties to the smallest), unit count.
WITH reg AS (
    SELECT substr(object_id, 1, 6) AS district_id,
           regexp_replace(dtname, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS name
    FROM unit_registry
),
units AS (SELECT district_id, count(*) AS units FROM reg GROUP BY district_id),
spell AS (SELECT district_id, name, count(*) AS n FROM reg WHERE name IS NOT NULL GROUP BY district_id, name),
common AS (
    SELECT district_id, name FROM spell
    QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY n DESC, name) = 1
)
SELECT u.district_id, coalesce(l.district, c.name) AS district, CAST(u.units AS BIGINT) AS units,
       l.object_id IS NOT NULL AS in_lookup
FROM units u
LEFT JOIN common c USING (district_id)
LEFT JOIN district_lookup l ON l.object_id = u.district_id
