-- Distinct units and districts (first 6 characters of the unit id) per month of the current panel.
WITH cur AS (
    SELECT object_id, timeperiod
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    GROUP BY object_id, timeperiod
)
SELECT timeperiod,
       CAST(count(DISTINCT object_id) AS BIGINT) AS units,
       CAST(count(DISTINCT substr(object_id, 1, 6)) AS BIGINT) AS districts
FROM cur
GROUP BY timeperiod
