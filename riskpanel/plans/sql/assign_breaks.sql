-- Maximum rainfall classed by the fixed breaks 10, 25, 50, 100, 200 mm (capped at the last).
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(max_rain) THEN NULL ELSE max_rain END AS max_rain
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
)
SELECT object_id, timeperiod,
       CAST(CASE WHEN max_rain IS NULL THEN NULL
                 ELSE least(1 + (max_rain > 10)::INT + (max_rain > 25)::INT + (max_rain > 50)::INT
                              + (max_rain > 100)::INT + (max_rain > 200)::INT, 5) END AS INTEGER) AS rain_break_class
FROM cur
