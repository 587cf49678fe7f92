-- Current unit-months with inundation above 5%, deaths not 0 and outside two districts; != and NOT IN keep nulls.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(inundation_pct) THEN NULL ELSE inundation_pct END AS inundation_pct,
           CASE WHEN isnan(human_live_lost) THEN NULL ELSE human_live_lost END AS human_live_lost
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
)
SELECT object_id, timeperiod, inundation_pct, human_live_lost, substr(object_id, 1, 6) AS district_id
FROM cur
WHERE inundation_pct > 0.05
  AND (human_live_lost <> 0 OR human_live_lost IS NULL)
  AND substr(object_id, 1, 6) NOT IN ('27-301', '27-308')
