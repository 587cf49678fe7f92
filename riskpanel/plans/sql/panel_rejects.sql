-- Delivered rows whose period is not exactly YYYY_MM with month 01-12, repeats kept.
SELECT object_id, timeperiod, ingested_at, 'bad_timeperiod' AS reason
FROM flood_panel
WHERE NOT coalesce(regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$'), false)
