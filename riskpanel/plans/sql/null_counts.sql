-- Null and NaN counts of every panel column over all delivered rows.
WITH present AS (SELECT count(COLUMNS(*)) FROM flood_panel),
nan_rows AS (SELECT count_if(isnan(COLUMNS(* EXCLUDE (object_id, timeperiod, district, ingested_at)))) FROM flood_panel),
p AS (UNPIVOT present ON COLUMNS(*) INTO NAME column_name VALUE n),
q AS (UNPIVOT nan_rows ON COLUMNS(*) INTO NAME column_name VALUE n)
SELECT column_name, total.n AS rows, total.n - p.n AS nulls, CAST(coalesce(q.n, 0) AS BIGINT) AS nans
FROM p LEFT JOIN q USING (column_name), (SELECT count(*) AS n FROM flood_panel) AS total
