-- Per valid month: delivered rows, distinct units, exact repeats, restated keys and late rows.
WITH raw AS (
    SELECT object_id, timeperiod, ingested_at,
           make_timestamp(CAST(substr(timeperiod, 1, 4) AS BIGINT), CAST(substr(timeperiod, 6, 2) AS BIGINT), 1, 0, 0, 0)
               + INTERVAL 1 MONTH AS next_month
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
),
keys AS (
    SELECT timeperiod, object_id, count(DISTINCT ingested_at) AS versions
    FROM raw GROUP BY timeperiod, object_id
),
per_month AS (
    SELECT timeperiod,
           count(*) AS rows,
           count(*) - count(DISTINCT (object_id, ingested_at)) AS repeated_rows,
           count_if(ingested_at >= next_month + INTERVAL 60 DAY) AS late_rows
    FROM raw GROUP BY timeperiod
)
SELECT p.timeperiod,
       CAST(p.rows AS BIGINT) AS rows,
       CAST(k.keys AS BIGINT) AS keys,
       CAST(p.repeated_rows AS BIGINT) AS repeated_rows,
       CAST(k.restated AS BIGINT) AS restated_keys,
       CAST(p.late_rows AS BIGINT) AS late_rows
FROM per_month p
JOIN (SELECT timeperiod, count(*) AS keys, count_if(versions >= 2) AS restated FROM keys GROUP BY timeperiod) k
  USING (timeperiod)
