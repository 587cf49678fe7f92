-- Count, mean, deviation, range and adjusted skew of every indicator of the current panel.
WITH cur AS (
    SELECT * EXCLUDE (district, ingested_at) FROM flood_panel
    WHERE regexp_full_match(timeperiod, '[0-9]{4}_(0[1-9]|1[0-2])')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
long AS (
    SELECT indicator, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
    FROM cur UNPIVOT INCLUDE NULLS (v FOR indicator IN (COLUMNS(* EXCLUDE (object_id, timeperiod))))
),
centred AS (SELECT indicator, v, v - avg(v) OVER (PARTITION BY indicator) AS d FROM long),
moments AS (
    SELECT indicator, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
           avg(d * d) AS m2, avg(d * d * d) AS m3
    FROM centred GROUP BY indicator
)
SELECT indicator, n, mean, stddev, min, max,
       CASE WHEN n < 3 THEN NULL WHEN min = max THEN 0.0
            ELSE m3 / pow(m2, 1.5) * sqrt(n::DOUBLE * (n - 1)) / (n - 2) END AS skew
FROM moments
