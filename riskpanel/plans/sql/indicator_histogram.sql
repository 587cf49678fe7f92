-- Thirty equal-width bins over [min, max] per indicator (last bin closed), empty bins included, with the median.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(mean_rain) THEN NULL ELSE mean_rain END AS mean_rain,
           CASE WHEN isnan(max_rain) THEN NULL ELSE max_rain END AS max_rain,
           CASE WHEN isnan(inundation_intensity_sum) THEN NULL ELSE inundation_intensity_sum END AS inundation_intensity_sum
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
long AS (
    UNPIVOT cur ON mean_rain, max_rain, inundation_intensity_sum INTO NAME indicator VALUE value
),
vals AS (SELECT indicator, value FROM long WHERE value IS NOT NULL),
st AS (
    SELECT indicator, min(value) AS mn, max(value) AS mx, quantile_cont(value, 0.5) AS median
    FROM vals GROUP BY indicator
),
grid AS (SELECT indicator, mn, mx, median, unnest(range(1, 31)) AS bin FROM st),
edges AS (
    SELECT indicator, bin, median, mn, mx,
           CASE WHEN mx = mn THEN mn ELSE mn + CAST(bin - 1 AS DOUBLE) * ((mx - mn) / 30.0) END AS lower,
           CASE WHEN mx = mn THEN mn ELSE mn + CAST(bin AS DOUBLE) * ((mx - mn) / 30.0) END AS upper
    FROM grid
)
SELECT e.indicator, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       CAST(count(v.value) AS BIGINT) AS count, e.median
FROM edges e
LEFT JOIN vals v
  ON v.indicator = e.indicator
 AND CASE WHEN e.mx = e.mn THEN e.bin = 1
          WHEN e.bin = 30 THEN v.value >= e.lower
          WHEN e.bin = 1 THEN v.value < e.upper
          ELSE v.value >= e.lower AND v.value < e.upper END
GROUP BY e.indicator, e.bin, e.lower, e.upper, e.median
