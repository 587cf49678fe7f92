-- Hazard class counts over the whole scored panel, empty classes included, with their percentage.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(inundation_intensity_mean_nonzero) THEN NULL ELSE inundation_intensity_mean_nonzero END AS inundation_intensity_mean_nonzero,
           CASE WHEN isnan(inundation_intensity_sum) THEN NULL ELSE inundation_intensity_sum END AS inundation_intensity_sum,
           CASE WHEN isnan(drainage_density) THEN NULL ELSE drainage_density END AS drainage_density,
           CASE WHEN isnan(mean_rain) THEN NULL ELSE mean_rain END AS mean_rain,
           CASE WHEN isnan(max_rain) THEN NULL ELSE max_rain END AS max_rain
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
logs AS (
    SELECT object_id, timeperiod,
           CASE WHEN inundation_intensity_mean_nonzero > -1 THEN ln(1 + inundation_intensity_mean_nonzero) END AS l0,
           CASE WHEN inundation_intensity_sum > -1 THEN ln(1 + inundation_intensity_sum) END AS l1,
           CASE WHEN drainage_density > -1 THEN ln(1 + drainage_density) END AS l2,
           CASE WHEN mean_rain > -1 THEN ln(1 + mean_rain) END AS l3,
           CASE WHEN max_rain > -1 THEN ln(1 + max_rain) END AS l4
    FROM cur
),
stats AS (
    SELECT timeperiod,
           avg(l0) AS m0, stddev_samp(l0) AS s0, count(l0) AS n0, min(l0) AS a0, max(l0) AS b0,
           avg(l1) AS m1, stddev_samp(l1) AS s1, count(l1) AS n1, min(l1) AS a1, max(l1) AS b1,
           avg(l2) AS m2, stddev_samp(l2) AS s2, count(l2) AS n2, min(l2) AS a2, max(l2) AS b2,
           avg(l3) AS m3, stddev_samp(l3) AS s3, count(l3) AS n3, min(l3) AS a3, max(l3) AS b3,
           avg(l4) AS m4, stddev_samp(l4) AS s4, count(l4) AS n4, min(l4) AS a4, max(l4) AS b4
    FROM logs GROUP BY timeperiod
),
z AS (
    SELECT object_id, timeperiod,
           CASE WHEN l0 IS NULL OR n0 < 2 OR a0 = b0 THEN NULL ELSE (l0 - m0) / s0 END AS z0,
           CASE WHEN l1 IS NULL OR n1 < 2 OR a1 = b1 THEN NULL ELSE (l1 - m1) / s1 END AS z1,
           CASE WHEN l2 IS NULL OR n2 < 2 OR a2 = b2 THEN NULL ELSE (l2 - m2) / s2 END AS z2,
           CASE WHEN l3 IS NULL OR n3 < 2 OR a3 = b3 THEN NULL ELSE (l3 - m3) / s3 END AS z3,
           CASE WHEN l4 IS NULL OR n4 < 2 OR a4 = b4 THEN NULL ELSE (l4 - m4) / s4 END AS z4
    FROM logs JOIN stats USING (timeperiod)
),
scored AS (
    SELECT object_id, timeperiod,
           CASE WHEN (z0 IS NOT NULL)::INT + (z1 IS NOT NULL)::INT + (z2 IS NOT NULL)::INT + (z3 IS NOT NULL)::INT + (z4 IS NOT NULL)::INT = 0 THEN NULL ELSE (0.0 + coalesce(z0, 0.0) + coalesce(z1, 0.0) + coalesce(z2, 0.0) + coalesce(z3, 0.0) + coalesce(z4, 0.0)) / ((z0 IS NOT NULL)::INT + (z1 IS NOT NULL)::INT + (z2 IS NOT NULL)::INT + (z3 IS NOT NULL)::INT + (z4 IS NOT NULL)::INT) END AS flood_hazard_float
    FROM z
),
cuts AS (
    SELECT timeperiod, quantile_cont(flood_hazard_float, [0.35, 0.60, 0.80, 0.95]) AS q
    FROM scored GROUP BY timeperiod
),
hazard AS (
    SELECT object_id, timeperiod, flood_hazard_float,
           CAST(CASE WHEN flood_hazard_float IS NULL THEN 1
                     ELSE 1 + coalesce(q[1] < flood_hazard_float, false)::INT + coalesce(q[2] < flood_hazard_float, false)::INT
                            + coalesce(q[3] < flood_hazard_float, false)::INT + coalesce(q[4] < flood_hazard_float, false)::INT
                END AS INTEGER) AS flood_hazard
    FROM scored JOIN cuts USING (timeperiod)
),
classes AS (SELECT unnest([1, 2, 3, 4, 5]) AS flood_hazard),
counts AS (SELECT flood_hazard, count(*) AS n FROM hazard GROUP BY flood_hazard)
SELECT CAST(c.flood_hazard AS INTEGER) AS flood_hazard,
       CAST(coalesce(n, 0) AS BIGINT) AS rows,
       100.0 * coalesce(n, 0) / (SELECT count(*) FROM hazard) AS pct
FROM classes c LEFT JOIN counts USING (flood_hazard)
