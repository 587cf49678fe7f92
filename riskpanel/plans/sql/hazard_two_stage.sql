-- Each logged hazard variable levelled at its month's quantiles .50/.75/.90/.98; the mean level cut at .35/.60/.80/.95.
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
lg AS (
    SELECT object_id, timeperiod,
           CASE WHEN inundation_intensity_mean_nonzero > -1 THEN ln(1 + inundation_intensity_mean_nonzero) END AS l0,
           CASE WHEN inundation_intensity_sum > -1 THEN ln(1 + inundation_intensity_sum) END AS l1,
           CASE WHEN drainage_density > -1 THEN ln(1 + drainage_density) END AS l2,
           CASE WHEN mean_rain > -1 THEN ln(1 + mean_rain) END AS l3,
           CASE WHEN max_rain > -1 THEN ln(1 + max_rain) END AS l4
    FROM cur
),
q AS (
    SELECT timeperiod,
           quantile_cont(l0, [0.50, 0.75, 0.90, 0.98]) AS q0,
           quantile_cont(l1, [0.50, 0.75, 0.90, 0.98]) AS q1,
           quantile_cont(l2, [0.50, 0.75, 0.90, 0.98]) AS q2,
           quantile_cont(l3, [0.50, 0.75, 0.90, 0.98]) AS q3,
           quantile_cont(l4, [0.50, 0.75, 0.90, 0.98]) AS q4
    FROM lg GROUP BY timeperiod
),
lv AS (
    SELECT object_id, timeperiod,
           CASE WHEN l0 IS NULL THEN NULL ELSE 1 + coalesce(q0[1] < l0, false)::INT + coalesce(q0[2] < l0, false)::INT + coalesce(q0[3] < l0, false)::INT + coalesce(q0[4] < l0, false)::INT END AS v0,
           CASE WHEN l1 IS NULL THEN NULL ELSE 1 + coalesce(q1[1] < l1, false)::INT + coalesce(q1[2] < l1, false)::INT + coalesce(q1[3] < l1, false)::INT + coalesce(q1[4] < l1, false)::INT END AS v1,
           CASE WHEN l2 IS NULL THEN NULL ELSE 1 + coalesce(q2[1] < l2, false)::INT + coalesce(q2[2] < l2, false)::INT + coalesce(q2[3] < l2, false)::INT + coalesce(q2[4] < l2, false)::INT END AS v2,
           CASE WHEN l3 IS NULL THEN NULL ELSE 1 + coalesce(q3[1] < l3, false)::INT + coalesce(q3[2] < l3, false)::INT + coalesce(q3[3] < l3, false)::INT + coalesce(q3[4] < l3, false)::INT END AS v3,
           CASE WHEN l4 IS NULL THEN NULL ELSE 1 + coalesce(q4[1] < l4, false)::INT + coalesce(q4[2] < l4, false)::INT + coalesce(q4[3] < l4, false)::INT + coalesce(q4[4] < l4, false)::INT END AS v4
    FROM lg JOIN q USING (timeperiod)
),
mean AS (
    SELECT object_id, timeperiod,
           CASE WHEN (v0 IS NOT NULL)::INT + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT + (v3 IS NOT NULL)::INT + (v4 IS NOT NULL)::INT = 0 THEN NULL ELSE CAST(0.0 + coalesce(v0, 0) + coalesce(v1, 0) + coalesce(v2, 0) + coalesce(v3, 0) + coalesce(v4, 0) AS DOUBLE) / ((v0 IS NOT NULL)::INT + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT + (v3 IS NOT NULL)::INT + (v4 IS NOT NULL)::INT) END AS hazard_level_mean
    FROM lv
),
cuts AS (SELECT timeperiod, quantile_cont(hazard_level_mean, [0.35, 0.60, 0.80, 0.95]) AS c FROM mean GROUP BY timeperiod)
SELECT object_id, timeperiod, hazard_level_mean,
       CAST(CASE WHEN hazard_level_mean IS NULL THEN 1
                 ELSE 1 + coalesce(c[1] < hazard_level_mean, false)::INT + coalesce(c[2] < hazard_level_mean, false)::INT
                        + coalesce(c[3] < hazard_level_mean, false)::INT + coalesce(c[4] < hazard_level_mean, false)::INT
            END AS INTEGER) AS flood_hazard
FROM mean JOIN cuts USING (timeperiod)
