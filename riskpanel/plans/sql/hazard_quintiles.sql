-- Equal-frequency quintile of each logged hazard variable per month (repeated edges dropped), averaged, rounded half to even.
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
edges AS (
    SELECT timeperiod,
           list_sort(list_distinct(quantile_cont(l0, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e0,
           list_sort(list_distinct(quantile_cont(l1, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e1,
           list_sort(list_distinct(quantile_cont(l2, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e2,
           list_sort(list_distinct(quantile_cont(l3, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e3,
           list_sort(list_distinct(quantile_cont(l4, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e4
    FROM lg GROUP BY timeperiod
),
lv AS (
    SELECT object_id, timeperiod,
           CASE WHEN l0 IS NULL OR len(e0) < 2 THEN NULL ELSE 1 + len(list_filter(e0[2:len(e0) - 1], lambda x: x < l0)) END AS v0,
           CASE WHEN l1 IS NULL OR len(e1) < 2 THEN NULL ELSE 1 + len(list_filter(e1[2:len(e1) - 1], lambda x: x < l1)) END AS v1,
           CASE WHEN l2 IS NULL OR len(e2) < 2 THEN NULL ELSE 1 + len(list_filter(e2[2:len(e2) - 1], lambda x: x < l2)) END AS v2,
           CASE WHEN l3 IS NULL OR len(e3) < 2 THEN NULL ELSE 1 + len(list_filter(e3[2:len(e3) - 1], lambda x: x < l3)) END AS v3,
           CASE WHEN l4 IS NULL OR len(e4) < 2 THEN NULL ELSE 1 + len(list_filter(e4[2:len(e4) - 1], lambda x: x < l4)) END AS v4
    FROM lg JOIN edges USING (timeperiod)
),
mean AS (
    SELECT object_id, timeperiod,
           CASE WHEN (v0 IS NOT NULL)::INT + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT + (v3 IS NOT NULL)::INT + (v4 IS NOT NULL)::INT = 0 THEN NULL ELSE CAST(0.0 + coalesce(v0, 0) + coalesce(v1, 0) + coalesce(v2, 0) + coalesce(v3, 0) + coalesce(v4, 0) AS DOUBLE) / ((v0 IS NOT NULL)::INT + (v1 IS NOT NULL)::INT + (v2 IS NOT NULL)::INT + (v3 IS NOT NULL)::INT + (v4 IS NOT NULL)::INT) END AS hazard_quintile_mean
    FROM lv
)
SELECT object_id, timeperiod, hazard_quintile_mean, CAST(round_even(hazard_quintile_mean, 0) AS INTEGER) AS flood_hazard
FROM mean
