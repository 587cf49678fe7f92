-- Monthly min-max scaled population plus households, cut at the month's mean plus 0-3 sample deviations.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(sum_population) THEN NULL ELSE sum_population END AS sum_population,
           CASE WHEN isnan(total_hhd) THEN NULL ELSE total_hhd END AS total_hhd
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
st AS (SELECT timeperiod, min(sum_population) AS mn_sum_population, max(sum_population) AS mx_sum_population, min(total_hhd) AS mn_total_hhd, max(total_hhd) AS mx_total_hhd FROM cur GROUP BY timeperiod),
scored AS (
    SELECT object_id, timeperiod, 0.0 + coalesce(CASE WHEN sum_population IS NULL THEN NULL WHEN st.mx_sum_population = st.mn_sum_population THEN 0.0 ELSE (sum_population - st.mn_sum_population) / (st.mx_sum_population - st.mn_sum_population) END, 0.0) + coalesce(CASE WHEN total_hhd IS NULL THEN NULL WHEN st.mx_total_hhd = st.mn_total_hhd THEN 0.0 ELSE (total_hhd - st.mn_total_hhd) / (st.mx_total_hhd - st.mn_total_hhd) END, 0.0) AS exposure_score
    FROM cur JOIN st USING (timeperiod)
),
bands AS (SELECT timeperiod, avg(exposure_score) AS m, stddev_samp(exposure_score) AS s FROM scored GROUP BY timeperiod),
exposure AS (
    SELECT object_id, timeperiod, exposure_score, CAST(1 + coalesce(m + 0.0 * s < exposure_score, false)::INT + coalesce(m + 1.0 * s < exposure_score, false)::INT + coalesce(m + 2.0 * s < exposure_score, false)::INT + coalesce(m + 3.0 * s < exposure_score, false)::INT AS INTEGER) AS exposure
    FROM scored JOIN bands USING (timeperiod)
)
SELECT object_id, timeperiod, exposure_score, exposure FROM exposure
