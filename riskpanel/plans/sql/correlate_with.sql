-- Pearson r over complete pairs of eleven unit indicators against people affected.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(mean_rain) THEN NULL ELSE mean_rain END AS mean_rain,
           CASE WHEN isnan(max_rain) THEN NULL ELSE max_rain END AS max_rain,
           CASE WHEN isnan(sum_rain) THEN NULL ELSE sum_rain END AS sum_rain,
           CASE WHEN isnan(inundation_pct) THEN NULL ELSE inundation_pct END AS inundation_pct,
           CASE WHEN isnan(inundation_intensity_sum) THEN NULL ELSE inundation_intensity_sum END AS inundation_intensity_sum,
           CASE WHEN isnan(drainage_density) THEN NULL ELSE drainage_density END AS drainage_density,
           CASE WHEN isnan(elevation_mean) THEN NULL ELSE elevation_mean END AS elevation_mean,
           CASE WHEN isnan(slope_mean) THEN NULL ELSE slope_mean END AS slope_mean,
           CASE WHEN isnan(distance_from_river) THEN NULL ELSE distance_from_river END AS distance_from_river,
           CASE WHEN isnan(riverlevel_max) THEN NULL ELSE riverlevel_max END AS riverlevel_max,
           CASE WHEN isnan(mean_cn) THEN NULL ELSE mean_cn END AS mean_cn,
           CASE WHEN isnan(population_affected_total) THEN NULL ELSE population_affected_total END AS population_affected_total
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
)
SELECT 'mean_rain' AS indicator, CASE WHEN count(*) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(mean_rain, population_affected_total) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'max_rain' AS indicator, CASE WHEN count(*) FILTER (WHERE max_rain IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(max_rain) FILTER (WHERE max_rain IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE max_rain IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(max_rain, population_affected_total) FILTER (WHERE max_rain IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(max_rain) FILTER (WHERE max_rain IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE max_rain IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE max_rain IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'sum_rain' AS indicator, CASE WHEN count(*) FILTER (WHERE sum_rain IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(sum_rain) FILTER (WHERE sum_rain IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE sum_rain IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(sum_rain, population_affected_total) FILTER (WHERE sum_rain IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(sum_rain) FILTER (WHERE sum_rain IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE sum_rain IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE sum_rain IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'inundation_pct' AS indicator, CASE WHEN count(*) FILTER (WHERE inundation_pct IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(inundation_pct) FILTER (WHERE inundation_pct IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE inundation_pct IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(inundation_pct, population_affected_total) FILTER (WHERE inundation_pct IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(inundation_pct) FILTER (WHERE inundation_pct IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE inundation_pct IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE inundation_pct IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'inundation_intensity_sum' AS indicator, CASE WHEN count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(inundation_intensity_sum, population_affected_total) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'drainage_density' AS indicator, CASE WHEN count(*) FILTER (WHERE drainage_density IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(drainage_density) FILTER (WHERE drainage_density IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE drainage_density IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(drainage_density, population_affected_total) FILTER (WHERE drainage_density IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(drainage_density) FILTER (WHERE drainage_density IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE drainage_density IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE drainage_density IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'elevation_mean' AS indicator, CASE WHEN count(*) FILTER (WHERE elevation_mean IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(elevation_mean) FILTER (WHERE elevation_mean IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE elevation_mean IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(elevation_mean, population_affected_total) FILTER (WHERE elevation_mean IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(elevation_mean) FILTER (WHERE elevation_mean IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE elevation_mean IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE elevation_mean IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'slope_mean' AS indicator, CASE WHEN count(*) FILTER (WHERE slope_mean IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(slope_mean) FILTER (WHERE slope_mean IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE slope_mean IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(slope_mean, population_affected_total) FILTER (WHERE slope_mean IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(slope_mean) FILTER (WHERE slope_mean IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE slope_mean IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE slope_mean IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'distance_from_river' AS indicator, CASE WHEN count(*) FILTER (WHERE distance_from_river IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(distance_from_river) FILTER (WHERE distance_from_river IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE distance_from_river IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(distance_from_river, population_affected_total) FILTER (WHERE distance_from_river IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(distance_from_river) FILTER (WHERE distance_from_river IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE distance_from_river IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE distance_from_river IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'riverlevel_max' AS indicator, CASE WHEN count(*) FILTER (WHERE riverlevel_max IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(riverlevel_max) FILTER (WHERE riverlevel_max IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE riverlevel_max IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(riverlevel_max, population_affected_total) FILTER (WHERE riverlevel_max IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(riverlevel_max) FILTER (WHERE riverlevel_max IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE riverlevel_max IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE riverlevel_max IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'mean_cn' AS indicator, CASE WHEN count(*) FILTER (WHERE mean_cn IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(mean_cn) FILTER (WHERE mean_cn IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE mean_cn IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(mean_cn, population_affected_total) FILTER (WHERE mean_cn IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(mean_cn) FILTER (WHERE mean_cn IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE mean_cn IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE mean_cn IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
