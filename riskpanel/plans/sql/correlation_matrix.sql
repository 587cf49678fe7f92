-- Pearson r over complete pairs for every ordered pair of five rainfall, inundation, damage and spend columns.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(mean_rain) THEN NULL ELSE mean_rain END AS mean_rain,
           CASE WHEN isnan(inundation_intensity_sum) THEN NULL ELSE inundation_intensity_sum END AS inundation_intensity_sum,
           CASE WHEN isnan(population_affected_total) THEN NULL ELSE population_affected_total END AS population_affected_total,
           CASE WHEN isnan(crop_area) THEN NULL ELSE crop_area END AS crop_area,
           CASE WHEN isnan(total_tender_awarded_value) THEN NULL ELSE total_tender_awarded_value END AS total_tender_awarded_value
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
)
SELECT 'mean_rain' AS col_a, 'mean_rain' AS col_b, CASE WHEN count(*) FILTER (WHERE mean_rain IS NOT NULL AND mean_rain IS NOT NULL) >= 2 AND stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND mean_rain IS NOT NULL) > 0 AND stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND mean_rain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(mean_rain, mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND mean_rain IS NOT NULL) / (stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND mean_rain IS NOT NULL) * stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND mean_rain IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE mean_rain IS NOT NULL AND mean_rain IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'mean_rain' AS col_a, 'inundation_intensity_sum' AS col_b, CASE WHEN count(*) FILTER (WHERE mean_rain IS NOT NULL AND inundation_intensity_sum IS NOT NULL) >= 2 AND stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE mean_rain IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(mean_rain, inundation_intensity_sum) FILTER (WHERE mean_rain IS NOT NULL AND inundation_intensity_sum IS NOT NULL) / (stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND inundation_intensity_sum IS NOT NULL) * stddev_samp(inundation_intensity_sum) FILTER (WHERE mean_rain IS NOT NULL AND inundation_intensity_sum IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE mean_rain IS NOT NULL AND inundation_intensity_sum IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'mean_rain' AS col_a, 'population_affected_total' AS col_b, CASE WHEN count(*) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(mean_rain, population_affected_total) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE mean_rain IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'mean_rain' AS col_a, 'crop_area' AS col_b, CASE WHEN count(*) FILTER (WHERE mean_rain IS NOT NULL AND crop_area IS NOT NULL) >= 2 AND stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND crop_area IS NOT NULL) > 0 AND stddev_samp(crop_area) FILTER (WHERE mean_rain IS NOT NULL AND crop_area IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(mean_rain, crop_area) FILTER (WHERE mean_rain IS NOT NULL AND crop_area IS NOT NULL) / (stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND crop_area IS NOT NULL) * stddev_samp(crop_area) FILTER (WHERE mean_rain IS NOT NULL AND crop_area IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE mean_rain IS NOT NULL AND crop_area IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'mean_rain' AS col_a, 'total_tender_awarded_value' AS col_b, CASE WHEN count(*) FILTER (WHERE mean_rain IS NOT NULL AND total_tender_awarded_value IS NOT NULL) >= 2 AND stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE mean_rain IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(mean_rain, total_tender_awarded_value) FILTER (WHERE mean_rain IS NOT NULL AND total_tender_awarded_value IS NOT NULL) / (stddev_samp(mean_rain) FILTER (WHERE mean_rain IS NOT NULL AND total_tender_awarded_value IS NOT NULL) * stddev_samp(total_tender_awarded_value) FILTER (WHERE mean_rain IS NOT NULL AND total_tender_awarded_value IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE mean_rain IS NOT NULL AND total_tender_awarded_value IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'inundation_intensity_sum' AS col_a, 'mean_rain' AS col_b, CASE WHEN count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND mean_rain IS NOT NULL) >= 2 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND mean_rain IS NOT NULL) > 0 AND stddev_samp(mean_rain) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND mean_rain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(inundation_intensity_sum, mean_rain) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND mean_rain IS NOT NULL) / (stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND mean_rain IS NOT NULL) * stddev_samp(mean_rain) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND mean_rain IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND mean_rain IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'inundation_intensity_sum' AS col_a, 'inundation_intensity_sum' AS col_b, CASE WHEN count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND inundation_intensity_sum IS NOT NULL) >= 2 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(inundation_intensity_sum, inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND inundation_intensity_sum IS NOT NULL) / (stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND inundation_intensity_sum IS NOT NULL) * stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND inundation_intensity_sum IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND inundation_intensity_sum IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'inundation_intensity_sum' AS col_a, 'population_affected_total' AS col_b, CASE WHEN count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(inundation_intensity_sum, population_affected_total) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'inundation_intensity_sum' AS col_a, 'crop_area' AS col_b, CASE WHEN count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND crop_area IS NOT NULL) >= 2 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND crop_area IS NOT NULL) > 0 AND stddev_samp(crop_area) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND crop_area IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(inundation_intensity_sum, crop_area) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND crop_area IS NOT NULL) / (stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND crop_area IS NOT NULL) * stddev_samp(crop_area) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND crop_area IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND crop_area IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'inundation_intensity_sum' AS col_a, 'total_tender_awarded_value' AS col_b, CASE WHEN count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND total_tender_awarded_value IS NOT NULL) >= 2 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(inundation_intensity_sum, total_tender_awarded_value) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND total_tender_awarded_value IS NOT NULL) / (stddev_samp(inundation_intensity_sum) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND total_tender_awarded_value IS NOT NULL) * stddev_samp(total_tender_awarded_value) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND total_tender_awarded_value IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE inundation_intensity_sum IS NOT NULL AND total_tender_awarded_value IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'population_affected_total' AS col_a, 'mean_rain' AS col_b, CASE WHEN count(*) FILTER (WHERE population_affected_total IS NOT NULL AND mean_rain IS NOT NULL) >= 2 AND stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND mean_rain IS NOT NULL) > 0 AND stddev_samp(mean_rain) FILTER (WHERE population_affected_total IS NOT NULL AND mean_rain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(population_affected_total, mean_rain) FILTER (WHERE population_affected_total IS NOT NULL AND mean_rain IS NOT NULL) / (stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND mean_rain IS NOT NULL) * stddev_samp(mean_rain) FILTER (WHERE population_affected_total IS NOT NULL AND mean_rain IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE population_affected_total IS NOT NULL AND mean_rain IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'population_affected_total' AS col_a, 'inundation_intensity_sum' AS col_b, CASE WHEN count(*) FILTER (WHERE population_affected_total IS NOT NULL AND inundation_intensity_sum IS NOT NULL) >= 2 AND stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE population_affected_total IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(population_affected_total, inundation_intensity_sum) FILTER (WHERE population_affected_total IS NOT NULL AND inundation_intensity_sum IS NOT NULL) / (stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND inundation_intensity_sum IS NOT NULL) * stddev_samp(inundation_intensity_sum) FILTER (WHERE population_affected_total IS NOT NULL AND inundation_intensity_sum IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE population_affected_total IS NOT NULL AND inundation_intensity_sum IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'population_affected_total' AS col_a, 'population_affected_total' AS col_b, CASE WHEN count(*) FILTER (WHERE population_affected_total IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(population_affected_total, population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE population_affected_total IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'population_affected_total' AS col_a, 'crop_area' AS col_b, CASE WHEN count(*) FILTER (WHERE population_affected_total IS NOT NULL AND crop_area IS NOT NULL) >= 2 AND stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND crop_area IS NOT NULL) > 0 AND stddev_samp(crop_area) FILTER (WHERE population_affected_total IS NOT NULL AND crop_area IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(population_affected_total, crop_area) FILTER (WHERE population_affected_total IS NOT NULL AND crop_area IS NOT NULL) / (stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND crop_area IS NOT NULL) * stddev_samp(crop_area) FILTER (WHERE population_affected_total IS NOT NULL AND crop_area IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE population_affected_total IS NOT NULL AND crop_area IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'population_affected_total' AS col_a, 'total_tender_awarded_value' AS col_b, CASE WHEN count(*) FILTER (WHERE population_affected_total IS NOT NULL AND total_tender_awarded_value IS NOT NULL) >= 2 AND stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE population_affected_total IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(population_affected_total, total_tender_awarded_value) FILTER (WHERE population_affected_total IS NOT NULL AND total_tender_awarded_value IS NOT NULL) / (stddev_samp(population_affected_total) FILTER (WHERE population_affected_total IS NOT NULL AND total_tender_awarded_value IS NOT NULL) * stddev_samp(total_tender_awarded_value) FILTER (WHERE population_affected_total IS NOT NULL AND total_tender_awarded_value IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE population_affected_total IS NOT NULL AND total_tender_awarded_value IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'crop_area' AS col_a, 'mean_rain' AS col_b, CASE WHEN count(*) FILTER (WHERE crop_area IS NOT NULL AND mean_rain IS NOT NULL) >= 2 AND stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND mean_rain IS NOT NULL) > 0 AND stddev_samp(mean_rain) FILTER (WHERE crop_area IS NOT NULL AND mean_rain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(crop_area, mean_rain) FILTER (WHERE crop_area IS NOT NULL AND mean_rain IS NOT NULL) / (stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND mean_rain IS NOT NULL) * stddev_samp(mean_rain) FILTER (WHERE crop_area IS NOT NULL AND mean_rain IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE crop_area IS NOT NULL AND mean_rain IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'crop_area' AS col_a, 'inundation_intensity_sum' AS col_b, CASE WHEN count(*) FILTER (WHERE crop_area IS NOT NULL AND inundation_intensity_sum IS NOT NULL) >= 2 AND stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE crop_area IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(crop_area, inundation_intensity_sum) FILTER (WHERE crop_area IS NOT NULL AND inundation_intensity_sum IS NOT NULL) / (stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND inundation_intensity_sum IS NOT NULL) * stddev_samp(inundation_intensity_sum) FILTER (WHERE crop_area IS NOT NULL AND inundation_intensity_sum IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE crop_area IS NOT NULL AND inundation_intensity_sum IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'crop_area' AS col_a, 'population_affected_total' AS col_b, CASE WHEN count(*) FILTER (WHERE crop_area IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE crop_area IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(crop_area, population_affected_total) FILTER (WHERE crop_area IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE crop_area IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE crop_area IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'crop_area' AS col_a, 'crop_area' AS col_b, CASE WHEN count(*) FILTER (WHERE crop_area IS NOT NULL AND crop_area IS NOT NULL) >= 2 AND stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND crop_area IS NOT NULL) > 0 AND stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND crop_area IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(crop_area, crop_area) FILTER (WHERE crop_area IS NOT NULL AND crop_area IS NOT NULL) / (stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND crop_area IS NOT NULL) * stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND crop_area IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE crop_area IS NOT NULL AND crop_area IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'crop_area' AS col_a, 'total_tender_awarded_value' AS col_b, CASE WHEN count(*) FILTER (WHERE crop_area IS NOT NULL AND total_tender_awarded_value IS NOT NULL) >= 2 AND stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE crop_area IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(crop_area, total_tender_awarded_value) FILTER (WHERE crop_area IS NOT NULL AND total_tender_awarded_value IS NOT NULL) / (stddev_samp(crop_area) FILTER (WHERE crop_area IS NOT NULL AND total_tender_awarded_value IS NOT NULL) * stddev_samp(total_tender_awarded_value) FILTER (WHERE crop_area IS NOT NULL AND total_tender_awarded_value IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE crop_area IS NOT NULL AND total_tender_awarded_value IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'total_tender_awarded_value' AS col_a, 'mean_rain' AS col_b, CASE WHEN count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND mean_rain IS NOT NULL) >= 2 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND mean_rain IS NOT NULL) > 0 AND stddev_samp(mean_rain) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND mean_rain IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_tender_awarded_value, mean_rain) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND mean_rain IS NOT NULL) / (stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND mean_rain IS NOT NULL) * stddev_samp(mean_rain) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND mean_rain IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND mean_rain IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'total_tender_awarded_value' AS col_a, 'inundation_intensity_sum' AS col_b, CASE WHEN count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND inundation_intensity_sum IS NOT NULL) >= 2 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 AND stddev_samp(inundation_intensity_sum) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND inundation_intensity_sum IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_tender_awarded_value, inundation_intensity_sum) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND inundation_intensity_sum IS NOT NULL) / (stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND inundation_intensity_sum IS NOT NULL) * stddev_samp(inundation_intensity_sum) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND inundation_intensity_sum IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND inundation_intensity_sum IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'total_tender_awarded_value' AS col_a, 'population_affected_total' AS col_b, CASE WHEN count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND population_affected_total IS NOT NULL) >= 2 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND population_affected_total IS NOT NULL) > 0 AND stddev_samp(population_affected_total) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND population_affected_total IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_tender_awarded_value, population_affected_total) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND population_affected_total IS NOT NULL) / (stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND population_affected_total IS NOT NULL) * stddev_samp(population_affected_total) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND population_affected_total IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND population_affected_total IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'total_tender_awarded_value' AS col_a, 'crop_area' AS col_b, CASE WHEN count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND crop_area IS NOT NULL) >= 2 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND crop_area IS NOT NULL) > 0 AND stddev_samp(crop_area) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND crop_area IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_tender_awarded_value, crop_area) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND crop_area IS NOT NULL) / (stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND crop_area IS NOT NULL) * stddev_samp(crop_area) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND crop_area IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND crop_area IS NOT NULL) AS BIGINT) AS n FROM cur
UNION ALL
SELECT 'total_tender_awarded_value' AS col_a, 'total_tender_awarded_value' AS col_b, CASE WHEN count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND total_tender_awarded_value IS NOT NULL) >= 2 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 AND stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND total_tender_awarded_value IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_samp(total_tender_awarded_value, total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND total_tender_awarded_value IS NOT NULL) / (stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND total_tender_awarded_value IS NOT NULL) * stddev_samp(total_tender_awarded_value) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND total_tender_awarded_value IS NOT NULL)))) END AS r, CAST(count(*) FILTER (WHERE total_tender_awarded_value IS NOT NULL AND total_tender_awarded_value IS NOT NULL) AS BIGINT) AS n FROM cur
