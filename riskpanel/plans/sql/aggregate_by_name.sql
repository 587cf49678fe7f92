-- Every double indicator per district and fiscal year: summed if its name contains an amount keyword, else averaged.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(mean_rain) THEN NULL ELSE mean_rain END AS mean_rain,
           CASE WHEN isnan(max_rain) THEN NULL ELSE max_rain END AS max_rain,
           CASE WHEN isnan(sum_rain) THEN NULL ELSE sum_rain END AS sum_rain,
           CASE WHEN isnan(inundation_pct) THEN NULL ELSE inundation_pct END AS inundation_pct,
           CASE WHEN isnan(inundation_intensity_mean_nonzero) THEN NULL ELSE inundation_intensity_mean_nonzero END AS inundation_intensity_mean_nonzero,
           CASE WHEN isnan(inundation_intensity_mean) THEN NULL ELSE inundation_intensity_mean END AS inundation_intensity_mean,
           CASE WHEN isnan(inundation_intensity_sum) THEN NULL ELSE inundation_intensity_sum END AS inundation_intensity_sum,
           CASE WHEN isnan(drainage_density) THEN NULL ELSE drainage_density END AS drainage_density,
           CASE WHEN isnan(sum_population) THEN NULL ELSE sum_population END AS sum_population,
           CASE WHEN isnan(total_hhd) THEN NULL ELSE total_hhd END AS total_hhd,
           CASE WHEN isnan(sum_aged_population) THEN NULL ELSE sum_aged_population END AS sum_aged_population,
           CASE WHEN isnan(sum_young_population) THEN NULL ELSE sum_young_population END AS sum_young_population,
           CASE WHEN isnan(rc_area) THEN NULL ELSE rc_area END AS rc_area,
           CASE WHEN isnan(schools_count) THEN NULL ELSE schools_count END AS schools_count,
           CASE WHEN isnan(health_centres_count) THEN NULL ELSE health_centres_count END AS health_centres_count,
           CASE WHEN isnan(rail_length) THEN NULL ELSE rail_length END AS rail_length,
           CASE WHEN isnan(rail_count) THEN NULL ELSE rail_count END AS rail_count,
           CASE WHEN isnan(road_length) THEN NULL ELSE road_length END AS road_length,
           CASE WHEN isnan(net_sown_area_in_hac) THEN NULL ELSE net_sown_area_in_hac END AS net_sown_area_in_hac,
           CASE WHEN isnan(avg_electricity) THEN NULL ELSE avg_electricity END AS avg_electricity,
           CASE WHEN isnan(avg_tele) THEN NULL ELSE avg_tele END AS avg_tele,
           CASE WHEN isnan(rc_piped_hhds_pct) THEN NULL ELSE rc_piped_hhds_pct END AS rc_piped_hhds_pct,
           CASE WHEN isnan(rc_nosanitation_hhds_pct) THEN NULL ELSE rc_nosanitation_hhds_pct END AS rc_nosanitation_hhds_pct,
           CASE WHEN isnan(mean_sex_ratio) THEN NULL ELSE mean_sex_ratio END AS mean_sex_ratio,
           CASE WHEN isnan(elevation_mean) THEN NULL ELSE elevation_mean END AS elevation_mean,
           CASE WHEN isnan(slope_mean) THEN NULL ELSE slope_mean END AS slope_mean,
           CASE WHEN isnan(distance_from_river) THEN NULL ELSE distance_from_river END AS distance_from_river,
           CASE WHEN isnan(water) THEN NULL ELSE water END AS water,
           CASE WHEN isnan(trees) THEN NULL ELSE trees END AS trees,
           CASE WHEN isnan(rangeland) THEN NULL ELSE rangeland END AS rangeland,
           CASE WHEN isnan(crops) THEN NULL ELSE crops END AS crops,
           CASE WHEN isnan(flooded_vegetation) THEN NULL ELSE flooded_vegetation END AS flooded_vegetation,
           CASE WHEN isnan(built_area) THEN NULL ELSE built_area END AS built_area,
           CASE WHEN isnan(bare_ground) THEN NULL ELSE bare_ground END AS bare_ground,
           CASE WHEN isnan(clouds) THEN NULL ELSE clouds END AS clouds,
           CASE WHEN isnan(mean_ndvi) THEN NULL ELSE mean_ndvi END AS mean_ndvi,
           CASE WHEN isnan(mean_ndbi) THEN NULL ELSE mean_ndbi END AS mean_ndbi,
           CASE WHEN isnan(mean_cn) THEN NULL ELSE mean_cn END AS mean_cn,
           CASE WHEN isnan(riverlevel_mean) THEN NULL ELSE riverlevel_mean END AS riverlevel_mean,
           CASE WHEN isnan(riverlevel_max) THEN NULL ELSE riverlevel_max END AS riverlevel_max,
           CASE WHEN isnan(riverlevel_min) THEN NULL ELSE riverlevel_min END AS riverlevel_min,
           CASE WHEN isnan(population_affected_total) THEN NULL ELSE population_affected_total END AS population_affected_total,
           CASE WHEN isnan(human_live_lost) THEN NULL ELSE human_live_lost END AS human_live_lost,
           CASE WHEN isnan(crop_area) THEN NULL ELSE crop_area END AS crop_area,
           CASE WHEN isnan(total_animal_affected) THEN NULL ELSE total_animal_affected END AS total_animal_affected,
           CASE WHEN isnan(total_animal_washed_away) THEN NULL ELSE total_animal_washed_away END AS total_animal_washed_away,
           CASE WHEN isnan(total_house_fully_damaged) THEN NULL ELSE total_house_fully_damaged END AS total_house_fully_damaged,
           CASE WHEN isnan(embankments_affected) THEN NULL ELSE embankments_affected END AS embankments_affected,
           CASE WHEN isnan(embankment_breached) THEN NULL ELSE embankment_breached END AS embankment_breached,
           CASE WHEN isnan(roads) THEN NULL ELSE roads END AS roads,
           CASE WHEN isnan(bridge) THEN NULL ELSE bridge END AS bridge,
           CASE WHEN isnan(relief_camps) THEN NULL ELSE relief_camps END AS relief_camps,
           CASE WHEN isnan(relief_centers) THEN NULL ELSE relief_centers END AS relief_centers,
           CASE WHEN isnan(relief_inmates) THEN NULL ELSE relief_inmates END AS relief_inmates,
           CASE WHEN isnan(sdrf_tenders_awarded_value) THEN NULL ELSE sdrf_tenders_awarded_value END AS sdrf_tenders_awarded_value,
           CASE WHEN isnan(sopd_tenders_awarded_value) THEN NULL ELSE sopd_tenders_awarded_value END AS sopd_tenders_awarded_value,
           CASE WHEN isnan(ridf_tenders_awarded_value) THEN NULL ELSE ridf_tenders_awarded_value END AS ridf_tenders_awarded_value,
           CASE WHEN isnan(ltif_tenders_awarded_value) THEN NULL ELSE ltif_tenders_awarded_value END AS ltif_tenders_awarded_value,
           CASE WHEN isnan(cidf_tenders_awarded_value) THEN NULL ELSE cidf_tenders_awarded_value END AS cidf_tenders_awarded_value,
           CASE WHEN isnan(preparedness_measures_tenders_awarded_value) THEN NULL ELSE preparedness_measures_tenders_awarded_value END AS preparedness_measures_tenders_awarded_value,
           CASE WHEN isnan(immediate_measures_tenders_awarded_value) THEN NULL ELSE immediate_measures_tenders_awarded_value END AS immediate_measures_tenders_awarded_value,
           CASE WHEN isnan(others_tenders_awarded_value) THEN NULL ELSE others_tenders_awarded_value END AS others_tenders_awarded_value,
           CASE WHEN isnan(total_tender_awarded_value) THEN NULL ELSE total_tender_awarded_value END AS total_tender_awarded_value,
           CASE WHEN isnan(sdrf_sanctions_awarded_value) THEN NULL ELSE sdrf_sanctions_awarded_value END AS sdrf_sanctions_awarded_value,
           CASE WHEN isnan(total_expenditure_value) THEN NULL ELSE total_expenditure_value END AS total_expenditure_value,
           CASE WHEN isnan(immediate_measures_expenditure_value) THEN NULL ELSE immediate_measures_expenditure_value END AS immediate_measures_expenditure_value,
           CASE WHEN isnan(others_expenditure_value) THEN NULL ELSE others_expenditure_value END AS others_expenditure_value,
           CASE WHEN isnan(sdrf_expenditure_value) THEN NULL ELSE sdrf_expenditure_value END AS sdrf_expenditure_value,
           CASE WHEN isnan(repair_and_restoration_expenditure_value) THEN NULL ELSE repair_and_restoration_expenditure_value END AS repair_and_restoration_expenditure_value
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
long AS (
    SELECT substr(object_id, 1, 6) AS district_id, CASE WHEN CAST(substr(timeperiod, 6, 2) AS INTEGER) >= 4
         THEN substr(timeperiod, 1, 4) || '-' || CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) + 1 AS VARCHAR)
         ELSE CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '-' || substr(timeperiod, 1, 4)
    END AS financial_year, indicator, v
    FROM cur UNPIVOT INCLUDE NULLS (v FOR indicator IN (mean_rain, max_rain, sum_rain, inundation_pct, inundation_intensity_mean_nonzero, inundation_intensity_mean, inundation_intensity_sum, drainage_density, sum_population, total_hhd, sum_aged_population, sum_young_population, rc_area, schools_count, health_centres_count, rail_length, rail_count, road_length, net_sown_area_in_hac, avg_electricity, avg_tele, rc_piped_hhds_pct, rc_nosanitation_hhds_pct, mean_sex_ratio, elevation_mean, slope_mean, distance_from_river, water, trees, rangeland, crops, flooded_vegetation, built_area, bare_ground, clouds, mean_ndvi, mean_ndbi, mean_cn, riverlevel_mean, riverlevel_max, riverlevel_min, population_affected_total, human_live_lost, crop_area, total_animal_affected, total_animal_washed_away, total_house_fully_damaged, embankments_affected, embankment_breached, roads, bridge, relief_camps, relief_centers, relief_inmates, sdrf_tenders_awarded_value, sopd_tenders_awarded_value, ridf_tenders_awarded_value, ltif_tenders_awarded_value, cidf_tenders_awarded_value, preparedness_measures_tenders_awarded_value, immediate_measures_tenders_awarded_value, others_tenders_awarded_value, total_tender_awarded_value, sdrf_sanctions_awarded_value, total_expenditure_value, immediate_measures_expenditure_value, others_expenditure_value, sdrf_expenditure_value, repair_and_restoration_expenditure_value))
),
ruled AS (
    SELECT *, CASE WHEN regexp_matches(indicator, 'value|amount|total|sum|fund|tender|expenditure|damage|lost|affected|area|count|length|house|crop|inundation|roads|bridge|embankment') THEN 'sum' ELSE 'mean' END AS rule FROM long
)
SELECT district_id, financial_year, indicator, rule,
       CAST(CASE WHEN rule = 'sum' THEN coalesce(sum(v), 0.0) ELSE avg(v) END AS DOUBLE) AS value
FROM ruled GROUP BY district_id, financial_year, indicator, rule
