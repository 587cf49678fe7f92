-- Per-head, per-sown-area and per-area rates; null when a side is null or the denominator is 0.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(bridge) THEN NULL ELSE bridge END AS bridge,
           CASE WHEN isnan(crop_area) THEN NULL ELSE crop_area END AS crop_area,
           CASE WHEN isnan(embankment_breached) THEN NULL ELSE embankment_breached END AS embankment_breached,
           CASE WHEN isnan(embankments_affected) THEN NULL ELSE embankments_affected END AS embankments_affected,
           CASE WHEN isnan(health_centres_count) THEN NULL ELSE health_centres_count END AS health_centres_count,
           CASE WHEN isnan(human_live_lost) THEN NULL ELSE human_live_lost END AS human_live_lost,
           CASE WHEN isnan(net_sown_area_in_hac) THEN NULL ELSE net_sown_area_in_hac END AS net_sown_area_in_hac,
           CASE WHEN isnan(population_affected_total) THEN NULL ELSE population_affected_total END AS population_affected_total,
           CASE WHEN isnan(rail_length) THEN NULL ELSE rail_length END AS rail_length,
           CASE WHEN isnan(rc_area) THEN NULL ELSE rc_area END AS rc_area,
           CASE WHEN isnan(road_length) THEN NULL ELSE road_length END AS road_length,
           CASE WHEN isnan(roads) THEN NULL ELSE roads END AS roads,
           CASE WHEN isnan(schools_count) THEN NULL ELSE schools_count END AS schools_count,
           CASE WHEN isnan(sum_aged_population) THEN NULL ELSE sum_aged_population END AS sum_aged_population,
           CASE WHEN isnan(sum_population) THEN NULL ELSE sum_population END AS sum_population,
           CASE WHEN isnan(total_animal_affected) THEN NULL ELSE total_animal_affected END AS total_animal_affected,
           CASE WHEN isnan(total_house_fully_damaged) THEN NULL ELSE total_house_fully_damaged END AS total_house_fully_damaged
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
)
SELECT object_id, timeperiod,
       CASE WHEN sum_population = 0 THEN NULL ELSE human_live_lost / sum_population END AS human_live_lost_rate,
       CASE WHEN sum_population = 0 THEN NULL ELSE population_affected_total / sum_population END AS population_affected_total_rate,
       CASE WHEN sum_population = 0 THEN NULL ELSE total_animal_affected / sum_population END AS total_animal_affected_rate,
       CASE WHEN sum_population = 0 THEN NULL ELSE total_house_fully_damaged / sum_population END AS total_house_fully_damaged_rate,
       CASE WHEN net_sown_area_in_hac = 0 THEN NULL ELSE crop_area / net_sown_area_in_hac END AS crop_area_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE embankments_affected / rc_area END AS embankments_affected_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE roads / rc_area END AS roads_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE bridge / rc_area END AS bridge_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE schools_count / rc_area END AS schools_count_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE health_centres_count / rc_area END AS health_centres_count_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE rail_length / rc_area END AS rail_length_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE road_length / rc_area END AS road_length_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE sum_aged_population / rc_area END AS sum_aged_population_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE embankment_breached / rc_area END AS embankment_breached_rate,
       CASE WHEN rc_area = 0 THEN NULL ELSE net_sown_area_in_hac / rc_area END AS net_sown_area_in_hac_rate
FROM cur
