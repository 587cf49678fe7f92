-- Per district-month: nine inundation and damage totals, each min-max scaled across the month's districts, summed.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(inundation_intensity_sum) THEN NULL ELSE inundation_intensity_sum END AS inundation_intensity_sum,
           CASE WHEN isnan(total_animal_affected) THEN NULL ELSE total_animal_affected END AS total_animal_affected,
           CASE WHEN isnan(population_affected_total) THEN NULL ELSE population_affected_total END AS population_affected_total,
           CASE WHEN isnan(crop_area) THEN NULL ELSE crop_area END AS crop_area,
           CASE WHEN isnan(total_house_fully_damaged) THEN NULL ELSE total_house_fully_damaged END AS total_house_fully_damaged,
           CASE WHEN isnan(human_live_lost) THEN NULL ELSE human_live_lost END AS human_live_lost,
           CASE WHEN isnan(roads) THEN NULL ELSE roads END AS roads,
           CASE WHEN isnan(bridge) THEN NULL ELSE bridge END AS bridge,
           CASE WHEN isnan(embankment_breached) THEN NULL ELSE embankment_breached END AS embankment_breached
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
dm AS (
    SELECT substr(object_id, 1, 6) AS district_id, timeperiod,
           coalesce(sum(inundation_intensity_sum), 0.0) AS inundation_intensity_sum,
           coalesce(sum(total_animal_affected), 0.0) AS total_animal_affected,
           coalesce(sum(population_affected_total), 0.0) AS population_affected_total,
           coalesce(sum(crop_area), 0.0) AS crop_area,
           coalesce(sum(total_house_fully_damaged), 0.0) AS total_house_fully_damaged,
           coalesce(sum(human_live_lost), 0.0) AS human_live_lost,
           coalesce(sum(roads), 0.0) AS roads,
           coalesce(sum(bridge), 0.0) AS bridge,
           coalesce(sum(embankment_breached), 0.0) AS embankment_breached
    FROM cur GROUP BY 1, 2
),
st AS (SELECT timeperiod, min(inundation_intensity_sum) AS mn_inundation_intensity_sum, max(inundation_intensity_sum) AS mx_inundation_intensity_sum, min(total_animal_affected) AS mn_total_animal_affected, max(total_animal_affected) AS mx_total_animal_affected, min(population_affected_total) AS mn_population_affected_total, max(population_affected_total) AS mx_population_affected_total, min(crop_area) AS mn_crop_area, max(crop_area) AS mx_crop_area, min(total_house_fully_damaged) AS mn_total_house_fully_damaged, max(total_house_fully_damaged) AS mx_total_house_fully_damaged, min(human_live_lost) AS mn_human_live_lost, max(human_live_lost) AS mx_human_live_lost, min(roads) AS mn_roads, max(roads) AS mx_roads, min(bridge) AS mn_bridge, max(bridge) AS mx_bridge, min(embankment_breached) AS mn_embankment_breached, max(embankment_breached) AS mx_embankment_breached FROM dm GROUP BY timeperiod)
SELECT dm.district_id, l.district, dm.timeperiod, 0.0 + (CASE WHEN inundation_intensity_sum IS NULL THEN NULL WHEN st.mx_inundation_intensity_sum = st.mn_inundation_intensity_sum THEN 0.0 ELSE (inundation_intensity_sum - st.mn_inundation_intensity_sum) / (st.mx_inundation_intensity_sum - st.mn_inundation_intensity_sum) END) + (CASE WHEN total_animal_affected IS NULL THEN NULL WHEN st.mx_total_animal_affected = st.mn_total_animal_affected THEN 0.0 ELSE (total_animal_affected - st.mn_total_animal_affected) / (st.mx_total_animal_affected - st.mn_total_animal_affected) END) + (CASE WHEN population_affected_total IS NULL THEN NULL WHEN st.mx_population_affected_total = st.mn_population_affected_total THEN 0.0 ELSE (population_affected_total - st.mn_population_affected_total) / (st.mx_population_affected_total - st.mn_population_affected_total) END) + (CASE WHEN crop_area IS NULL THEN NULL WHEN st.mx_crop_area = st.mn_crop_area THEN 0.0 ELSE (crop_area - st.mn_crop_area) / (st.mx_crop_area - st.mn_crop_area) END) + (CASE WHEN total_house_fully_damaged IS NULL THEN NULL WHEN st.mx_total_house_fully_damaged = st.mn_total_house_fully_damaged THEN 0.0 ELSE (total_house_fully_damaged - st.mn_total_house_fully_damaged) / (st.mx_total_house_fully_damaged - st.mn_total_house_fully_damaged) END) + (CASE WHEN human_live_lost IS NULL THEN NULL WHEN st.mx_human_live_lost = st.mn_human_live_lost THEN 0.0 ELSE (human_live_lost - st.mn_human_live_lost) / (st.mx_human_live_lost - st.mn_human_live_lost) END) + (CASE WHEN roads IS NULL THEN NULL WHEN st.mx_roads = st.mn_roads THEN 0.0 ELSE (roads - st.mn_roads) / (st.mx_roads - st.mn_roads) END) + (CASE WHEN bridge IS NULL THEN NULL WHEN st.mx_bridge = st.mn_bridge THEN 0.0 ELSE (bridge - st.mn_bridge) / (st.mx_bridge - st.mn_bridge) END) + (CASE WHEN embankment_breached IS NULL THEN NULL WHEN st.mx_embankment_breached = st.mn_embankment_breached THEN 0.0 ELSE (embankment_breached - st.mn_embankment_breached) / (st.mx_embankment_breached - st.mn_embankment_breached) END) AS flood_impact_index
FROM dm JOIN st USING (timeperiod) LEFT JOIN district_lookup l ON l.object_id = dm.district_id
