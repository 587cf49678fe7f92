-- Land-and-damage score: 1 + six damage rates min-max scaled over all months; damaged rows weigh its square.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(bridge) THEN NULL ELSE bridge END AS bridge,
           CASE WHEN isnan(crop_area) THEN NULL ELSE crop_area END AS crop_area,
           CASE WHEN isnan(embankments_affected) THEN NULL ELSE embankments_affected END AS embankments_affected,
           CASE WHEN isnan(human_live_lost) THEN NULL ELSE human_live_lost END AS human_live_lost,
           CASE WHEN isnan(net_sown_area_in_hac) THEN NULL ELSE net_sown_area_in_hac END AS net_sown_area_in_hac,
           CASE WHEN isnan(population_affected_total) THEN NULL ELSE population_affected_total END AS population_affected_total,
           CASE WHEN isnan(rc_area) THEN NULL ELSE rc_area END AS rc_area,
           CASE WHEN isnan(roads) THEN NULL ELSE roads END AS roads,
           CASE WHEN isnan(sum_population) THEN NULL ELSE sum_population END AS sum_population
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
rates AS (
    SELECT object_id, timeperiod,
           CASE WHEN sum_population = 0 THEN NULL ELSE human_live_lost / sum_population END AS human_live_lost_rate,
           CASE WHEN sum_population = 0 THEN NULL ELSE population_affected_total / sum_population END AS population_affected_total_rate,
           CASE WHEN net_sown_area_in_hac = 0 THEN NULL ELSE crop_area / net_sown_area_in_hac END AS crop_area_rate,
           CASE WHEN rc_area = 0 THEN NULL ELSE embankments_affected / rc_area END AS embankments_affected_rate,
           CASE WHEN rc_area = 0 THEN NULL ELSE roads / rc_area END AS roads_rate,
           CASE WHEN rc_area = 0 THEN NULL ELSE bridge / rc_area END AS bridge_rate
    FROM cur
),
g AS (SELECT min(human_live_lost_rate) AS mn_human_live_lost_rate, max(human_live_lost_rate) AS mx_human_live_lost_rate, min(population_affected_total_rate) AS mn_population_affected_total_rate, max(population_affected_total_rate) AS mx_population_affected_total_rate, min(crop_area_rate) AS mn_crop_area_rate, max(crop_area_rate) AS mx_crop_area_rate, min(embankments_affected_rate) AS mn_embankments_affected_rate, max(embankments_affected_rate) AS mx_embankments_affected_rate, min(roads_rate) AS mn_roads_rate, max(roads_rate) AS mx_roads_rate, min(bridge_rate) AS mn_bridge_rate, max(bridge_rate) AS mx_bridge_rate FROM rates),
scored AS (
    SELECT object_id, timeperiod, 1.0 + (CASE WHEN human_live_lost_rate IS NULL THEN NULL WHEN g.mx_human_live_lost_rate = g.mn_human_live_lost_rate THEN 0.0 ELSE (human_live_lost_rate - g.mn_human_live_lost_rate) / (g.mx_human_live_lost_rate - g.mn_human_live_lost_rate) END) + (CASE WHEN population_affected_total_rate IS NULL THEN NULL WHEN g.mx_population_affected_total_rate = g.mn_population_affected_total_rate THEN 0.0 ELSE (population_affected_total_rate - g.mn_population_affected_total_rate) / (g.mx_population_affected_total_rate - g.mn_population_affected_total_rate) END) + (CASE WHEN crop_area_rate IS NULL THEN NULL WHEN g.mx_crop_area_rate = g.mn_crop_area_rate THEN 0.0 ELSE (crop_area_rate - g.mn_crop_area_rate) / (g.mx_crop_area_rate - g.mn_crop_area_rate) END) + (CASE WHEN embankments_affected_rate IS NULL THEN NULL WHEN g.mx_embankments_affected_rate = g.mn_embankments_affected_rate THEN 0.0 ELSE (embankments_affected_rate - g.mn_embankments_affected_rate) / (g.mx_embankments_affected_rate - g.mn_embankments_affected_rate) END) + (CASE WHEN roads_rate IS NULL THEN NULL WHEN g.mx_roads_rate = g.mn_roads_rate THEN 0.0 ELSE (roads_rate - g.mn_roads_rate) / (g.mx_roads_rate - g.mn_roads_rate) END) + (CASE WHEN bridge_rate IS NULL THEN NULL WHEN g.mx_bridge_rate = g.mn_bridge_rate THEN 0.0 ELSE (bridge_rate - g.mn_bridge_rate) / (g.mx_bridge_rate - g.mn_bridge_rate) END) AS landd_score, (coalesce(human_live_lost_rate > 0.0001, false) OR coalesce(population_affected_total_rate > 0.0001, false) OR coalesce(crop_area_rate > 0.0001, false) OR coalesce(embankments_affected_rate > 0.0001, false) OR coalesce(roads_rate > 0.0001, false) OR coalesce(bridge_rate > 0.0001, false)) AS damaged
    FROM rates CROSS JOIN g
)
SELECT object_id, timeperiod, landd_score, damaged,
       CASE WHEN damaged THEN landd_score * landd_score ELSE 1.0 END AS damage_weight
FROM scored
