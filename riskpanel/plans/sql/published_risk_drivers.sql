-- Correlation of the published risk class with every other number, over complete monsoon rows of each level.
WITH complete AS (
    SELECT CASE WHEN hq IS NULL THEN 'district' ELSE 'unit' END AS level, *
    FROM published_release
    WHERE regexp_full_match(timeperiod, '[0-9]{4}_0[6-9]')
      AND flood_hazard + exposure + vulnerability + government_response + risk_score IS NOT NULL
      AND population_affected_total + crop_area + total_tender_awarded_value IS NOT NULL
      AND NOT isnan(population_affected_total + crop_area + total_tender_awarded_value)
), long AS (
    SELECT level, risk_score, unnest([
        {'name': 'flood_hazard', 'v': flood_hazard::DOUBLE}, {'name': 'exposure', 'v': exposure::DOUBLE},
        {'name': 'vulnerability', 'v': vulnerability::DOUBLE}, {'name': 'government_response', 'v': government_response::DOUBLE},
        {'name': 'population_affected_total', 'v': population_affected_total}, {'name': 'crop_area', 'v': crop_area},
        {'name': 'total_tender_awarded_value', 'v': total_tender_awarded_value}]) AS item
    FROM complete
)
SELECT level, item.name AS indicator, corr(item.v, risk_score) AS r, count(*) AS n
FROM long GROUP BY ALL
