-- The five hazard variables of the current panel as (factor, score) rows, nulls kept.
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
)
SELECT object_id, timeperiod, CASE WHEN CAST(substr(timeperiod, 6, 2) AS INTEGER) >= 4
         THEN substr(timeperiod, 1, 4) || '-' || CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) + 1 AS VARCHAR)
         ELSE CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '-' || substr(timeperiod, 1, 4)
    END AS financial_year, factor, score
FROM cur UNPIVOT INCLUDE NULLS (score FOR factor IN (inundation_intensity_mean_nonzero, inundation_intensity_sum, drainage_density, mean_rain, max_rain))
