-- Fiscal-year (April-March) running totals of six spend columns per unit; a null value gives a null total.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(others_tenders_awarded_value) THEN NULL ELSE others_tenders_awarded_value END AS others_tenders_awarded_value,
           CASE WHEN isnan(total_tender_awarded_value) THEN NULL ELSE total_tender_awarded_value END AS total_tender_awarded_value,
           CASE WHEN isnan(sdrf_tenders_awarded_value) THEN NULL ELSE sdrf_tenders_awarded_value END AS sdrf_tenders_awarded_value,
           CASE WHEN isnan(preparedness_measures_tenders_awarded_value) THEN NULL ELSE preparedness_measures_tenders_awarded_value END AS preparedness_measures_tenders_awarded_value,
           CASE WHEN isnan(immediate_measures_tenders_awarded_value) THEN NULL ELSE immediate_measures_tenders_awarded_value END AS immediate_measures_tenders_awarded_value,
           CASE WHEN isnan(sdrf_sanctions_awarded_value) THEN NULL ELSE sdrf_sanctions_awarded_value END AS sdrf_sanctions_awarded_value
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
fy AS (SELECT *, CASE WHEN CAST(substr(timeperiod, 6, 2) AS INTEGER) >= 4
         THEN substr(timeperiod, 1, 4) || '-' || CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) + 1 AS VARCHAR)
         ELSE CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '-' || substr(timeperiod, 1, 4)
    END AS financial_year FROM cur)
SELECT object_id, timeperiod, financial_year,
           CASE WHEN others_tenders_awarded_value IS NULL THEN NULL ELSE sum(coalesce(others_tenders_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS others_tenders_awarded_value_fy_cumsum,
           CASE WHEN total_tender_awarded_value IS NULL THEN NULL ELSE sum(coalesce(total_tender_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS total_tender_awarded_value_fy_cumsum,
           CASE WHEN sdrf_tenders_awarded_value IS NULL THEN NULL ELSE sum(coalesce(sdrf_tenders_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS sdrf_tenders_awarded_value_fy_cumsum,
           CASE WHEN preparedness_measures_tenders_awarded_value IS NULL THEN NULL ELSE sum(coalesce(preparedness_measures_tenders_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS preparedness_measures_tenders_awarded_value_fy_cumsum,
           CASE WHEN immediate_measures_tenders_awarded_value IS NULL THEN NULL ELSE sum(coalesce(immediate_measures_tenders_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS immediate_measures_tenders_awarded_value_fy_cumsum,
           CASE WHEN sdrf_sanctions_awarded_value IS NULL THEN NULL ELSE sum(coalesce(sdrf_sanctions_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS sdrf_sanctions_awarded_value_fy_cumsum
FROM fy
