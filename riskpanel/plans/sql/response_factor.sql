-- Fiscal-year running spend totals, scaled per month and summed, cut at reversed mean-plus-sigma bands.
WITH cur AS (
    SELECT object_id, timeperiod,
           CASE WHEN isnan(total_tender_awarded_value) THEN NULL ELSE total_tender_awarded_value END AS total_tender_awarded_value,
           CASE WHEN isnan(sdrf_sanctions_awarded_value) THEN NULL ELSE sdrf_sanctions_awarded_value END AS sdrf_sanctions_awarded_value,
           CASE WHEN isnan(sdrf_tenders_awarded_value) THEN NULL ELSE sdrf_tenders_awarded_value END AS sdrf_tenders_awarded_value
    FROM flood_panel
    WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
    QUALIFY row_number() OVER (PARTITION BY object_id, timeperiod ORDER BY ingested_at DESC) = 1
),
fy AS (SELECT *, CASE WHEN CAST(substr(timeperiod, 6, 2) AS INTEGER) >= 4
         THEN substr(timeperiod, 1, 4) || '-' || CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) + 1 AS VARCHAR)
         ELSE CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '-' || substr(timeperiod, 1, 4)
    END AS financial_year FROM cur),
totals AS (
    SELECT object_id, timeperiod, financial_year,
           CASE WHEN total_tender_awarded_value IS NULL THEN NULL ELSE sum(coalesce(total_tender_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS total_tender_awarded_value_fy_cumsum,
           CASE WHEN sdrf_sanctions_awarded_value IS NULL THEN NULL ELSE sum(coalesce(sdrf_sanctions_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS sdrf_sanctions_awarded_value_fy_cumsum,
           CASE WHEN sdrf_tenders_awarded_value IS NULL THEN NULL ELSE sum(coalesce(sdrf_tenders_awarded_value, 0.0)) OVER (PARTITION BY object_id, financial_year ORDER BY timeperiod ROWS UNBOUNDED PRECEDING) END AS sdrf_tenders_awarded_value_fy_cumsum
    FROM fy
),
st AS (SELECT timeperiod, min(total_tender_awarded_value_fy_cumsum) AS mn_total_tender_awarded_value_fy_cumsum, max(total_tender_awarded_value_fy_cumsum) AS mx_total_tender_awarded_value_fy_cumsum, min(sdrf_sanctions_awarded_value_fy_cumsum) AS mn_sdrf_sanctions_awarded_value_fy_cumsum, max(sdrf_sanctions_awarded_value_fy_cumsum) AS mx_sdrf_sanctions_awarded_value_fy_cumsum, min(sdrf_tenders_awarded_value_fy_cumsum) AS mn_sdrf_tenders_awarded_value_fy_cumsum, max(sdrf_tenders_awarded_value_fy_cumsum) AS mx_sdrf_tenders_awarded_value_fy_cumsum FROM totals GROUP BY timeperiod),
scored AS (
    SELECT object_id, timeperiod, financial_year, 0.0 + coalesce(CASE WHEN total_tender_awarded_value_fy_cumsum IS NULL THEN NULL WHEN st.mx_total_tender_awarded_value_fy_cumsum = st.mn_total_tender_awarded_value_fy_cumsum THEN 0.0 ELSE (total_tender_awarded_value_fy_cumsum - st.mn_total_tender_awarded_value_fy_cumsum) / (st.mx_total_tender_awarded_value_fy_cumsum - st.mn_total_tender_awarded_value_fy_cumsum) END, 0.0) + coalesce(CASE WHEN sdrf_sanctions_awarded_value_fy_cumsum IS NULL THEN NULL WHEN st.mx_sdrf_sanctions_awarded_value_fy_cumsum = st.mn_sdrf_sanctions_awarded_value_fy_cumsum THEN 0.0 ELSE (sdrf_sanctions_awarded_value_fy_cumsum - st.mn_sdrf_sanctions_awarded_value_fy_cumsum) / (st.mx_sdrf_sanctions_awarded_value_fy_cumsum - st.mn_sdrf_sanctions_awarded_value_fy_cumsum) END, 0.0) + coalesce(CASE WHEN sdrf_tenders_awarded_value_fy_cumsum IS NULL THEN NULL WHEN st.mx_sdrf_tenders_awarded_value_fy_cumsum = st.mn_sdrf_tenders_awarded_value_fy_cumsum THEN 0.0 ELSE (sdrf_tenders_awarded_value_fy_cumsum - st.mn_sdrf_tenders_awarded_value_fy_cumsum) / (st.mx_sdrf_tenders_awarded_value_fy_cumsum - st.mn_sdrf_tenders_awarded_value_fy_cumsum) END, 0.0) AS response_score
    FROM totals JOIN st USING (timeperiod)
),
bands AS (SELECT timeperiod, avg(response_score) AS m, stddev_samp(response_score) AS s FROM scored GROUP BY timeperiod),
response AS (
    SELECT object_id, timeperiod, financial_year, response_score,
           CAST(6 - (1 + coalesce(m + 0.0 * s < response_score, false)::INT + coalesce(m + 1.0 * s < response_score, false)::INT + coalesce(m + 2.0 * s < response_score, false)::INT + coalesce(m + 3.0 * s < response_score, false)::INT) AS INTEGER) AS government_response
    FROM scored JOIN bands USING (timeperiod)
)
SELECT object_id, timeperiod, financial_year, response_score, government_response FROM response
