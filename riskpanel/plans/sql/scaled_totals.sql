-- Approved amounts per normalised financial year and overall, and the same times 0.012.
WITH clean AS (
    SELECT DISTINCT * FROM expense_ledger
),
norm AS (
    SELECT CASE
             WHEN regexp_matches(trim(financial_year), '^[0-9]{4}-[0-9]{2}$') THEN trim(financial_year)
             WHEN regexp_matches(trim(financial_year), '^[0-9]{4}-[0-9]{4}$')
               THEN substr(trim(financial_year), 1, 4) || '-' || substr(trim(financial_year), 8, 2)
           END AS financial_year,
           total_administrative_approval_amount_in_lakhs AS amount
    FROM clean
),
years AS (
    SELECT financial_year, sum(amount) AS total_lakhs FROM norm GROUP BY financial_year
)
SELECT financial_year, total_lakhs, total_lakhs * 0.012 AS scaled FROM years
UNION ALL
SELECT NULL, sum(total_lakhs), sum(total_lakhs) * 0.012 FROM years
