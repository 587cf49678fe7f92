-- Valid approvals per district, fiscal year and scheme: count and amount.
WITH clean AS (SELECT DISTINCT * FROM expense_ledger),
norm AS (
    SELECT c.approval_id,
           CASE
             WHEN regexp_matches(trim(c.financial_year), '^[0-9]{4}-[0-9]{2}$') THEN trim(c.financial_year)
             WHEN regexp_matches(trim(c.financial_year), '^[0-9]{4}-[0-9]{4}$')
               THEN substr(trim(c.financial_year), 1, 4) || '-' || substr(trim(c.financial_year), 8, 2)
           END AS financial_year,
           CAST(CASE lower(regexp_replace(c.month, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))
             WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2
             WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4
             WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7
             WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9
             WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11
             WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END AS INTEGER) AS month_number,
           l.object_id AS district_id,
           c.scheme, c.work_category, c.total_administrative_approval_amount_in_lakhs, c.approved_at
    FROM clean c
    LEFT JOIN district_lookup l
      ON lower(regexp_replace(l.district, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))
       = lower(regexp_replace(c.district_finalised, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))
),
valid AS (
    SELECT * FROM norm
    WHERE district_id IS NOT NULL AND month_number IS NOT NULL AND total_administrative_approval_amount_in_lakhs IS NOT NULL
)
SELECT district_id, financial_year, scheme, CAST(count(*) AS BIGINT) AS approvals,
       sum(total_administrative_approval_amount_in_lakhs) AS amount_lakhs
FROM valid GROUP BY district_id, financial_year, scheme
