-- Distinct valid periods with fiscal year (April-March), month and monsoon flag.
SELECT DISTINCT
    timeperiod,
    CASE WHEN CAST(substr(timeperiod, 6, 2) AS INTEGER) >= 4
         THEN substr(timeperiod, 1, 4) || '-' || CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) + 1 AS VARCHAR)
         ELSE CAST(CAST(substr(timeperiod, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '-' || substr(timeperiod, 1, 4)
    END AS financial_year,
    CAST(substr(timeperiod, 6, 2) AS INTEGER) AS month_number,
    CAST(substr(timeperiod, 6, 2) AS INTEGER) BETWEEN 6 AND 9 AS monsoon
FROM flood_panel
WHERE regexp_matches(timeperiod, '^[0-9]{4}_(0[1-9]|1[0-2])$')
