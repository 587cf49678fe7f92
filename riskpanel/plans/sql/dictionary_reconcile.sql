-- Panel column names (lower case, '_' as '-') and dictionary slugs found on one side only.
WITH panel AS (
    SELECT DISTINCT replace(lower(column_name), '_', '-') AS name
    FROM information_schema.columns WHERE table_name = 'flood_panel'
),
slugs AS (SELECT DISTINCT indicator_slug AS name FROM indicator_dictionary)
SELECT name, 'panel_only' AS side FROM (SELECT name FROM panel EXCEPT SELECT name FROM slugs)
UNION ALL
SELECT name, 'dictionary_only' AS side FROM (SELECT name FROM slugs EXCEPT SELECT name FROM panel)
