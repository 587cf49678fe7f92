-- Kebab-case export name of every panel column in schema order, flagging names that another column shares.
WITH cols AS (
    SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
           replace(replace(lower(column_name), '_', '-'), ' ', '-') AS export_name
    FROM information_schema.columns WHERE table_name = 'flood_panel'
)
SELECT position, column_name, export_name, count(*) OVER (PARTITION BY export_name) > 1 AS collides
FROM cols
