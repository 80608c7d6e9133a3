WITH filled AS (
    SELECT 'readings' AS table_name, (SELECT count(*) FROM raw) AS n_rows, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM raw) ON COLUMNS(*))
    UNION ALL
    SELECT 'zones', (SELECT count(*) FROM zone_register), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM zone_register) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, n_rows,
       count(*) OVER (PARTITION BY table_name)::INT AS n_columns, n_rows - value AS n_missing
FROM filled
