-- The raw columns in order with their SQL type names.
SELECT CAST(row_number() OVER () - 1 AS INT) AS position, column_name,
       CASE WHEN column_type = 'VARCHAR' THEN 'string' ELSE replace(lower(column_type), ' ', '') END AS data_type
FROM (DESCRIBE fire_obs)
