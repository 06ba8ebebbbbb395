-- Exact quartiles and interquartile fences of the raw target list means.
WITH v AS (SELECT CAST(CASE WHEN frp IS NOT NULL AND list_bool_and(list_transform(string_split(frp, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(frp, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS DOUBLE) AS x FROM fire_obs),
q AS (SELECT count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v WHERE x IS NOT NULL)
SELECT CAST(n AS BIGINT) AS n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
