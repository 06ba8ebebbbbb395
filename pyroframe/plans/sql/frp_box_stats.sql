-- Box-plot statistics of the cleaned target.
WITH f AS (
  SELECT * EXCLUDE (TEMP_ave, Shape, Neighbour_Shape, acq_date, frp, acq_time, Neighbour_frp, Neighbour_acq_time),
    CASE WHEN frp IS NOT NULL AND list_bool_and(list_transform(string_split(frp, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(frp, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS frp,
    CASE WHEN acq_time IS NOT NULL AND list_bool_and(list_transform(string_split(acq_time, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(acq_time, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS acq_time,
    CASE WHEN Neighbour_frp IS NOT NULL AND list_bool_and(list_transform(string_split(Neighbour_frp, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(Neighbour_frp, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS Neighbour_frp,
    CASE WHEN Neighbour_acq_time IS NOT NULL AND list_bool_and(list_transform(string_split(Neighbour_acq_time, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(Neighbour_acq_time, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS Neighbour_acq_time,
    CASE WHEN regexp_full_match(coalesce(acq_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(acq_date, '%Y-%m-%d')::DATE END AS d
  FROM fire_obs),
qs AS (SELECT quantile_cont(CAST(frp AS DOUBLE), 0.25) q1, quantile_cont(CAST(frp AS DOUBLE), 0.75) q3 FROM f WHERE frp IS NOT NULL AND NOT isnan(frp)),
kept AS (SELECT f.* FROM f, qs WHERE CAST(frp AS DOUBLE) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
processed AS (SELECT * FROM kept WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS(* EXCLUDE (d))::DOUBLE)),
v AS (SELECT CAST(frp AS DOUBLE) AS x FROM processed),
b AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT q1, med AS median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1)) AS BIGINT) AS fliers_low,
       CAST(count(*) FILTER (WHERE x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS fliers_high
FROM v, b GROUP BY q1, med, q3
