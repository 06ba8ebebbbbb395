-- Float means of the four comma-separated list columns.
SELECT obs_id, CASE WHEN frp IS NOT NULL AND list_bool_and(list_transform(string_split(frp, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(frp, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS frp, CASE WHEN acq_time IS NOT NULL AND list_bool_and(list_transform(string_split(acq_time, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(acq_time, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS acq_time,
       CASE WHEN Neighbour_frp IS NOT NULL AND list_bool_and(list_transform(string_split(Neighbour_frp, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(Neighbour_frp, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS Neighbour_frp, CASE WHEN Neighbour_acq_time IS NOT NULL AND list_bool_and(list_transform(string_split(Neighbour_acq_time, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(Neighbour_acq_time, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS Neighbour_acq_time
FROM fire_obs
