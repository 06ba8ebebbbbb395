-- List cells that cannot be averaged, with the reason.
SELECT obs_id, 'frp' AS column_name, frp AS value,
  CASE WHEN trim(frp) = '' THEN 'empty_cell'
       WHEN list_bool_or(list_transform(list_transform(string_split(frp, ','), lambda t: trim(t)), lambda t: t = '')) THEN 'empty_token'
       ELSE 'bad_token' END AS reason
FROM fire_obs WHERE frp IS NOT NULL AND NOT list_bool_and(list_transform(list_transform(string_split(frp, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
UNION ALL
SELECT obs_id, 'acq_time' AS column_name, acq_time AS value,
  CASE WHEN trim(acq_time) = '' THEN 'empty_cell'
       WHEN list_bool_or(list_transform(list_transform(string_split(acq_time, ','), lambda t: trim(t)), lambda t: t = '')) THEN 'empty_token'
       ELSE 'bad_token' END AS reason
FROM fire_obs WHERE acq_time IS NOT NULL AND NOT list_bool_and(list_transform(list_transform(string_split(acq_time, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
UNION ALL
SELECT obs_id, 'Neighbour_frp' AS column_name, Neighbour_frp AS value,
  CASE WHEN trim(Neighbour_frp) = '' THEN 'empty_cell'
       WHEN list_bool_or(list_transform(list_transform(string_split(Neighbour_frp, ','), lambda t: trim(t)), lambda t: t = '')) THEN 'empty_token'
       ELSE 'bad_token' END AS reason
FROM fire_obs WHERE Neighbour_frp IS NOT NULL AND NOT list_bool_and(list_transform(list_transform(string_split(Neighbour_frp, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
UNION ALL
SELECT obs_id, 'Neighbour_acq_time' AS column_name, Neighbour_acq_time AS value,
  CASE WHEN trim(Neighbour_acq_time) = '' THEN 'empty_cell'
       WHEN list_bool_or(list_transform(list_transform(string_split(Neighbour_acq_time, ','), lambda t: trim(t)), lambda t: t = '')) THEN 'empty_token'
       ELSE 'bad_token' END AS reason
FROM fire_obs WHERE Neighbour_acq_time IS NOT NULL AND NOT list_bool_and(list_transform(list_transform(string_split(Neighbour_acq_time, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
