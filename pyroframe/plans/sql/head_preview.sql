-- The 100 rows with the smallest record id, list, date and shape columns.
SELECT obs_id, frp, acq_date, acq_time, Neighbour_frp, Neighbour_acq_time, Shape, Neighbour_Shape
FROM fire_obs ORDER BY obs_id LIMIT 100
