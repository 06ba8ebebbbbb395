-- Date parts and season flags of the acquisition date text.
SELECT obs_id, d AS acq_date, CAST(year(d) AS INT) AS acq_year, CAST(month(d) AS INT) AS acq_month, CAST(day(d) AS INT) AS acq_day, CAST(dayofweek(d) + 1 AS INT) AS acq_day_of_the_week, CAST(day(d) AS INT) AS acq_day_of_the_month, CAST(coalesce(month(d) IN (3, 4, 5), false) AS INT) AS acq_spring, CAST(coalesce(month(d) IN (6, 7, 8), false) AS INT) AS acq_summer, CAST(coalesce(month(d) IN (9, 10, 11), false) AS INT) AS acq_fall, CAST(coalesce(month(d) IN (12, 1, 2), false) AS INT) AS acq_winter FROM (SELECT obs_id, CASE WHEN regexp_full_match(coalesce(acq_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(acq_date, '%Y-%m-%d')::DATE END AS d FROM fire_obs)
