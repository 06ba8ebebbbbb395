-- Every column with its type; numeric columns with count, mean, deviation, range and exact quartiles.
(SELECT 'obs_id' AS column_name, 'bigint' AS data_type, CAST(count(CAST(obs_id AS DOUBLE)) AS BIGINT) AS count, avg(CAST(obs_id AS DOUBLE)) AS mean, stddev_samp(CAST(obs_id AS DOUBLE)) AS std, min(CAST(obs_id AS DOUBLE)) AS min, quantile_cont(CAST(obs_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(obs_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(obs_id AS DOUBLE), 0.75) AS q75, max(CAST(obs_id AS DOUBLE)) AS max FROM fire_obs)
UNION ALL
(SELECT 'Polygon_ID' AS column_name, 'bigint' AS data_type, CAST(count(CAST(Polygon_ID AS DOUBLE)) AS BIGINT) AS count, avg(CAST(Polygon_ID AS DOUBLE)) AS mean, stddev_samp(CAST(Polygon_ID AS DOUBLE)) AS std, min(CAST(Polygon_ID AS DOUBLE)) AS min, quantile_cont(CAST(Polygon_ID AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(Polygon_ID AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(Polygon_ID AS DOUBLE), 0.75) AS q75, max(CAST(Polygon_ID AS DOUBLE)) AS max FROM fire_obs)
UNION ALL
(SELECT 'acq_date', 'string', CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM fire_obs LIMIT 1)
UNION ALL
(SELECT 'acq_time', 'string', CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM fire_obs LIMIT 1)
UNION ALL
(SELECT 'frp', 'string', CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM fire_obs LIMIT 1)
UNION ALL
(SELECT 'Shape', 'string', CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM fire_obs LIMIT 1)
UNION ALL
(SELECT 'area_km2' AS column_name, 'decimal(12,4)' AS data_type, CAST(count(CAST(area_km2 AS DOUBLE)) AS BIGINT) AS count, avg(CAST(area_km2 AS DOUBLE)) AS mean, stddev_samp(CAST(area_km2 AS DOUBLE)) AS std, min(CAST(area_km2 AS DOUBLE)) AS min, quantile_cont(CAST(area_km2 AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(area_km2 AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(area_km2 AS DOUBLE), 0.75) AS q75, max(CAST(area_km2 AS DOUBLE)) AS max FROM fire_obs)
UNION ALL
(SELECT 'lc_class' AS column_name, 'smallint' AS data_type, CAST(count(CAST(lc_class AS DOUBLE)) AS BIGINT) AS count, avg(CAST(lc_class AS DOUBLE)) AS mean, stddev_samp(CAST(lc_class AS DOUBLE)) AS std, min(CAST(lc_class AS DOUBLE)) AS min, quantile_cont(CAST(lc_class AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(lc_class AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(lc_class AS DOUBLE), 0.75) AS q75, max(CAST(lc_class AS DOUBLE)) AS max FROM fire_obs)
UNION ALL
(SELECT 'is_protected' AS column_name, 'tinyint' AS data_type, CAST(count(CAST(is_protected AS DOUBLE)) AS BIGINT) AS count, avg(CAST(is_protected AS DOUBLE)) AS mean, stddev_samp(CAST(is_protected AS DOUBLE)) AS std, min(CAST(is_protected AS DOUBLE)) AS min, quantile_cont(CAST(is_protected AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(is_protected AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(is_protected AS DOUBLE), 0.75) AS q75, max(CAST(is_protected AS DOUBLE)) AS max FROM fire_obs)
UNION ALL
(SELECT 'CH_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'TEMP_ave', 'string', CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM fire_obs LIMIT 1)
UNION ALL
(SELECT 'WCOMP' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'WDIR_ave' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'Neighbour' AS column_name, 'bigint' AS data_type, CAST(count(CAST(Neighbour AS DOUBLE)) AS BIGINT) AS count, avg(CAST(Neighbour AS DOUBLE)) AS mean, stddev_samp(CAST(Neighbour AS DOUBLE)) AS std, min(CAST(Neighbour AS DOUBLE)) AS min, quantile_cont(CAST(Neighbour AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(Neighbour AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(Neighbour AS DOUBLE), 0.75) AS q75, max(CAST(Neighbour AS DOUBLE)) AS max FROM fire_obs)
UNION ALL
(SELECT 'Neighbour_frp', 'string', CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM fire_obs LIMIT 1)
UNION ALL
(SELECT 'Neighbour_acq_time', 'string', CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM fire_obs LIMIT 1)
UNION ALL
(SELECT 'Neighbour_Shape', 'string', CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM fire_obs LIMIT 1)
UNION ALL
(SELECT 'Neighbour_c_longitude' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'Neighbour_CH_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 't2m_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 't2m_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 't2m_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 't2m_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 't2m_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'd2m_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'd2m_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'd2m_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'd2m_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'd2m_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'rh_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'rh_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'rh_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'rh_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'rh_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'wspd_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'wspd_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'wspd_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'wspd_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'wspd_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'u10_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'u10_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'u10_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'u10_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'u10_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'v10_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'v10_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'v10_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'v10_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'v10_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'tp_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'tp_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'tp_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'tp_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'tp_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ssr_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ssr_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ssr_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ssr_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ssr_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'swvl1_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'swvl1_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'swvl1_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'swvl1_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'swvl1_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'lai_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'lai_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'lai_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'lai_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'lai_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ndvi_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ndvi_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ndvi_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ndvi_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ndvi_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'evi_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'evi_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'evi_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'evi_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'evi_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'elev_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'elev_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'elev_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'elev_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'elev_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'slope_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'slope_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'slope_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'slope_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'slope_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ffmc_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ffmc_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ffmc_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ffmc_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'ffmc_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dmc_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dmc_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dmc_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dmc_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dmc_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dc_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dc_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dc_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dc_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'dc_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'isi_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'isi_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'isi_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'isi_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'isi_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'bui_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'bui_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'bui_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'bui_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'bui_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'fwi_min' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'fwi_max' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'fwi_mean' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'fwi_std' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END) AS max FROM fire_obs)
UNION ALL
(SELECT 'fwi_med' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END) AS max FROM fire_obs)
