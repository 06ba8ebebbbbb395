-- One profile row per raw column: type, mean, sample deviation, range, missing values.
SELECT 0 AS position, 'obs_id' AS column_name, 'bigint' AS data_type, avg(CAST(obs_id AS DOUBLE)), stddev_samp(CAST(obs_id AS DOUBLE)), min(CAST(obs_id AS DOUBLE)), max(CAST(obs_id AS DOUBLE)), CAST(count(*) FILTER (WHERE obs_id IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE obs_id IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 1 AS position, 'Polygon_ID' AS column_name, 'bigint' AS data_type, avg(CAST(Polygon_ID AS DOUBLE)), stddev_samp(CAST(Polygon_ID AS DOUBLE)), min(CAST(Polygon_ID AS DOUBLE)), max(CAST(Polygon_ID AS DOUBLE)), CAST(count(*) FILTER (WHERE Polygon_ID IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Polygon_ID IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 2 AS position, 'acq_date' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(count(*) FILTER (WHERE acq_date IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE acq_date IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 3 AS position, 'acq_time' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(count(*) FILTER (WHERE acq_time IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE acq_time IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 4 AS position, 'frp' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(count(*) FILTER (WHERE frp IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE frp IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 5 AS position, 'Shape' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(count(*) FILTER (WHERE Shape IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Shape IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 6 AS position, 'area_km2' AS column_name, 'decimal(12,4)' AS data_type, avg(CAST(area_km2 AS DOUBLE)), stddev_samp(CAST(area_km2 AS DOUBLE)), min(CAST(area_km2 AS DOUBLE)), max(CAST(area_km2 AS DOUBLE)), CAST(count(*) FILTER (WHERE area_km2 IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE area_km2 IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 7 AS position, 'lc_class' AS column_name, 'smallint' AS data_type, avg(CAST(lc_class AS DOUBLE)), stddev_samp(CAST(lc_class AS DOUBLE)), min(CAST(lc_class AS DOUBLE)), max(CAST(lc_class AS DOUBLE)), CAST(count(*) FILTER (WHERE lc_class IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE lc_class IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 8 AS position, 'is_protected' AS column_name, 'tinyint' AS data_type, avg(CAST(is_protected AS DOUBLE)), stddev_samp(CAST(is_protected AS DOUBLE)), min(CAST(is_protected AS DOUBLE)), max(CAST(is_protected AS DOUBLE)), CAST(count(*) FILTER (WHERE is_protected IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_protected IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 9 AS position, 'CH_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(CH_mean) THEN CAST(CH_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (CH_mean IS NULL OR isnan(CH_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (CH_mean IS NULL OR isnan(CH_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 10 AS position, 'TEMP_ave' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(count(*) FILTER (WHERE TEMP_ave IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE TEMP_ave IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 11 AS position, 'WCOMP' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END), min(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END), max(CASE WHEN NOT isnan(WCOMP) THEN CAST(WCOMP AS DOUBLE) END), CAST(count(*) FILTER (WHERE (WCOMP IS NULL OR isnan(WCOMP))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (WCOMP IS NULL OR isnan(WCOMP))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 12 AS position, 'WDIR_ave' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END), min(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END), max(CASE WHEN NOT isnan(WDIR_ave) THEN CAST(WDIR_ave AS DOUBLE) END), CAST(count(*) FILTER (WHERE (WDIR_ave IS NULL OR isnan(WDIR_ave))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (WDIR_ave IS NULL OR isnan(WDIR_ave))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 13 AS position, 'Neighbour' AS column_name, 'bigint' AS data_type, avg(CAST(Neighbour AS DOUBLE)), stddev_samp(CAST(Neighbour AS DOUBLE)), min(CAST(Neighbour AS DOUBLE)), max(CAST(Neighbour AS DOUBLE)), CAST(count(*) FILTER (WHERE Neighbour IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Neighbour IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 14 AS position, 'Neighbour_frp' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(count(*) FILTER (WHERE Neighbour_frp IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Neighbour_frp IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 15 AS position, 'Neighbour_acq_time' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(count(*) FILTER (WHERE Neighbour_acq_time IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Neighbour_acq_time IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 16 AS position, 'Neighbour_Shape' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(count(*) FILTER (WHERE Neighbour_Shape IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Neighbour_Shape IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 17 AS position, 'Neighbour_c_longitude' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END), min(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END), max(CASE WHEN NOT isnan(Neighbour_c_longitude) THEN CAST(Neighbour_c_longitude AS DOUBLE) END), CAST(count(*) FILTER (WHERE (Neighbour_c_longitude IS NULL OR isnan(Neighbour_c_longitude))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (Neighbour_c_longitude IS NULL OR isnan(Neighbour_c_longitude))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 18 AS position, 'Neighbour_CH_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(Neighbour_CH_mean) THEN CAST(Neighbour_CH_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (Neighbour_CH_mean IS NULL OR isnan(Neighbour_CH_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (Neighbour_CH_mean IS NULL OR isnan(Neighbour_CH_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 19 AS position, 't2m_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END), min(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END), max(CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (t2m_min IS NULL OR isnan(t2m_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_min IS NULL OR isnan(t2m_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 20 AS position, 't2m_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END), min(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END), max(CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (t2m_max IS NULL OR isnan(t2m_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_max IS NULL OR isnan(t2m_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 21 AS position, 't2m_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (t2m_mean IS NULL OR isnan(t2m_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_mean IS NULL OR isnan(t2m_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 22 AS position, 't2m_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END), min(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END), max(CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (t2m_std IS NULL OR isnan(t2m_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_std IS NULL OR isnan(t2m_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 23 AS position, 't2m_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END), min(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END), max(CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (t2m_med IS NULL OR isnan(t2m_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_med IS NULL OR isnan(t2m_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 24 AS position, 'd2m_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END), min(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END), max(CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (d2m_min IS NULL OR isnan(d2m_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_min IS NULL OR isnan(d2m_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 25 AS position, 'd2m_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END), min(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END), max(CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (d2m_max IS NULL OR isnan(d2m_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_max IS NULL OR isnan(d2m_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 26 AS position, 'd2m_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (d2m_mean IS NULL OR isnan(d2m_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_mean IS NULL OR isnan(d2m_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 27 AS position, 'd2m_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END), min(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END), max(CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (d2m_std IS NULL OR isnan(d2m_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_std IS NULL OR isnan(d2m_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 28 AS position, 'd2m_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END), min(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END), max(CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (d2m_med IS NULL OR isnan(d2m_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_med IS NULL OR isnan(d2m_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 29 AS position, 'rh_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END), min(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END), max(CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (rh_min IS NULL OR isnan(rh_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_min IS NULL OR isnan(rh_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 30 AS position, 'rh_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END), min(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END), max(CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (rh_max IS NULL OR isnan(rh_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_max IS NULL OR isnan(rh_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 31 AS position, 'rh_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (rh_mean IS NULL OR isnan(rh_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_mean IS NULL OR isnan(rh_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 32 AS position, 'rh_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END), min(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END), max(CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (rh_std IS NULL OR isnan(rh_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_std IS NULL OR isnan(rh_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 33 AS position, 'rh_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END), min(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END), max(CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (rh_med IS NULL OR isnan(rh_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_med IS NULL OR isnan(rh_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 34 AS position, 'wspd_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END), min(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END), max(CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (wspd_min IS NULL OR isnan(wspd_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_min IS NULL OR isnan(wspd_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 35 AS position, 'wspd_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END), min(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END), max(CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (wspd_max IS NULL OR isnan(wspd_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_max IS NULL OR isnan(wspd_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 36 AS position, 'wspd_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (wspd_mean IS NULL OR isnan(wspd_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_mean IS NULL OR isnan(wspd_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 37 AS position, 'wspd_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END), min(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END), max(CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (wspd_std IS NULL OR isnan(wspd_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_std IS NULL OR isnan(wspd_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 38 AS position, 'wspd_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END), min(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END), max(CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (wspd_med IS NULL OR isnan(wspd_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_med IS NULL OR isnan(wspd_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 39 AS position, 'u10_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END), min(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END), max(CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (u10_min IS NULL OR isnan(u10_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_min IS NULL OR isnan(u10_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 40 AS position, 'u10_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END), min(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END), max(CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (u10_max IS NULL OR isnan(u10_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_max IS NULL OR isnan(u10_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 41 AS position, 'u10_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (u10_mean IS NULL OR isnan(u10_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_mean IS NULL OR isnan(u10_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 42 AS position, 'u10_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END), min(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END), max(CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (u10_std IS NULL OR isnan(u10_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_std IS NULL OR isnan(u10_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 43 AS position, 'u10_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END), min(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END), max(CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (u10_med IS NULL OR isnan(u10_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_med IS NULL OR isnan(u10_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 44 AS position, 'v10_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END), min(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END), max(CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (v10_min IS NULL OR isnan(v10_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_min IS NULL OR isnan(v10_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 45 AS position, 'v10_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END), min(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END), max(CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (v10_max IS NULL OR isnan(v10_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_max IS NULL OR isnan(v10_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 46 AS position, 'v10_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (v10_mean IS NULL OR isnan(v10_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_mean IS NULL OR isnan(v10_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 47 AS position, 'v10_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END), min(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END), max(CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (v10_std IS NULL OR isnan(v10_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_std IS NULL OR isnan(v10_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 48 AS position, 'v10_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END), min(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END), max(CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (v10_med IS NULL OR isnan(v10_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_med IS NULL OR isnan(v10_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 49 AS position, 'tp_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END), min(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END), max(CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (tp_min IS NULL OR isnan(tp_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_min IS NULL OR isnan(tp_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 50 AS position, 'tp_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END), min(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END), max(CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (tp_max IS NULL OR isnan(tp_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_max IS NULL OR isnan(tp_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 51 AS position, 'tp_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (tp_mean IS NULL OR isnan(tp_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_mean IS NULL OR isnan(tp_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 52 AS position, 'tp_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END), min(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END), max(CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (tp_std IS NULL OR isnan(tp_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_std IS NULL OR isnan(tp_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 53 AS position, 'tp_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END), min(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END), max(CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (tp_med IS NULL OR isnan(tp_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_med IS NULL OR isnan(tp_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 54 AS position, 'ssr_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END), min(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END), max(CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ssr_min IS NULL OR isnan(ssr_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_min IS NULL OR isnan(ssr_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 55 AS position, 'ssr_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END), min(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END), max(CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ssr_max IS NULL OR isnan(ssr_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_max IS NULL OR isnan(ssr_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 56 AS position, 'ssr_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ssr_mean IS NULL OR isnan(ssr_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_mean IS NULL OR isnan(ssr_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 57 AS position, 'ssr_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END), min(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END), max(CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ssr_std IS NULL OR isnan(ssr_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_std IS NULL OR isnan(ssr_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 58 AS position, 'ssr_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END), min(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END), max(CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ssr_med IS NULL OR isnan(ssr_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_med IS NULL OR isnan(ssr_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 59 AS position, 'swvl1_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END), min(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END), max(CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (swvl1_min IS NULL OR isnan(swvl1_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_min IS NULL OR isnan(swvl1_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 60 AS position, 'swvl1_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END), min(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END), max(CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (swvl1_max IS NULL OR isnan(swvl1_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_max IS NULL OR isnan(swvl1_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 61 AS position, 'swvl1_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (swvl1_mean IS NULL OR isnan(swvl1_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_mean IS NULL OR isnan(swvl1_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 62 AS position, 'swvl1_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END), min(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END), max(CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (swvl1_std IS NULL OR isnan(swvl1_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_std IS NULL OR isnan(swvl1_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 63 AS position, 'swvl1_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END), min(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END), max(CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (swvl1_med IS NULL OR isnan(swvl1_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_med IS NULL OR isnan(swvl1_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 64 AS position, 'lai_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END), min(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END), max(CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (lai_min IS NULL OR isnan(lai_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_min IS NULL OR isnan(lai_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 65 AS position, 'lai_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END), min(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END), max(CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (lai_max IS NULL OR isnan(lai_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_max IS NULL OR isnan(lai_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 66 AS position, 'lai_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (lai_mean IS NULL OR isnan(lai_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_mean IS NULL OR isnan(lai_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 67 AS position, 'lai_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END), min(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END), max(CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (lai_std IS NULL OR isnan(lai_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_std IS NULL OR isnan(lai_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 68 AS position, 'lai_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END), min(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END), max(CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (lai_med IS NULL OR isnan(lai_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_med IS NULL OR isnan(lai_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 69 AS position, 'ndvi_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END), min(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END), max(CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ndvi_min IS NULL OR isnan(ndvi_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_min IS NULL OR isnan(ndvi_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 70 AS position, 'ndvi_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END), min(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END), max(CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ndvi_max IS NULL OR isnan(ndvi_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_max IS NULL OR isnan(ndvi_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 71 AS position, 'ndvi_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ndvi_mean IS NULL OR isnan(ndvi_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_mean IS NULL OR isnan(ndvi_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 72 AS position, 'ndvi_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END), min(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END), max(CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ndvi_std IS NULL OR isnan(ndvi_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_std IS NULL OR isnan(ndvi_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 73 AS position, 'ndvi_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END), min(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END), max(CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ndvi_med IS NULL OR isnan(ndvi_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_med IS NULL OR isnan(ndvi_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 74 AS position, 'evi_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END), min(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END), max(CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (evi_min IS NULL OR isnan(evi_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_min IS NULL OR isnan(evi_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 75 AS position, 'evi_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END), min(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END), max(CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (evi_max IS NULL OR isnan(evi_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_max IS NULL OR isnan(evi_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 76 AS position, 'evi_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (evi_mean IS NULL OR isnan(evi_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_mean IS NULL OR isnan(evi_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 77 AS position, 'evi_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END), min(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END), max(CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (evi_std IS NULL OR isnan(evi_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_std IS NULL OR isnan(evi_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 78 AS position, 'evi_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END), min(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END), max(CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (evi_med IS NULL OR isnan(evi_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_med IS NULL OR isnan(evi_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 79 AS position, 'elev_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END), min(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END), max(CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (elev_min IS NULL OR isnan(elev_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_min IS NULL OR isnan(elev_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 80 AS position, 'elev_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END), min(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END), max(CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (elev_max IS NULL OR isnan(elev_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_max IS NULL OR isnan(elev_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 81 AS position, 'elev_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (elev_mean IS NULL OR isnan(elev_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_mean IS NULL OR isnan(elev_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 82 AS position, 'elev_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END), min(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END), max(CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (elev_std IS NULL OR isnan(elev_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_std IS NULL OR isnan(elev_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 83 AS position, 'elev_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END), min(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END), max(CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (elev_med IS NULL OR isnan(elev_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_med IS NULL OR isnan(elev_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 84 AS position, 'slope_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END), min(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END), max(CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (slope_min IS NULL OR isnan(slope_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_min IS NULL OR isnan(slope_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 85 AS position, 'slope_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END), min(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END), max(CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (slope_max IS NULL OR isnan(slope_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_max IS NULL OR isnan(slope_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 86 AS position, 'slope_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (slope_mean IS NULL OR isnan(slope_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_mean IS NULL OR isnan(slope_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 87 AS position, 'slope_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END), min(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END), max(CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (slope_std IS NULL OR isnan(slope_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_std IS NULL OR isnan(slope_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 88 AS position, 'slope_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END), min(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END), max(CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (slope_med IS NULL OR isnan(slope_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_med IS NULL OR isnan(slope_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 89 AS position, 'ffmc_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END), min(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END), max(CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ffmc_min IS NULL OR isnan(ffmc_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_min IS NULL OR isnan(ffmc_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 90 AS position, 'ffmc_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END), min(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END), max(CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ffmc_max IS NULL OR isnan(ffmc_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_max IS NULL OR isnan(ffmc_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 91 AS position, 'ffmc_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ffmc_mean IS NULL OR isnan(ffmc_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_mean IS NULL OR isnan(ffmc_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 92 AS position, 'ffmc_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END), min(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END), max(CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ffmc_std IS NULL OR isnan(ffmc_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_std IS NULL OR isnan(ffmc_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 93 AS position, 'ffmc_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END), min(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END), max(CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (ffmc_med IS NULL OR isnan(ffmc_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_med IS NULL OR isnan(ffmc_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 94 AS position, 'dmc_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END), min(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END), max(CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dmc_min IS NULL OR isnan(dmc_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_min IS NULL OR isnan(dmc_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 95 AS position, 'dmc_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END), min(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END), max(CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dmc_max IS NULL OR isnan(dmc_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_max IS NULL OR isnan(dmc_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 96 AS position, 'dmc_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dmc_mean IS NULL OR isnan(dmc_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_mean IS NULL OR isnan(dmc_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 97 AS position, 'dmc_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END), min(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END), max(CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dmc_std IS NULL OR isnan(dmc_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_std IS NULL OR isnan(dmc_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 98 AS position, 'dmc_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END), min(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END), max(CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dmc_med IS NULL OR isnan(dmc_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_med IS NULL OR isnan(dmc_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 99 AS position, 'dc_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END), min(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END), max(CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dc_min IS NULL OR isnan(dc_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_min IS NULL OR isnan(dc_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 100 AS position, 'dc_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END), min(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END), max(CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dc_max IS NULL OR isnan(dc_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_max IS NULL OR isnan(dc_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 101 AS position, 'dc_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dc_mean IS NULL OR isnan(dc_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_mean IS NULL OR isnan(dc_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 102 AS position, 'dc_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END), min(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END), max(CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dc_std IS NULL OR isnan(dc_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_std IS NULL OR isnan(dc_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 103 AS position, 'dc_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END), min(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END), max(CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (dc_med IS NULL OR isnan(dc_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_med IS NULL OR isnan(dc_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 104 AS position, 'isi_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END), min(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END), max(CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (isi_min IS NULL OR isnan(isi_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_min IS NULL OR isnan(isi_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 105 AS position, 'isi_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END), min(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END), max(CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (isi_max IS NULL OR isnan(isi_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_max IS NULL OR isnan(isi_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 106 AS position, 'isi_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (isi_mean IS NULL OR isnan(isi_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_mean IS NULL OR isnan(isi_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 107 AS position, 'isi_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END), min(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END), max(CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (isi_std IS NULL OR isnan(isi_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_std IS NULL OR isnan(isi_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 108 AS position, 'isi_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END), min(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END), max(CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (isi_med IS NULL OR isnan(isi_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_med IS NULL OR isnan(isi_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 109 AS position, 'bui_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END), min(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END), max(CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (bui_min IS NULL OR isnan(bui_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_min IS NULL OR isnan(bui_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 110 AS position, 'bui_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END), min(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END), max(CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (bui_max IS NULL OR isnan(bui_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_max IS NULL OR isnan(bui_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 111 AS position, 'bui_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (bui_mean IS NULL OR isnan(bui_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_mean IS NULL OR isnan(bui_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 112 AS position, 'bui_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END), min(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END), max(CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (bui_std IS NULL OR isnan(bui_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_std IS NULL OR isnan(bui_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 113 AS position, 'bui_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END), min(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END), max(CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (bui_med IS NULL OR isnan(bui_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_med IS NULL OR isnan(bui_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 114 AS position, 'fwi_min' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END), min(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END), max(CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END), CAST(count(*) FILTER (WHERE (fwi_min IS NULL OR isnan(fwi_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_min IS NULL OR isnan(fwi_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 115 AS position, 'fwi_max' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END), min(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END), max(CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END), CAST(count(*) FILTER (WHERE (fwi_max IS NULL OR isnan(fwi_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_max IS NULL OR isnan(fwi_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 116 AS position, 'fwi_mean' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END), min(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END), max(CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END), CAST(count(*) FILTER (WHERE (fwi_mean IS NULL OR isnan(fwi_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_mean IS NULL OR isnan(fwi_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 117 AS position, 'fwi_std' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END), min(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END), max(CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END), CAST(count(*) FILTER (WHERE (fwi_std IS NULL OR isnan(fwi_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_std IS NULL OR isnan(fwi_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 118 AS position, 'fwi_med' AS column_name, 'double' AS data_type, avg(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END), stddev_samp(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END), min(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END), max(CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END), CAST(count(*) FILTER (WHERE (fwi_med IS NULL OR isnan(fwi_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_med IS NULL OR isnan(fwi_med))) / count(*) END AS null_percentage FROM fire_obs
