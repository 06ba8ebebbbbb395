-- Missing values per column with their share of rows.
SELECT 'obs_id' AS column_name, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE obs_id IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'Polygon_ID' AS column_name, CAST(count(*) FILTER (WHERE Polygon_ID IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Polygon_ID IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'acq_date' AS column_name, CAST(count(*) FILTER (WHERE acq_date IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE acq_date IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'acq_time' AS column_name, CAST(count(*) FILTER (WHERE acq_time IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE acq_time IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'frp' AS column_name, CAST(count(*) FILTER (WHERE frp IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE frp IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'Shape' AS column_name, CAST(count(*) FILTER (WHERE Shape IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Shape IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'area_km2' AS column_name, CAST(count(*) FILTER (WHERE area_km2 IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE area_km2 IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'lc_class' AS column_name, CAST(count(*) FILTER (WHERE lc_class IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE lc_class IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'is_protected' AS column_name, CAST(count(*) FILTER (WHERE is_protected IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_protected IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'CH_mean' AS column_name, CAST(count(*) FILTER (WHERE (CH_mean IS NULL OR isnan(CH_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (CH_mean IS NULL OR isnan(CH_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'TEMP_ave' AS column_name, CAST(count(*) FILTER (WHERE TEMP_ave IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE TEMP_ave IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'WCOMP' AS column_name, CAST(count(*) FILTER (WHERE (WCOMP IS NULL OR isnan(WCOMP))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (WCOMP IS NULL OR isnan(WCOMP))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'WDIR_ave' AS column_name, CAST(count(*) FILTER (WHERE (WDIR_ave IS NULL OR isnan(WDIR_ave))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (WDIR_ave IS NULL OR isnan(WDIR_ave))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'Neighbour' AS column_name, CAST(count(*) FILTER (WHERE Neighbour IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Neighbour IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'Neighbour_frp' AS column_name, CAST(count(*) FILTER (WHERE Neighbour_frp IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Neighbour_frp IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'Neighbour_acq_time' AS column_name, CAST(count(*) FILTER (WHERE Neighbour_acq_time IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Neighbour_acq_time IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'Neighbour_Shape' AS column_name, CAST(count(*) FILTER (WHERE Neighbour_Shape IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Neighbour_Shape IS NULL) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'Neighbour_c_longitude' AS column_name, CAST(count(*) FILTER (WHERE (Neighbour_c_longitude IS NULL OR isnan(Neighbour_c_longitude))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (Neighbour_c_longitude IS NULL OR isnan(Neighbour_c_longitude))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'Neighbour_CH_mean' AS column_name, CAST(count(*) FILTER (WHERE (Neighbour_CH_mean IS NULL OR isnan(Neighbour_CH_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (Neighbour_CH_mean IS NULL OR isnan(Neighbour_CH_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 't2m_min' AS column_name, CAST(count(*) FILTER (WHERE (t2m_min IS NULL OR isnan(t2m_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_min IS NULL OR isnan(t2m_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 't2m_max' AS column_name, CAST(count(*) FILTER (WHERE (t2m_max IS NULL OR isnan(t2m_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_max IS NULL OR isnan(t2m_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 't2m_mean' AS column_name, CAST(count(*) FILTER (WHERE (t2m_mean IS NULL OR isnan(t2m_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_mean IS NULL OR isnan(t2m_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 't2m_std' AS column_name, CAST(count(*) FILTER (WHERE (t2m_std IS NULL OR isnan(t2m_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_std IS NULL OR isnan(t2m_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 't2m_med' AS column_name, CAST(count(*) FILTER (WHERE (t2m_med IS NULL OR isnan(t2m_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (t2m_med IS NULL OR isnan(t2m_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'd2m_min' AS column_name, CAST(count(*) FILTER (WHERE (d2m_min IS NULL OR isnan(d2m_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_min IS NULL OR isnan(d2m_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'd2m_max' AS column_name, CAST(count(*) FILTER (WHERE (d2m_max IS NULL OR isnan(d2m_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_max IS NULL OR isnan(d2m_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'd2m_mean' AS column_name, CAST(count(*) FILTER (WHERE (d2m_mean IS NULL OR isnan(d2m_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_mean IS NULL OR isnan(d2m_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'd2m_std' AS column_name, CAST(count(*) FILTER (WHERE (d2m_std IS NULL OR isnan(d2m_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_std IS NULL OR isnan(d2m_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'd2m_med' AS column_name, CAST(count(*) FILTER (WHERE (d2m_med IS NULL OR isnan(d2m_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (d2m_med IS NULL OR isnan(d2m_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'rh_min' AS column_name, CAST(count(*) FILTER (WHERE (rh_min IS NULL OR isnan(rh_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_min IS NULL OR isnan(rh_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'rh_max' AS column_name, CAST(count(*) FILTER (WHERE (rh_max IS NULL OR isnan(rh_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_max IS NULL OR isnan(rh_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'rh_mean' AS column_name, CAST(count(*) FILTER (WHERE (rh_mean IS NULL OR isnan(rh_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_mean IS NULL OR isnan(rh_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'rh_std' AS column_name, CAST(count(*) FILTER (WHERE (rh_std IS NULL OR isnan(rh_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_std IS NULL OR isnan(rh_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'rh_med' AS column_name, CAST(count(*) FILTER (WHERE (rh_med IS NULL OR isnan(rh_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (rh_med IS NULL OR isnan(rh_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'wspd_min' AS column_name, CAST(count(*) FILTER (WHERE (wspd_min IS NULL OR isnan(wspd_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_min IS NULL OR isnan(wspd_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'wspd_max' AS column_name, CAST(count(*) FILTER (WHERE (wspd_max IS NULL OR isnan(wspd_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_max IS NULL OR isnan(wspd_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'wspd_mean' AS column_name, CAST(count(*) FILTER (WHERE (wspd_mean IS NULL OR isnan(wspd_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_mean IS NULL OR isnan(wspd_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'wspd_std' AS column_name, CAST(count(*) FILTER (WHERE (wspd_std IS NULL OR isnan(wspd_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_std IS NULL OR isnan(wspd_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'wspd_med' AS column_name, CAST(count(*) FILTER (WHERE (wspd_med IS NULL OR isnan(wspd_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (wspd_med IS NULL OR isnan(wspd_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'u10_min' AS column_name, CAST(count(*) FILTER (WHERE (u10_min IS NULL OR isnan(u10_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_min IS NULL OR isnan(u10_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'u10_max' AS column_name, CAST(count(*) FILTER (WHERE (u10_max IS NULL OR isnan(u10_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_max IS NULL OR isnan(u10_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'u10_mean' AS column_name, CAST(count(*) FILTER (WHERE (u10_mean IS NULL OR isnan(u10_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_mean IS NULL OR isnan(u10_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'u10_std' AS column_name, CAST(count(*) FILTER (WHERE (u10_std IS NULL OR isnan(u10_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_std IS NULL OR isnan(u10_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'u10_med' AS column_name, CAST(count(*) FILTER (WHERE (u10_med IS NULL OR isnan(u10_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (u10_med IS NULL OR isnan(u10_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'v10_min' AS column_name, CAST(count(*) FILTER (WHERE (v10_min IS NULL OR isnan(v10_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_min IS NULL OR isnan(v10_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'v10_max' AS column_name, CAST(count(*) FILTER (WHERE (v10_max IS NULL OR isnan(v10_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_max IS NULL OR isnan(v10_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'v10_mean' AS column_name, CAST(count(*) FILTER (WHERE (v10_mean IS NULL OR isnan(v10_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_mean IS NULL OR isnan(v10_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'v10_std' AS column_name, CAST(count(*) FILTER (WHERE (v10_std IS NULL OR isnan(v10_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_std IS NULL OR isnan(v10_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'v10_med' AS column_name, CAST(count(*) FILTER (WHERE (v10_med IS NULL OR isnan(v10_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (v10_med IS NULL OR isnan(v10_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'tp_min' AS column_name, CAST(count(*) FILTER (WHERE (tp_min IS NULL OR isnan(tp_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_min IS NULL OR isnan(tp_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'tp_max' AS column_name, CAST(count(*) FILTER (WHERE (tp_max IS NULL OR isnan(tp_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_max IS NULL OR isnan(tp_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'tp_mean' AS column_name, CAST(count(*) FILTER (WHERE (tp_mean IS NULL OR isnan(tp_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_mean IS NULL OR isnan(tp_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'tp_std' AS column_name, CAST(count(*) FILTER (WHERE (tp_std IS NULL OR isnan(tp_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_std IS NULL OR isnan(tp_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'tp_med' AS column_name, CAST(count(*) FILTER (WHERE (tp_med IS NULL OR isnan(tp_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (tp_med IS NULL OR isnan(tp_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ssr_min' AS column_name, CAST(count(*) FILTER (WHERE (ssr_min IS NULL OR isnan(ssr_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_min IS NULL OR isnan(ssr_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ssr_max' AS column_name, CAST(count(*) FILTER (WHERE (ssr_max IS NULL OR isnan(ssr_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_max IS NULL OR isnan(ssr_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ssr_mean' AS column_name, CAST(count(*) FILTER (WHERE (ssr_mean IS NULL OR isnan(ssr_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_mean IS NULL OR isnan(ssr_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ssr_std' AS column_name, CAST(count(*) FILTER (WHERE (ssr_std IS NULL OR isnan(ssr_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_std IS NULL OR isnan(ssr_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ssr_med' AS column_name, CAST(count(*) FILTER (WHERE (ssr_med IS NULL OR isnan(ssr_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ssr_med IS NULL OR isnan(ssr_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'swvl1_min' AS column_name, CAST(count(*) FILTER (WHERE (swvl1_min IS NULL OR isnan(swvl1_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_min IS NULL OR isnan(swvl1_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'swvl1_max' AS column_name, CAST(count(*) FILTER (WHERE (swvl1_max IS NULL OR isnan(swvl1_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_max IS NULL OR isnan(swvl1_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'swvl1_mean' AS column_name, CAST(count(*) FILTER (WHERE (swvl1_mean IS NULL OR isnan(swvl1_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_mean IS NULL OR isnan(swvl1_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'swvl1_std' AS column_name, CAST(count(*) FILTER (WHERE (swvl1_std IS NULL OR isnan(swvl1_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_std IS NULL OR isnan(swvl1_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'swvl1_med' AS column_name, CAST(count(*) FILTER (WHERE (swvl1_med IS NULL OR isnan(swvl1_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (swvl1_med IS NULL OR isnan(swvl1_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'lai_min' AS column_name, CAST(count(*) FILTER (WHERE (lai_min IS NULL OR isnan(lai_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_min IS NULL OR isnan(lai_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'lai_max' AS column_name, CAST(count(*) FILTER (WHERE (lai_max IS NULL OR isnan(lai_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_max IS NULL OR isnan(lai_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'lai_mean' AS column_name, CAST(count(*) FILTER (WHERE (lai_mean IS NULL OR isnan(lai_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_mean IS NULL OR isnan(lai_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'lai_std' AS column_name, CAST(count(*) FILTER (WHERE (lai_std IS NULL OR isnan(lai_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_std IS NULL OR isnan(lai_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'lai_med' AS column_name, CAST(count(*) FILTER (WHERE (lai_med IS NULL OR isnan(lai_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (lai_med IS NULL OR isnan(lai_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ndvi_min' AS column_name, CAST(count(*) FILTER (WHERE (ndvi_min IS NULL OR isnan(ndvi_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_min IS NULL OR isnan(ndvi_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ndvi_max' AS column_name, CAST(count(*) FILTER (WHERE (ndvi_max IS NULL OR isnan(ndvi_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_max IS NULL OR isnan(ndvi_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ndvi_mean' AS column_name, CAST(count(*) FILTER (WHERE (ndvi_mean IS NULL OR isnan(ndvi_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_mean IS NULL OR isnan(ndvi_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ndvi_std' AS column_name, CAST(count(*) FILTER (WHERE (ndvi_std IS NULL OR isnan(ndvi_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_std IS NULL OR isnan(ndvi_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ndvi_med' AS column_name, CAST(count(*) FILTER (WHERE (ndvi_med IS NULL OR isnan(ndvi_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ndvi_med IS NULL OR isnan(ndvi_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'evi_min' AS column_name, CAST(count(*) FILTER (WHERE (evi_min IS NULL OR isnan(evi_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_min IS NULL OR isnan(evi_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'evi_max' AS column_name, CAST(count(*) FILTER (WHERE (evi_max IS NULL OR isnan(evi_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_max IS NULL OR isnan(evi_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'evi_mean' AS column_name, CAST(count(*) FILTER (WHERE (evi_mean IS NULL OR isnan(evi_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_mean IS NULL OR isnan(evi_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'evi_std' AS column_name, CAST(count(*) FILTER (WHERE (evi_std IS NULL OR isnan(evi_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_std IS NULL OR isnan(evi_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'evi_med' AS column_name, CAST(count(*) FILTER (WHERE (evi_med IS NULL OR isnan(evi_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (evi_med IS NULL OR isnan(evi_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'elev_min' AS column_name, CAST(count(*) FILTER (WHERE (elev_min IS NULL OR isnan(elev_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_min IS NULL OR isnan(elev_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'elev_max' AS column_name, CAST(count(*) FILTER (WHERE (elev_max IS NULL OR isnan(elev_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_max IS NULL OR isnan(elev_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'elev_mean' AS column_name, CAST(count(*) FILTER (WHERE (elev_mean IS NULL OR isnan(elev_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_mean IS NULL OR isnan(elev_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'elev_std' AS column_name, CAST(count(*) FILTER (WHERE (elev_std IS NULL OR isnan(elev_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_std IS NULL OR isnan(elev_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'elev_med' AS column_name, CAST(count(*) FILTER (WHERE (elev_med IS NULL OR isnan(elev_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (elev_med IS NULL OR isnan(elev_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'slope_min' AS column_name, CAST(count(*) FILTER (WHERE (slope_min IS NULL OR isnan(slope_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_min IS NULL OR isnan(slope_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'slope_max' AS column_name, CAST(count(*) FILTER (WHERE (slope_max IS NULL OR isnan(slope_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_max IS NULL OR isnan(slope_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'slope_mean' AS column_name, CAST(count(*) FILTER (WHERE (slope_mean IS NULL OR isnan(slope_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_mean IS NULL OR isnan(slope_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'slope_std' AS column_name, CAST(count(*) FILTER (WHERE (slope_std IS NULL OR isnan(slope_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_std IS NULL OR isnan(slope_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'slope_med' AS column_name, CAST(count(*) FILTER (WHERE (slope_med IS NULL OR isnan(slope_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (slope_med IS NULL OR isnan(slope_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ffmc_min' AS column_name, CAST(count(*) FILTER (WHERE (ffmc_min IS NULL OR isnan(ffmc_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_min IS NULL OR isnan(ffmc_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ffmc_max' AS column_name, CAST(count(*) FILTER (WHERE (ffmc_max IS NULL OR isnan(ffmc_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_max IS NULL OR isnan(ffmc_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ffmc_mean' AS column_name, CAST(count(*) FILTER (WHERE (ffmc_mean IS NULL OR isnan(ffmc_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_mean IS NULL OR isnan(ffmc_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ffmc_std' AS column_name, CAST(count(*) FILTER (WHERE (ffmc_std IS NULL OR isnan(ffmc_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_std IS NULL OR isnan(ffmc_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'ffmc_med' AS column_name, CAST(count(*) FILTER (WHERE (ffmc_med IS NULL OR isnan(ffmc_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (ffmc_med IS NULL OR isnan(ffmc_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dmc_min' AS column_name, CAST(count(*) FILTER (WHERE (dmc_min IS NULL OR isnan(dmc_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_min IS NULL OR isnan(dmc_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dmc_max' AS column_name, CAST(count(*) FILTER (WHERE (dmc_max IS NULL OR isnan(dmc_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_max IS NULL OR isnan(dmc_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dmc_mean' AS column_name, CAST(count(*) FILTER (WHERE (dmc_mean IS NULL OR isnan(dmc_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_mean IS NULL OR isnan(dmc_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dmc_std' AS column_name, CAST(count(*) FILTER (WHERE (dmc_std IS NULL OR isnan(dmc_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_std IS NULL OR isnan(dmc_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dmc_med' AS column_name, CAST(count(*) FILTER (WHERE (dmc_med IS NULL OR isnan(dmc_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dmc_med IS NULL OR isnan(dmc_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dc_min' AS column_name, CAST(count(*) FILTER (WHERE (dc_min IS NULL OR isnan(dc_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_min IS NULL OR isnan(dc_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dc_max' AS column_name, CAST(count(*) FILTER (WHERE (dc_max IS NULL OR isnan(dc_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_max IS NULL OR isnan(dc_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dc_mean' AS column_name, CAST(count(*) FILTER (WHERE (dc_mean IS NULL OR isnan(dc_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_mean IS NULL OR isnan(dc_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dc_std' AS column_name, CAST(count(*) FILTER (WHERE (dc_std IS NULL OR isnan(dc_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_std IS NULL OR isnan(dc_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'dc_med' AS column_name, CAST(count(*) FILTER (WHERE (dc_med IS NULL OR isnan(dc_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (dc_med IS NULL OR isnan(dc_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'isi_min' AS column_name, CAST(count(*) FILTER (WHERE (isi_min IS NULL OR isnan(isi_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_min IS NULL OR isnan(isi_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'isi_max' AS column_name, CAST(count(*) FILTER (WHERE (isi_max IS NULL OR isnan(isi_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_max IS NULL OR isnan(isi_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'isi_mean' AS column_name, CAST(count(*) FILTER (WHERE (isi_mean IS NULL OR isnan(isi_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_mean IS NULL OR isnan(isi_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'isi_std' AS column_name, CAST(count(*) FILTER (WHERE (isi_std IS NULL OR isnan(isi_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_std IS NULL OR isnan(isi_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'isi_med' AS column_name, CAST(count(*) FILTER (WHERE (isi_med IS NULL OR isnan(isi_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (isi_med IS NULL OR isnan(isi_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'bui_min' AS column_name, CAST(count(*) FILTER (WHERE (bui_min IS NULL OR isnan(bui_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_min IS NULL OR isnan(bui_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'bui_max' AS column_name, CAST(count(*) FILTER (WHERE (bui_max IS NULL OR isnan(bui_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_max IS NULL OR isnan(bui_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'bui_mean' AS column_name, CAST(count(*) FILTER (WHERE (bui_mean IS NULL OR isnan(bui_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_mean IS NULL OR isnan(bui_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'bui_std' AS column_name, CAST(count(*) FILTER (WHERE (bui_std IS NULL OR isnan(bui_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_std IS NULL OR isnan(bui_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'bui_med' AS column_name, CAST(count(*) FILTER (WHERE (bui_med IS NULL OR isnan(bui_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (bui_med IS NULL OR isnan(bui_med))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'fwi_min' AS column_name, CAST(count(*) FILTER (WHERE (fwi_min IS NULL OR isnan(fwi_min))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_min IS NULL OR isnan(fwi_min))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'fwi_max' AS column_name, CAST(count(*) FILTER (WHERE (fwi_max IS NULL OR isnan(fwi_max))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_max IS NULL OR isnan(fwi_max))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'fwi_mean' AS column_name, CAST(count(*) FILTER (WHERE (fwi_mean IS NULL OR isnan(fwi_mean))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_mean IS NULL OR isnan(fwi_mean))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'fwi_std' AS column_name, CAST(count(*) FILTER (WHERE (fwi_std IS NULL OR isnan(fwi_std))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_std IS NULL OR isnan(fwi_std))) / count(*) END AS null_percentage FROM fire_obs
UNION ALL
SELECT 'fwi_med' AS column_name, CAST(count(*) FILTER (WHERE (fwi_med IS NULL OR isnan(fwi_med))) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE (fwi_med IS NULL OR isnan(fwi_med))) / count(*) END AS null_percentage FROM fire_obs
