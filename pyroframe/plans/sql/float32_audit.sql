-- Whether each double column's range fits a 32-bit float.
SELECT 'CH_mean' AS column_name, min(CH_mean) FILTER (WHERE NOT isnan(CH_mean)) AS min_value, max(CH_mean) FILTER (WHERE NOT isnan(CH_mean)) AS max_value, coalesce(min(CH_mean) FILTER (WHERE NOT isnan(CH_mean)) >= -3.4028235e38 AND max(CH_mean) FILTER (WHERE NOT isnan(CH_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'WCOMP' AS column_name, min(WCOMP) FILTER (WHERE NOT isnan(WCOMP)) AS min_value, max(WCOMP) FILTER (WHERE NOT isnan(WCOMP)) AS max_value, coalesce(min(WCOMP) FILTER (WHERE NOT isnan(WCOMP)) >= -3.4028235e38 AND max(WCOMP) FILTER (WHERE NOT isnan(WCOMP)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'WDIR_ave' AS column_name, min(WDIR_ave) FILTER (WHERE NOT isnan(WDIR_ave)) AS min_value, max(WDIR_ave) FILTER (WHERE NOT isnan(WDIR_ave)) AS max_value, coalesce(min(WDIR_ave) FILTER (WHERE NOT isnan(WDIR_ave)) >= -3.4028235e38 AND max(WDIR_ave) FILTER (WHERE NOT isnan(WDIR_ave)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'Neighbour_c_longitude' AS column_name, min(Neighbour_c_longitude) FILTER (WHERE NOT isnan(Neighbour_c_longitude)) AS min_value, max(Neighbour_c_longitude) FILTER (WHERE NOT isnan(Neighbour_c_longitude)) AS max_value, coalesce(min(Neighbour_c_longitude) FILTER (WHERE NOT isnan(Neighbour_c_longitude)) >= -3.4028235e38 AND max(Neighbour_c_longitude) FILTER (WHERE NOT isnan(Neighbour_c_longitude)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'Neighbour_CH_mean' AS column_name, min(Neighbour_CH_mean) FILTER (WHERE NOT isnan(Neighbour_CH_mean)) AS min_value, max(Neighbour_CH_mean) FILTER (WHERE NOT isnan(Neighbour_CH_mean)) AS max_value, coalesce(min(Neighbour_CH_mean) FILTER (WHERE NOT isnan(Neighbour_CH_mean)) >= -3.4028235e38 AND max(Neighbour_CH_mean) FILTER (WHERE NOT isnan(Neighbour_CH_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 't2m_min' AS column_name, min(t2m_min) FILTER (WHERE NOT isnan(t2m_min)) AS min_value, max(t2m_min) FILTER (WHERE NOT isnan(t2m_min)) AS max_value, coalesce(min(t2m_min) FILTER (WHERE NOT isnan(t2m_min)) >= -3.4028235e38 AND max(t2m_min) FILTER (WHERE NOT isnan(t2m_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 't2m_max' AS column_name, min(t2m_max) FILTER (WHERE NOT isnan(t2m_max)) AS min_value, max(t2m_max) FILTER (WHERE NOT isnan(t2m_max)) AS max_value, coalesce(min(t2m_max) FILTER (WHERE NOT isnan(t2m_max)) >= -3.4028235e38 AND max(t2m_max) FILTER (WHERE NOT isnan(t2m_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 't2m_mean' AS column_name, min(t2m_mean) FILTER (WHERE NOT isnan(t2m_mean)) AS min_value, max(t2m_mean) FILTER (WHERE NOT isnan(t2m_mean)) AS max_value, coalesce(min(t2m_mean) FILTER (WHERE NOT isnan(t2m_mean)) >= -3.4028235e38 AND max(t2m_mean) FILTER (WHERE NOT isnan(t2m_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 't2m_std' AS column_name, min(t2m_std) FILTER (WHERE NOT isnan(t2m_std)) AS min_value, max(t2m_std) FILTER (WHERE NOT isnan(t2m_std)) AS max_value, coalesce(min(t2m_std) FILTER (WHERE NOT isnan(t2m_std)) >= -3.4028235e38 AND max(t2m_std) FILTER (WHERE NOT isnan(t2m_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 't2m_med' AS column_name, min(t2m_med) FILTER (WHERE NOT isnan(t2m_med)) AS min_value, max(t2m_med) FILTER (WHERE NOT isnan(t2m_med)) AS max_value, coalesce(min(t2m_med) FILTER (WHERE NOT isnan(t2m_med)) >= -3.4028235e38 AND max(t2m_med) FILTER (WHERE NOT isnan(t2m_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'd2m_min' AS column_name, min(d2m_min) FILTER (WHERE NOT isnan(d2m_min)) AS min_value, max(d2m_min) FILTER (WHERE NOT isnan(d2m_min)) AS max_value, coalesce(min(d2m_min) FILTER (WHERE NOT isnan(d2m_min)) >= -3.4028235e38 AND max(d2m_min) FILTER (WHERE NOT isnan(d2m_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'd2m_max' AS column_name, min(d2m_max) FILTER (WHERE NOT isnan(d2m_max)) AS min_value, max(d2m_max) FILTER (WHERE NOT isnan(d2m_max)) AS max_value, coalesce(min(d2m_max) FILTER (WHERE NOT isnan(d2m_max)) >= -3.4028235e38 AND max(d2m_max) FILTER (WHERE NOT isnan(d2m_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'd2m_mean' AS column_name, min(d2m_mean) FILTER (WHERE NOT isnan(d2m_mean)) AS min_value, max(d2m_mean) FILTER (WHERE NOT isnan(d2m_mean)) AS max_value, coalesce(min(d2m_mean) FILTER (WHERE NOT isnan(d2m_mean)) >= -3.4028235e38 AND max(d2m_mean) FILTER (WHERE NOT isnan(d2m_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'd2m_std' AS column_name, min(d2m_std) FILTER (WHERE NOT isnan(d2m_std)) AS min_value, max(d2m_std) FILTER (WHERE NOT isnan(d2m_std)) AS max_value, coalesce(min(d2m_std) FILTER (WHERE NOT isnan(d2m_std)) >= -3.4028235e38 AND max(d2m_std) FILTER (WHERE NOT isnan(d2m_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'd2m_med' AS column_name, min(d2m_med) FILTER (WHERE NOT isnan(d2m_med)) AS min_value, max(d2m_med) FILTER (WHERE NOT isnan(d2m_med)) AS max_value, coalesce(min(d2m_med) FILTER (WHERE NOT isnan(d2m_med)) >= -3.4028235e38 AND max(d2m_med) FILTER (WHERE NOT isnan(d2m_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'rh_min' AS column_name, min(rh_min) FILTER (WHERE NOT isnan(rh_min)) AS min_value, max(rh_min) FILTER (WHERE NOT isnan(rh_min)) AS max_value, coalesce(min(rh_min) FILTER (WHERE NOT isnan(rh_min)) >= -3.4028235e38 AND max(rh_min) FILTER (WHERE NOT isnan(rh_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'rh_max' AS column_name, min(rh_max) FILTER (WHERE NOT isnan(rh_max)) AS min_value, max(rh_max) FILTER (WHERE NOT isnan(rh_max)) AS max_value, coalesce(min(rh_max) FILTER (WHERE NOT isnan(rh_max)) >= -3.4028235e38 AND max(rh_max) FILTER (WHERE NOT isnan(rh_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'rh_mean' AS column_name, min(rh_mean) FILTER (WHERE NOT isnan(rh_mean)) AS min_value, max(rh_mean) FILTER (WHERE NOT isnan(rh_mean)) AS max_value, coalesce(min(rh_mean) FILTER (WHERE NOT isnan(rh_mean)) >= -3.4028235e38 AND max(rh_mean) FILTER (WHERE NOT isnan(rh_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'rh_std' AS column_name, min(rh_std) FILTER (WHERE NOT isnan(rh_std)) AS min_value, max(rh_std) FILTER (WHERE NOT isnan(rh_std)) AS max_value, coalesce(min(rh_std) FILTER (WHERE NOT isnan(rh_std)) >= -3.4028235e38 AND max(rh_std) FILTER (WHERE NOT isnan(rh_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'rh_med' AS column_name, min(rh_med) FILTER (WHERE NOT isnan(rh_med)) AS min_value, max(rh_med) FILTER (WHERE NOT isnan(rh_med)) AS max_value, coalesce(min(rh_med) FILTER (WHERE NOT isnan(rh_med)) >= -3.4028235e38 AND max(rh_med) FILTER (WHERE NOT isnan(rh_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'wspd_min' AS column_name, min(wspd_min) FILTER (WHERE NOT isnan(wspd_min)) AS min_value, max(wspd_min) FILTER (WHERE NOT isnan(wspd_min)) AS max_value, coalesce(min(wspd_min) FILTER (WHERE NOT isnan(wspd_min)) >= -3.4028235e38 AND max(wspd_min) FILTER (WHERE NOT isnan(wspd_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'wspd_max' AS column_name, min(wspd_max) FILTER (WHERE NOT isnan(wspd_max)) AS min_value, max(wspd_max) FILTER (WHERE NOT isnan(wspd_max)) AS max_value, coalesce(min(wspd_max) FILTER (WHERE NOT isnan(wspd_max)) >= -3.4028235e38 AND max(wspd_max) FILTER (WHERE NOT isnan(wspd_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'wspd_mean' AS column_name, min(wspd_mean) FILTER (WHERE NOT isnan(wspd_mean)) AS min_value, max(wspd_mean) FILTER (WHERE NOT isnan(wspd_mean)) AS max_value, coalesce(min(wspd_mean) FILTER (WHERE NOT isnan(wspd_mean)) >= -3.4028235e38 AND max(wspd_mean) FILTER (WHERE NOT isnan(wspd_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'wspd_std' AS column_name, min(wspd_std) FILTER (WHERE NOT isnan(wspd_std)) AS min_value, max(wspd_std) FILTER (WHERE NOT isnan(wspd_std)) AS max_value, coalesce(min(wspd_std) FILTER (WHERE NOT isnan(wspd_std)) >= -3.4028235e38 AND max(wspd_std) FILTER (WHERE NOT isnan(wspd_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'wspd_med' AS column_name, min(wspd_med) FILTER (WHERE NOT isnan(wspd_med)) AS min_value, max(wspd_med) FILTER (WHERE NOT isnan(wspd_med)) AS max_value, coalesce(min(wspd_med) FILTER (WHERE NOT isnan(wspd_med)) >= -3.4028235e38 AND max(wspd_med) FILTER (WHERE NOT isnan(wspd_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'u10_min' AS column_name, min(u10_min) FILTER (WHERE NOT isnan(u10_min)) AS min_value, max(u10_min) FILTER (WHERE NOT isnan(u10_min)) AS max_value, coalesce(min(u10_min) FILTER (WHERE NOT isnan(u10_min)) >= -3.4028235e38 AND max(u10_min) FILTER (WHERE NOT isnan(u10_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'u10_max' AS column_name, min(u10_max) FILTER (WHERE NOT isnan(u10_max)) AS min_value, max(u10_max) FILTER (WHERE NOT isnan(u10_max)) AS max_value, coalesce(min(u10_max) FILTER (WHERE NOT isnan(u10_max)) >= -3.4028235e38 AND max(u10_max) FILTER (WHERE NOT isnan(u10_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'u10_mean' AS column_name, min(u10_mean) FILTER (WHERE NOT isnan(u10_mean)) AS min_value, max(u10_mean) FILTER (WHERE NOT isnan(u10_mean)) AS max_value, coalesce(min(u10_mean) FILTER (WHERE NOT isnan(u10_mean)) >= -3.4028235e38 AND max(u10_mean) FILTER (WHERE NOT isnan(u10_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'u10_std' AS column_name, min(u10_std) FILTER (WHERE NOT isnan(u10_std)) AS min_value, max(u10_std) FILTER (WHERE NOT isnan(u10_std)) AS max_value, coalesce(min(u10_std) FILTER (WHERE NOT isnan(u10_std)) >= -3.4028235e38 AND max(u10_std) FILTER (WHERE NOT isnan(u10_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'u10_med' AS column_name, min(u10_med) FILTER (WHERE NOT isnan(u10_med)) AS min_value, max(u10_med) FILTER (WHERE NOT isnan(u10_med)) AS max_value, coalesce(min(u10_med) FILTER (WHERE NOT isnan(u10_med)) >= -3.4028235e38 AND max(u10_med) FILTER (WHERE NOT isnan(u10_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'v10_min' AS column_name, min(v10_min) FILTER (WHERE NOT isnan(v10_min)) AS min_value, max(v10_min) FILTER (WHERE NOT isnan(v10_min)) AS max_value, coalesce(min(v10_min) FILTER (WHERE NOT isnan(v10_min)) >= -3.4028235e38 AND max(v10_min) FILTER (WHERE NOT isnan(v10_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'v10_max' AS column_name, min(v10_max) FILTER (WHERE NOT isnan(v10_max)) AS min_value, max(v10_max) FILTER (WHERE NOT isnan(v10_max)) AS max_value, coalesce(min(v10_max) FILTER (WHERE NOT isnan(v10_max)) >= -3.4028235e38 AND max(v10_max) FILTER (WHERE NOT isnan(v10_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'v10_mean' AS column_name, min(v10_mean) FILTER (WHERE NOT isnan(v10_mean)) AS min_value, max(v10_mean) FILTER (WHERE NOT isnan(v10_mean)) AS max_value, coalesce(min(v10_mean) FILTER (WHERE NOT isnan(v10_mean)) >= -3.4028235e38 AND max(v10_mean) FILTER (WHERE NOT isnan(v10_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'v10_std' AS column_name, min(v10_std) FILTER (WHERE NOT isnan(v10_std)) AS min_value, max(v10_std) FILTER (WHERE NOT isnan(v10_std)) AS max_value, coalesce(min(v10_std) FILTER (WHERE NOT isnan(v10_std)) >= -3.4028235e38 AND max(v10_std) FILTER (WHERE NOT isnan(v10_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'v10_med' AS column_name, min(v10_med) FILTER (WHERE NOT isnan(v10_med)) AS min_value, max(v10_med) FILTER (WHERE NOT isnan(v10_med)) AS max_value, coalesce(min(v10_med) FILTER (WHERE NOT isnan(v10_med)) >= -3.4028235e38 AND max(v10_med) FILTER (WHERE NOT isnan(v10_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'tp_min' AS column_name, min(tp_min) FILTER (WHERE NOT isnan(tp_min)) AS min_value, max(tp_min) FILTER (WHERE NOT isnan(tp_min)) AS max_value, coalesce(min(tp_min) FILTER (WHERE NOT isnan(tp_min)) >= -3.4028235e38 AND max(tp_min) FILTER (WHERE NOT isnan(tp_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'tp_max' AS column_name, min(tp_max) FILTER (WHERE NOT isnan(tp_max)) AS min_value, max(tp_max) FILTER (WHERE NOT isnan(tp_max)) AS max_value, coalesce(min(tp_max) FILTER (WHERE NOT isnan(tp_max)) >= -3.4028235e38 AND max(tp_max) FILTER (WHERE NOT isnan(tp_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'tp_mean' AS column_name, min(tp_mean) FILTER (WHERE NOT isnan(tp_mean)) AS min_value, max(tp_mean) FILTER (WHERE NOT isnan(tp_mean)) AS max_value, coalesce(min(tp_mean) FILTER (WHERE NOT isnan(tp_mean)) >= -3.4028235e38 AND max(tp_mean) FILTER (WHERE NOT isnan(tp_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'tp_std' AS column_name, min(tp_std) FILTER (WHERE NOT isnan(tp_std)) AS min_value, max(tp_std) FILTER (WHERE NOT isnan(tp_std)) AS max_value, coalesce(min(tp_std) FILTER (WHERE NOT isnan(tp_std)) >= -3.4028235e38 AND max(tp_std) FILTER (WHERE NOT isnan(tp_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'tp_med' AS column_name, min(tp_med) FILTER (WHERE NOT isnan(tp_med)) AS min_value, max(tp_med) FILTER (WHERE NOT isnan(tp_med)) AS max_value, coalesce(min(tp_med) FILTER (WHERE NOT isnan(tp_med)) >= -3.4028235e38 AND max(tp_med) FILTER (WHERE NOT isnan(tp_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ssr_min' AS column_name, min(ssr_min) FILTER (WHERE NOT isnan(ssr_min)) AS min_value, max(ssr_min) FILTER (WHERE NOT isnan(ssr_min)) AS max_value, coalesce(min(ssr_min) FILTER (WHERE NOT isnan(ssr_min)) >= -3.4028235e38 AND max(ssr_min) FILTER (WHERE NOT isnan(ssr_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ssr_max' AS column_name, min(ssr_max) FILTER (WHERE NOT isnan(ssr_max)) AS min_value, max(ssr_max) FILTER (WHERE NOT isnan(ssr_max)) AS max_value, coalesce(min(ssr_max) FILTER (WHERE NOT isnan(ssr_max)) >= -3.4028235e38 AND max(ssr_max) FILTER (WHERE NOT isnan(ssr_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ssr_mean' AS column_name, min(ssr_mean) FILTER (WHERE NOT isnan(ssr_mean)) AS min_value, max(ssr_mean) FILTER (WHERE NOT isnan(ssr_mean)) AS max_value, coalesce(min(ssr_mean) FILTER (WHERE NOT isnan(ssr_mean)) >= -3.4028235e38 AND max(ssr_mean) FILTER (WHERE NOT isnan(ssr_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ssr_std' AS column_name, min(ssr_std) FILTER (WHERE NOT isnan(ssr_std)) AS min_value, max(ssr_std) FILTER (WHERE NOT isnan(ssr_std)) AS max_value, coalesce(min(ssr_std) FILTER (WHERE NOT isnan(ssr_std)) >= -3.4028235e38 AND max(ssr_std) FILTER (WHERE NOT isnan(ssr_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ssr_med' AS column_name, min(ssr_med) FILTER (WHERE NOT isnan(ssr_med)) AS min_value, max(ssr_med) FILTER (WHERE NOT isnan(ssr_med)) AS max_value, coalesce(min(ssr_med) FILTER (WHERE NOT isnan(ssr_med)) >= -3.4028235e38 AND max(ssr_med) FILTER (WHERE NOT isnan(ssr_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'swvl1_min' AS column_name, min(swvl1_min) FILTER (WHERE NOT isnan(swvl1_min)) AS min_value, max(swvl1_min) FILTER (WHERE NOT isnan(swvl1_min)) AS max_value, coalesce(min(swvl1_min) FILTER (WHERE NOT isnan(swvl1_min)) >= -3.4028235e38 AND max(swvl1_min) FILTER (WHERE NOT isnan(swvl1_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'swvl1_max' AS column_name, min(swvl1_max) FILTER (WHERE NOT isnan(swvl1_max)) AS min_value, max(swvl1_max) FILTER (WHERE NOT isnan(swvl1_max)) AS max_value, coalesce(min(swvl1_max) FILTER (WHERE NOT isnan(swvl1_max)) >= -3.4028235e38 AND max(swvl1_max) FILTER (WHERE NOT isnan(swvl1_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'swvl1_mean' AS column_name, min(swvl1_mean) FILTER (WHERE NOT isnan(swvl1_mean)) AS min_value, max(swvl1_mean) FILTER (WHERE NOT isnan(swvl1_mean)) AS max_value, coalesce(min(swvl1_mean) FILTER (WHERE NOT isnan(swvl1_mean)) >= -3.4028235e38 AND max(swvl1_mean) FILTER (WHERE NOT isnan(swvl1_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'swvl1_std' AS column_name, min(swvl1_std) FILTER (WHERE NOT isnan(swvl1_std)) AS min_value, max(swvl1_std) FILTER (WHERE NOT isnan(swvl1_std)) AS max_value, coalesce(min(swvl1_std) FILTER (WHERE NOT isnan(swvl1_std)) >= -3.4028235e38 AND max(swvl1_std) FILTER (WHERE NOT isnan(swvl1_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'swvl1_med' AS column_name, min(swvl1_med) FILTER (WHERE NOT isnan(swvl1_med)) AS min_value, max(swvl1_med) FILTER (WHERE NOT isnan(swvl1_med)) AS max_value, coalesce(min(swvl1_med) FILTER (WHERE NOT isnan(swvl1_med)) >= -3.4028235e38 AND max(swvl1_med) FILTER (WHERE NOT isnan(swvl1_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'lai_min' AS column_name, min(lai_min) FILTER (WHERE NOT isnan(lai_min)) AS min_value, max(lai_min) FILTER (WHERE NOT isnan(lai_min)) AS max_value, coalesce(min(lai_min) FILTER (WHERE NOT isnan(lai_min)) >= -3.4028235e38 AND max(lai_min) FILTER (WHERE NOT isnan(lai_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'lai_max' AS column_name, min(lai_max) FILTER (WHERE NOT isnan(lai_max)) AS min_value, max(lai_max) FILTER (WHERE NOT isnan(lai_max)) AS max_value, coalesce(min(lai_max) FILTER (WHERE NOT isnan(lai_max)) >= -3.4028235e38 AND max(lai_max) FILTER (WHERE NOT isnan(lai_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'lai_mean' AS column_name, min(lai_mean) FILTER (WHERE NOT isnan(lai_mean)) AS min_value, max(lai_mean) FILTER (WHERE NOT isnan(lai_mean)) AS max_value, coalesce(min(lai_mean) FILTER (WHERE NOT isnan(lai_mean)) >= -3.4028235e38 AND max(lai_mean) FILTER (WHERE NOT isnan(lai_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'lai_std' AS column_name, min(lai_std) FILTER (WHERE NOT isnan(lai_std)) AS min_value, max(lai_std) FILTER (WHERE NOT isnan(lai_std)) AS max_value, coalesce(min(lai_std) FILTER (WHERE NOT isnan(lai_std)) >= -3.4028235e38 AND max(lai_std) FILTER (WHERE NOT isnan(lai_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'lai_med' AS column_name, min(lai_med) FILTER (WHERE NOT isnan(lai_med)) AS min_value, max(lai_med) FILTER (WHERE NOT isnan(lai_med)) AS max_value, coalesce(min(lai_med) FILTER (WHERE NOT isnan(lai_med)) >= -3.4028235e38 AND max(lai_med) FILTER (WHERE NOT isnan(lai_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ndvi_min' AS column_name, min(ndvi_min) FILTER (WHERE NOT isnan(ndvi_min)) AS min_value, max(ndvi_min) FILTER (WHERE NOT isnan(ndvi_min)) AS max_value, coalesce(min(ndvi_min) FILTER (WHERE NOT isnan(ndvi_min)) >= -3.4028235e38 AND max(ndvi_min) FILTER (WHERE NOT isnan(ndvi_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ndvi_max' AS column_name, min(ndvi_max) FILTER (WHERE NOT isnan(ndvi_max)) AS min_value, max(ndvi_max) FILTER (WHERE NOT isnan(ndvi_max)) AS max_value, coalesce(min(ndvi_max) FILTER (WHERE NOT isnan(ndvi_max)) >= -3.4028235e38 AND max(ndvi_max) FILTER (WHERE NOT isnan(ndvi_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ndvi_mean' AS column_name, min(ndvi_mean) FILTER (WHERE NOT isnan(ndvi_mean)) AS min_value, max(ndvi_mean) FILTER (WHERE NOT isnan(ndvi_mean)) AS max_value, coalesce(min(ndvi_mean) FILTER (WHERE NOT isnan(ndvi_mean)) >= -3.4028235e38 AND max(ndvi_mean) FILTER (WHERE NOT isnan(ndvi_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ndvi_std' AS column_name, min(ndvi_std) FILTER (WHERE NOT isnan(ndvi_std)) AS min_value, max(ndvi_std) FILTER (WHERE NOT isnan(ndvi_std)) AS max_value, coalesce(min(ndvi_std) FILTER (WHERE NOT isnan(ndvi_std)) >= -3.4028235e38 AND max(ndvi_std) FILTER (WHERE NOT isnan(ndvi_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ndvi_med' AS column_name, min(ndvi_med) FILTER (WHERE NOT isnan(ndvi_med)) AS min_value, max(ndvi_med) FILTER (WHERE NOT isnan(ndvi_med)) AS max_value, coalesce(min(ndvi_med) FILTER (WHERE NOT isnan(ndvi_med)) >= -3.4028235e38 AND max(ndvi_med) FILTER (WHERE NOT isnan(ndvi_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'evi_min' AS column_name, min(evi_min) FILTER (WHERE NOT isnan(evi_min)) AS min_value, max(evi_min) FILTER (WHERE NOT isnan(evi_min)) AS max_value, coalesce(min(evi_min) FILTER (WHERE NOT isnan(evi_min)) >= -3.4028235e38 AND max(evi_min) FILTER (WHERE NOT isnan(evi_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'evi_max' AS column_name, min(evi_max) FILTER (WHERE NOT isnan(evi_max)) AS min_value, max(evi_max) FILTER (WHERE NOT isnan(evi_max)) AS max_value, coalesce(min(evi_max) FILTER (WHERE NOT isnan(evi_max)) >= -3.4028235e38 AND max(evi_max) FILTER (WHERE NOT isnan(evi_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'evi_mean' AS column_name, min(evi_mean) FILTER (WHERE NOT isnan(evi_mean)) AS min_value, max(evi_mean) FILTER (WHERE NOT isnan(evi_mean)) AS max_value, coalesce(min(evi_mean) FILTER (WHERE NOT isnan(evi_mean)) >= -3.4028235e38 AND max(evi_mean) FILTER (WHERE NOT isnan(evi_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'evi_std' AS column_name, min(evi_std) FILTER (WHERE NOT isnan(evi_std)) AS min_value, max(evi_std) FILTER (WHERE NOT isnan(evi_std)) AS max_value, coalesce(min(evi_std) FILTER (WHERE NOT isnan(evi_std)) >= -3.4028235e38 AND max(evi_std) FILTER (WHERE NOT isnan(evi_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'evi_med' AS column_name, min(evi_med) FILTER (WHERE NOT isnan(evi_med)) AS min_value, max(evi_med) FILTER (WHERE NOT isnan(evi_med)) AS max_value, coalesce(min(evi_med) FILTER (WHERE NOT isnan(evi_med)) >= -3.4028235e38 AND max(evi_med) FILTER (WHERE NOT isnan(evi_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'elev_min' AS column_name, min(elev_min) FILTER (WHERE NOT isnan(elev_min)) AS min_value, max(elev_min) FILTER (WHERE NOT isnan(elev_min)) AS max_value, coalesce(min(elev_min) FILTER (WHERE NOT isnan(elev_min)) >= -3.4028235e38 AND max(elev_min) FILTER (WHERE NOT isnan(elev_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'elev_max' AS column_name, min(elev_max) FILTER (WHERE NOT isnan(elev_max)) AS min_value, max(elev_max) FILTER (WHERE NOT isnan(elev_max)) AS max_value, coalesce(min(elev_max) FILTER (WHERE NOT isnan(elev_max)) >= -3.4028235e38 AND max(elev_max) FILTER (WHERE NOT isnan(elev_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'elev_mean' AS column_name, min(elev_mean) FILTER (WHERE NOT isnan(elev_mean)) AS min_value, max(elev_mean) FILTER (WHERE NOT isnan(elev_mean)) AS max_value, coalesce(min(elev_mean) FILTER (WHERE NOT isnan(elev_mean)) >= -3.4028235e38 AND max(elev_mean) FILTER (WHERE NOT isnan(elev_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'elev_std' AS column_name, min(elev_std) FILTER (WHERE NOT isnan(elev_std)) AS min_value, max(elev_std) FILTER (WHERE NOT isnan(elev_std)) AS max_value, coalesce(min(elev_std) FILTER (WHERE NOT isnan(elev_std)) >= -3.4028235e38 AND max(elev_std) FILTER (WHERE NOT isnan(elev_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'elev_med' AS column_name, min(elev_med) FILTER (WHERE NOT isnan(elev_med)) AS min_value, max(elev_med) FILTER (WHERE NOT isnan(elev_med)) AS max_value, coalesce(min(elev_med) FILTER (WHERE NOT isnan(elev_med)) >= -3.4028235e38 AND max(elev_med) FILTER (WHERE NOT isnan(elev_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'slope_min' AS column_name, min(slope_min) FILTER (WHERE NOT isnan(slope_min)) AS min_value, max(slope_min) FILTER (WHERE NOT isnan(slope_min)) AS max_value, coalesce(min(slope_min) FILTER (WHERE NOT isnan(slope_min)) >= -3.4028235e38 AND max(slope_min) FILTER (WHERE NOT isnan(slope_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'slope_max' AS column_name, min(slope_max) FILTER (WHERE NOT isnan(slope_max)) AS min_value, max(slope_max) FILTER (WHERE NOT isnan(slope_max)) AS max_value, coalesce(min(slope_max) FILTER (WHERE NOT isnan(slope_max)) >= -3.4028235e38 AND max(slope_max) FILTER (WHERE NOT isnan(slope_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'slope_mean' AS column_name, min(slope_mean) FILTER (WHERE NOT isnan(slope_mean)) AS min_value, max(slope_mean) FILTER (WHERE NOT isnan(slope_mean)) AS max_value, coalesce(min(slope_mean) FILTER (WHERE NOT isnan(slope_mean)) >= -3.4028235e38 AND max(slope_mean) FILTER (WHERE NOT isnan(slope_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'slope_std' AS column_name, min(slope_std) FILTER (WHERE NOT isnan(slope_std)) AS min_value, max(slope_std) FILTER (WHERE NOT isnan(slope_std)) AS max_value, coalesce(min(slope_std) FILTER (WHERE NOT isnan(slope_std)) >= -3.4028235e38 AND max(slope_std) FILTER (WHERE NOT isnan(slope_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'slope_med' AS column_name, min(slope_med) FILTER (WHERE NOT isnan(slope_med)) AS min_value, max(slope_med) FILTER (WHERE NOT isnan(slope_med)) AS max_value, coalesce(min(slope_med) FILTER (WHERE NOT isnan(slope_med)) >= -3.4028235e38 AND max(slope_med) FILTER (WHERE NOT isnan(slope_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ffmc_min' AS column_name, min(ffmc_min) FILTER (WHERE NOT isnan(ffmc_min)) AS min_value, max(ffmc_min) FILTER (WHERE NOT isnan(ffmc_min)) AS max_value, coalesce(min(ffmc_min) FILTER (WHERE NOT isnan(ffmc_min)) >= -3.4028235e38 AND max(ffmc_min) FILTER (WHERE NOT isnan(ffmc_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ffmc_max' AS column_name, min(ffmc_max) FILTER (WHERE NOT isnan(ffmc_max)) AS min_value, max(ffmc_max) FILTER (WHERE NOT isnan(ffmc_max)) AS max_value, coalesce(min(ffmc_max) FILTER (WHERE NOT isnan(ffmc_max)) >= -3.4028235e38 AND max(ffmc_max) FILTER (WHERE NOT isnan(ffmc_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ffmc_mean' AS column_name, min(ffmc_mean) FILTER (WHERE NOT isnan(ffmc_mean)) AS min_value, max(ffmc_mean) FILTER (WHERE NOT isnan(ffmc_mean)) AS max_value, coalesce(min(ffmc_mean) FILTER (WHERE NOT isnan(ffmc_mean)) >= -3.4028235e38 AND max(ffmc_mean) FILTER (WHERE NOT isnan(ffmc_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ffmc_std' AS column_name, min(ffmc_std) FILTER (WHERE NOT isnan(ffmc_std)) AS min_value, max(ffmc_std) FILTER (WHERE NOT isnan(ffmc_std)) AS max_value, coalesce(min(ffmc_std) FILTER (WHERE NOT isnan(ffmc_std)) >= -3.4028235e38 AND max(ffmc_std) FILTER (WHERE NOT isnan(ffmc_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'ffmc_med' AS column_name, min(ffmc_med) FILTER (WHERE NOT isnan(ffmc_med)) AS min_value, max(ffmc_med) FILTER (WHERE NOT isnan(ffmc_med)) AS max_value, coalesce(min(ffmc_med) FILTER (WHERE NOT isnan(ffmc_med)) >= -3.4028235e38 AND max(ffmc_med) FILTER (WHERE NOT isnan(ffmc_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dmc_min' AS column_name, min(dmc_min) FILTER (WHERE NOT isnan(dmc_min)) AS min_value, max(dmc_min) FILTER (WHERE NOT isnan(dmc_min)) AS max_value, coalesce(min(dmc_min) FILTER (WHERE NOT isnan(dmc_min)) >= -3.4028235e38 AND max(dmc_min) FILTER (WHERE NOT isnan(dmc_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dmc_max' AS column_name, min(dmc_max) FILTER (WHERE NOT isnan(dmc_max)) AS min_value, max(dmc_max) FILTER (WHERE NOT isnan(dmc_max)) AS max_value, coalesce(min(dmc_max) FILTER (WHERE NOT isnan(dmc_max)) >= -3.4028235e38 AND max(dmc_max) FILTER (WHERE NOT isnan(dmc_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dmc_mean' AS column_name, min(dmc_mean) FILTER (WHERE NOT isnan(dmc_mean)) AS min_value, max(dmc_mean) FILTER (WHERE NOT isnan(dmc_mean)) AS max_value, coalesce(min(dmc_mean) FILTER (WHERE NOT isnan(dmc_mean)) >= -3.4028235e38 AND max(dmc_mean) FILTER (WHERE NOT isnan(dmc_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dmc_std' AS column_name, min(dmc_std) FILTER (WHERE NOT isnan(dmc_std)) AS min_value, max(dmc_std) FILTER (WHERE NOT isnan(dmc_std)) AS max_value, coalesce(min(dmc_std) FILTER (WHERE NOT isnan(dmc_std)) >= -3.4028235e38 AND max(dmc_std) FILTER (WHERE NOT isnan(dmc_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dmc_med' AS column_name, min(dmc_med) FILTER (WHERE NOT isnan(dmc_med)) AS min_value, max(dmc_med) FILTER (WHERE NOT isnan(dmc_med)) AS max_value, coalesce(min(dmc_med) FILTER (WHERE NOT isnan(dmc_med)) >= -3.4028235e38 AND max(dmc_med) FILTER (WHERE NOT isnan(dmc_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dc_min' AS column_name, min(dc_min) FILTER (WHERE NOT isnan(dc_min)) AS min_value, max(dc_min) FILTER (WHERE NOT isnan(dc_min)) AS max_value, coalesce(min(dc_min) FILTER (WHERE NOT isnan(dc_min)) >= -3.4028235e38 AND max(dc_min) FILTER (WHERE NOT isnan(dc_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dc_max' AS column_name, min(dc_max) FILTER (WHERE NOT isnan(dc_max)) AS min_value, max(dc_max) FILTER (WHERE NOT isnan(dc_max)) AS max_value, coalesce(min(dc_max) FILTER (WHERE NOT isnan(dc_max)) >= -3.4028235e38 AND max(dc_max) FILTER (WHERE NOT isnan(dc_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dc_mean' AS column_name, min(dc_mean) FILTER (WHERE NOT isnan(dc_mean)) AS min_value, max(dc_mean) FILTER (WHERE NOT isnan(dc_mean)) AS max_value, coalesce(min(dc_mean) FILTER (WHERE NOT isnan(dc_mean)) >= -3.4028235e38 AND max(dc_mean) FILTER (WHERE NOT isnan(dc_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dc_std' AS column_name, min(dc_std) FILTER (WHERE NOT isnan(dc_std)) AS min_value, max(dc_std) FILTER (WHERE NOT isnan(dc_std)) AS max_value, coalesce(min(dc_std) FILTER (WHERE NOT isnan(dc_std)) >= -3.4028235e38 AND max(dc_std) FILTER (WHERE NOT isnan(dc_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'dc_med' AS column_name, min(dc_med) FILTER (WHERE NOT isnan(dc_med)) AS min_value, max(dc_med) FILTER (WHERE NOT isnan(dc_med)) AS max_value, coalesce(min(dc_med) FILTER (WHERE NOT isnan(dc_med)) >= -3.4028235e38 AND max(dc_med) FILTER (WHERE NOT isnan(dc_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'isi_min' AS column_name, min(isi_min) FILTER (WHERE NOT isnan(isi_min)) AS min_value, max(isi_min) FILTER (WHERE NOT isnan(isi_min)) AS max_value, coalesce(min(isi_min) FILTER (WHERE NOT isnan(isi_min)) >= -3.4028235e38 AND max(isi_min) FILTER (WHERE NOT isnan(isi_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'isi_max' AS column_name, min(isi_max) FILTER (WHERE NOT isnan(isi_max)) AS min_value, max(isi_max) FILTER (WHERE NOT isnan(isi_max)) AS max_value, coalesce(min(isi_max) FILTER (WHERE NOT isnan(isi_max)) >= -3.4028235e38 AND max(isi_max) FILTER (WHERE NOT isnan(isi_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'isi_mean' AS column_name, min(isi_mean) FILTER (WHERE NOT isnan(isi_mean)) AS min_value, max(isi_mean) FILTER (WHERE NOT isnan(isi_mean)) AS max_value, coalesce(min(isi_mean) FILTER (WHERE NOT isnan(isi_mean)) >= -3.4028235e38 AND max(isi_mean) FILTER (WHERE NOT isnan(isi_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'isi_std' AS column_name, min(isi_std) FILTER (WHERE NOT isnan(isi_std)) AS min_value, max(isi_std) FILTER (WHERE NOT isnan(isi_std)) AS max_value, coalesce(min(isi_std) FILTER (WHERE NOT isnan(isi_std)) >= -3.4028235e38 AND max(isi_std) FILTER (WHERE NOT isnan(isi_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'isi_med' AS column_name, min(isi_med) FILTER (WHERE NOT isnan(isi_med)) AS min_value, max(isi_med) FILTER (WHERE NOT isnan(isi_med)) AS max_value, coalesce(min(isi_med) FILTER (WHERE NOT isnan(isi_med)) >= -3.4028235e38 AND max(isi_med) FILTER (WHERE NOT isnan(isi_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'bui_min' AS column_name, min(bui_min) FILTER (WHERE NOT isnan(bui_min)) AS min_value, max(bui_min) FILTER (WHERE NOT isnan(bui_min)) AS max_value, coalesce(min(bui_min) FILTER (WHERE NOT isnan(bui_min)) >= -3.4028235e38 AND max(bui_min) FILTER (WHERE NOT isnan(bui_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'bui_max' AS column_name, min(bui_max) FILTER (WHERE NOT isnan(bui_max)) AS min_value, max(bui_max) FILTER (WHERE NOT isnan(bui_max)) AS max_value, coalesce(min(bui_max) FILTER (WHERE NOT isnan(bui_max)) >= -3.4028235e38 AND max(bui_max) FILTER (WHERE NOT isnan(bui_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'bui_mean' AS column_name, min(bui_mean) FILTER (WHERE NOT isnan(bui_mean)) AS min_value, max(bui_mean) FILTER (WHERE NOT isnan(bui_mean)) AS max_value, coalesce(min(bui_mean) FILTER (WHERE NOT isnan(bui_mean)) >= -3.4028235e38 AND max(bui_mean) FILTER (WHERE NOT isnan(bui_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'bui_std' AS column_name, min(bui_std) FILTER (WHERE NOT isnan(bui_std)) AS min_value, max(bui_std) FILTER (WHERE NOT isnan(bui_std)) AS max_value, coalesce(min(bui_std) FILTER (WHERE NOT isnan(bui_std)) >= -3.4028235e38 AND max(bui_std) FILTER (WHERE NOT isnan(bui_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'bui_med' AS column_name, min(bui_med) FILTER (WHERE NOT isnan(bui_med)) AS min_value, max(bui_med) FILTER (WHERE NOT isnan(bui_med)) AS max_value, coalesce(min(bui_med) FILTER (WHERE NOT isnan(bui_med)) >= -3.4028235e38 AND max(bui_med) FILTER (WHERE NOT isnan(bui_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'fwi_min' AS column_name, min(fwi_min) FILTER (WHERE NOT isnan(fwi_min)) AS min_value, max(fwi_min) FILTER (WHERE NOT isnan(fwi_min)) AS max_value, coalesce(min(fwi_min) FILTER (WHERE NOT isnan(fwi_min)) >= -3.4028235e38 AND max(fwi_min) FILTER (WHERE NOT isnan(fwi_min)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'fwi_max' AS column_name, min(fwi_max) FILTER (WHERE NOT isnan(fwi_max)) AS min_value, max(fwi_max) FILTER (WHERE NOT isnan(fwi_max)) AS max_value, coalesce(min(fwi_max) FILTER (WHERE NOT isnan(fwi_max)) >= -3.4028235e38 AND max(fwi_max) FILTER (WHERE NOT isnan(fwi_max)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'fwi_mean' AS column_name, min(fwi_mean) FILTER (WHERE NOT isnan(fwi_mean)) AS min_value, max(fwi_mean) FILTER (WHERE NOT isnan(fwi_mean)) AS max_value, coalesce(min(fwi_mean) FILTER (WHERE NOT isnan(fwi_mean)) >= -3.4028235e38 AND max(fwi_mean) FILTER (WHERE NOT isnan(fwi_mean)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'fwi_std' AS column_name, min(fwi_std) FILTER (WHERE NOT isnan(fwi_std)) AS min_value, max(fwi_std) FILTER (WHERE NOT isnan(fwi_std)) AS max_value, coalesce(min(fwi_std) FILTER (WHERE NOT isnan(fwi_std)) >= -3.4028235e38 AND max(fwi_std) FILTER (WHERE NOT isnan(fwi_std)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
UNION ALL
SELECT 'fwi_med' AS column_name, min(fwi_med) FILTER (WHERE NOT isnan(fwi_med)) AS min_value, max(fwi_med) FILTER (WHERE NOT isnan(fwi_med)) AS max_value, coalesce(min(fwi_med) FILTER (WHERE NOT isnan(fwi_med)) >= -3.4028235e38 AND max(fwi_med) FILTER (WHERE NOT isnan(fwi_med)) <= 3.4028235e38, false) AS fits_float32 FROM fire_obs
