-- Rows whose content repeats a row with a smaller record id.
SELECT obs_id, row_number() OVER (PARTITION BY Polygon_ID, acq_date, acq_time, frp, Shape, area_km2, lc_class, is_protected, CH_mean, TEMP_ave, WCOMP, WDIR_ave, Neighbour, Neighbour_frp, Neighbour_acq_time, Neighbour_Shape, Neighbour_c_longitude, Neighbour_CH_mean, t2m_min, t2m_max, t2m_mean, t2m_std, t2m_med, d2m_min, d2m_max, d2m_mean, d2m_std, d2m_med, rh_min, rh_max, rh_mean, rh_std, rh_med, wspd_min, wspd_max, wspd_mean, wspd_std, wspd_med, u10_min, u10_max, u10_mean, u10_std, u10_med, v10_min, v10_max, v10_mean, v10_std, v10_med, tp_min, tp_max, tp_mean, tp_std, tp_med, ssr_min, ssr_max, ssr_mean, ssr_std, ssr_med, swvl1_min, swvl1_max, swvl1_mean, swvl1_std, swvl1_med, lai_min, lai_max, lai_mean, lai_std, lai_med, ndvi_min, ndvi_max, ndvi_mean, ndvi_std, ndvi_med, evi_min, evi_max, evi_mean, evi_std, evi_med, elev_min, elev_max, elev_mean, elev_std, elev_med, slope_min, slope_max, slope_mean, slope_std, slope_med, ffmc_min, ffmc_max, ffmc_mean, ffmc_std, ffmc_med, dmc_min, dmc_max, dmc_mean, dmc_std, dmc_med, dc_min, dc_max, dc_mean, dc_std, dc_med, isi_min, isi_max, isi_mean, isi_std, isi_med, bui_min, bui_max, bui_mean, bui_std, bui_med, fwi_min, fwi_max, fwi_mean, fwi_std, fwi_med ORDER BY obs_id) > 1 AS is_repeat FROM fire_obs
