-- Rows complete after dropping the mostly-empty columns (empty text counts as missing).
SELECT obs_id, Polygon_ID, acq_date, acq_time, frp, Shape, Neighbour_acq_time, Neighbour_Shape, area_km2, ndvi_mean, evi_std
FROM fire_obs WHERE NOT obs_id IS NULL AND NOT Polygon_ID IS NULL AND acq_date IS NOT NULL AND acq_date <> '' AND acq_time IS NOT NULL AND acq_time <> '' AND frp IS NOT NULL AND frp <> '' AND Shape IS NOT NULL AND Shape <> '' AND NOT area_km2 IS NULL AND NOT lc_class IS NULL AND NOT is_protected IS NULL AND NOT (CH_mean IS NULL OR isnan(CH_mean)) AND Neighbour_acq_time IS NOT NULL AND Neighbour_acq_time <> '' AND Neighbour_Shape IS NOT NULL AND Neighbour_Shape <> '' AND NOT (Neighbour_CH_mean IS NULL OR isnan(Neighbour_CH_mean)) AND NOT (t2m_min IS NULL OR isnan(t2m_min)) AND NOT (t2m_max IS NULL OR isnan(t2m_max)) AND NOT (t2m_mean IS NULL OR isnan(t2m_mean)) AND NOT (t2m_std IS NULL OR isnan(t2m_std)) AND NOT (t2m_med IS NULL OR isnan(t2m_med)) AND NOT (d2m_min IS NULL OR isnan(d2m_min)) AND NOT (d2m_max IS NULL OR isnan(d2m_max)) AND NOT (d2m_mean IS NULL OR isnan(d2m_mean)) AND NOT (d2m_std IS NULL OR isnan(d2m_std)) AND NOT (d2m_med IS NULL OR isnan(d2m_med)) AND NOT (rh_min IS NULL OR isnan(rh_min)) AND NOT (rh_max IS NULL OR isnan(rh_max)) AND NOT (rh_mean IS NULL OR isnan(rh_mean)) AND NOT (rh_std IS NULL OR isnan(rh_std)) AND NOT (rh_med IS NULL OR isnan(rh_med)) AND NOT (wspd_min IS NULL OR isnan(wspd_min)) AND NOT (wspd_max IS NULL OR isnan(wspd_max)) AND NOT (wspd_mean IS NULL OR isnan(wspd_mean)) AND NOT (wspd_std IS NULL OR isnan(wspd_std)) AND NOT (wspd_med IS NULL OR isnan(wspd_med)) AND NOT (u10_min IS NULL OR isnan(u10_min)) AND NOT (u10_max IS NULL OR isnan(u10_max)) AND NOT (u10_mean IS NULL OR isnan(u10_mean)) AND NOT (u10_std IS NULL OR isnan(u10_std)) AND NOT (u10_med IS NULL OR isnan(u10_med)) AND NOT (v10_min IS NULL OR isnan(v10_min)) AND NOT (v10_max IS NULL OR isnan(v10_max)) AND NOT (v10_mean IS NULL OR isnan(v10_mean)) AND NOT (v10_std IS NULL OR isnan(v10_std)) AND NOT (v10_med IS NULL OR isnan(v10_med)) AND NOT (tp_min IS NULL OR isnan(tp_min)) AND NOT (tp_max IS NULL OR isnan(tp_max)) AND NOT (tp_mean IS NULL OR isnan(tp_mean)) AND NOT (tp_std IS NULL OR isnan(tp_std)) AND NOT (tp_med IS NULL OR isnan(tp_med)) AND NOT (ssr_min IS NULL OR isnan(ssr_min)) AND NOT (ssr_max IS NULL OR isnan(ssr_max)) AND NOT (ssr_mean IS NULL OR isnan(ssr_mean)) AND NOT (ssr_std IS NULL OR isnan(ssr_std)) AND NOT (ssr_med IS NULL OR isnan(ssr_med)) AND NOT (swvl1_min IS NULL OR isnan(swvl1_min)) AND NOT (swvl1_max IS NULL OR isnan(swvl1_max)) AND NOT (swvl1_mean IS NULL OR isnan(swvl1_mean)) AND NOT (swvl1_std IS NULL OR isnan(swvl1_std)) AND NOT (swvl1_med IS NULL OR isnan(swvl1_med)) AND NOT (lai_min IS NULL OR isnan(lai_min)) AND NOT (lai_max IS NULL OR isnan(lai_max)) AND NOT (lai_mean IS NULL OR isnan(lai_mean)) AND NOT (lai_std IS NULL OR isnan(lai_std)) AND NOT (lai_med IS NULL OR isnan(lai_med)) AND NOT (ndvi_min IS NULL OR isnan(ndvi_min)) AND NOT (ndvi_max IS NULL OR isnan(ndvi_max)) AND NOT (ndvi_mean IS NULL OR isnan(ndvi_mean)) AND NOT (ndvi_std IS NULL OR isnan(ndvi_std)) AND NOT (ndvi_med IS NULL OR isnan(ndvi_med)) AND NOT (evi_min IS NULL OR isnan(evi_min)) AND NOT (evi_max IS NULL OR isnan(evi_max)) AND NOT (evi_mean IS NULL OR isnan(evi_mean)) AND NOT (evi_std IS NULL OR isnan(evi_std)) AND NOT (evi_med IS NULL OR isnan(evi_med)) AND NOT (elev_min IS NULL OR isnan(elev_min)) AND NOT (elev_max IS NULL OR isnan(elev_max)) AND NOT (elev_mean IS NULL OR isnan(elev_mean)) AND NOT (elev_std IS NULL OR isnan(elev_std)) AND NOT (elev_med IS NULL OR isnan(elev_med)) AND NOT (slope_min IS NULL OR isnan(slope_min)) AND NOT (slope_max IS NULL OR isnan(slope_max)) AND NOT (slope_mean IS NULL OR isnan(slope_mean)) AND NOT (slope_std IS NULL OR isnan(slope_std)) AND NOT (slope_med IS NULL OR isnan(slope_med)) AND NOT (ffmc_min IS NULL OR isnan(ffmc_min)) AND NOT (ffmc_max IS NULL OR isnan(ffmc_max)) AND NOT (ffmc_mean IS NULL OR isnan(ffmc_mean)) AND NOT (ffmc_std IS NULL OR isnan(ffmc_std)) AND NOT (ffmc_med IS NULL OR isnan(ffmc_med)) AND NOT (dmc_min IS NULL OR isnan(dmc_min)) AND NOT (dmc_max IS NULL OR isnan(dmc_max)) AND NOT (dmc_mean IS NULL OR isnan(dmc_mean)) AND NOT (dmc_std IS NULL OR isnan(dmc_std)) AND NOT (dmc_med IS NULL OR isnan(dmc_med)) AND NOT (dc_min IS NULL OR isnan(dc_min)) AND NOT (dc_max IS NULL OR isnan(dc_max)) AND NOT (dc_mean IS NULL OR isnan(dc_mean)) AND NOT (dc_std IS NULL OR isnan(dc_std)) AND NOT (dc_med IS NULL OR isnan(dc_med)) AND NOT (isi_min IS NULL OR isnan(isi_min)) AND NOT (isi_max IS NULL OR isnan(isi_max)) AND NOT (isi_mean IS NULL OR isnan(isi_mean)) AND NOT (isi_std IS NULL OR isnan(isi_std)) AND NOT (isi_med IS NULL OR isnan(isi_med)) AND NOT (bui_min IS NULL OR isnan(bui_min)) AND NOT (bui_max IS NULL OR isnan(bui_max)) AND NOT (bui_mean IS NULL OR isnan(bui_mean)) AND NOT (bui_std IS NULL OR isnan(bui_std)) AND NOT (bui_med IS NULL OR isnan(bui_med)) AND NOT (fwi_min IS NULL OR isnan(fwi_min)) AND NOT (fwi_max IS NULL OR isnan(fwi_max)) AND NOT (fwi_mean IS NULL OR isnan(fwi_mean)) AND NOT (fwi_std IS NULL OR isnan(fwi_std)) AND NOT (fwi_med IS NULL OR isnan(fwi_med))
