-- Rows with and without a missing value (NULL, or NaN in a floating column).
WITH m AS (SELECT (obs_id IS NULL OR Polygon_ID IS NULL OR acq_date IS NULL OR acq_time IS NULL OR frp IS NULL OR Shape IS NULL OR area_km2 IS NULL OR lc_class IS NULL OR is_protected IS NULL OR (CH_mean IS NULL OR isnan(CH_mean)) OR TEMP_ave IS NULL OR (WCOMP IS NULL OR isnan(WCOMP)) OR (WDIR_ave IS NULL OR isnan(WDIR_ave)) OR Neighbour IS NULL OR Neighbour_frp IS NULL OR Neighbour_acq_time IS NULL OR Neighbour_Shape IS NULL OR (Neighbour_c_longitude IS NULL OR isnan(Neighbour_c_longitude)) OR (Neighbour_CH_mean IS NULL OR isnan(Neighbour_CH_mean)) OR (t2m_min IS NULL OR isnan(t2m_min)) OR (t2m_max IS NULL OR isnan(t2m_max)) OR (t2m_mean IS NULL OR isnan(t2m_mean)) OR (t2m_std IS NULL OR isnan(t2m_std)) OR (t2m_med IS NULL OR isnan(t2m_med)) OR (d2m_min IS NULL OR isnan(d2m_min)) OR (d2m_max IS NULL OR isnan(d2m_max)) OR (d2m_mean IS NULL OR isnan(d2m_mean)) OR (d2m_std IS NULL OR isnan(d2m_std)) OR (d2m_med IS NULL OR isnan(d2m_med)) OR (rh_min IS NULL OR isnan(rh_min)) OR (rh_max IS NULL OR isnan(rh_max)) OR (rh_mean IS NULL OR isnan(rh_mean)) OR (rh_std IS NULL OR isnan(rh_std)) OR (rh_med IS NULL OR isnan(rh_med)) OR (wspd_min IS NULL OR isnan(wspd_min)) OR (wspd_max IS NULL OR isnan(wspd_max)) OR (wspd_mean IS NULL OR isnan(wspd_mean)) OR (wspd_std IS NULL OR isnan(wspd_std)) OR (wspd_med IS NULL OR isnan(wspd_med)) OR (u10_min IS NULL OR isnan(u10_min)) OR (u10_max IS NULL OR isnan(u10_max)) OR (u10_mean IS NULL OR isnan(u10_mean)) OR (u10_std IS NULL OR isnan(u10_std)) OR (u10_med IS NULL OR isnan(u10_med)) OR (v10_min IS NULL OR isnan(v10_min)) OR (v10_max IS NULL OR isnan(v10_max)) OR (v10_mean IS NULL OR isnan(v10_mean)) OR (v10_std IS NULL OR isnan(v10_std)) OR (v10_med IS NULL OR isnan(v10_med)) OR (tp_min IS NULL OR isnan(tp_min)) OR (tp_max IS NULL OR isnan(tp_max)) OR (tp_mean IS NULL OR isnan(tp_mean)) OR (tp_std IS NULL OR isnan(tp_std)) OR (tp_med IS NULL OR isnan(tp_med)) OR (ssr_min IS NULL OR isnan(ssr_min)) OR (ssr_max IS NULL OR isnan(ssr_max)) OR (ssr_mean IS NULL OR isnan(ssr_mean)) OR (ssr_std IS NULL OR isnan(ssr_std)) OR (ssr_med IS NULL OR isnan(ssr_med)) OR (swvl1_min IS NULL OR isnan(swvl1_min)) OR (swvl1_max IS NULL OR isnan(swvl1_max)) OR (swvl1_mean IS NULL OR isnan(swvl1_mean)) OR (swvl1_std IS NULL OR isnan(swvl1_std)) OR (swvl1_med IS NULL OR isnan(swvl1_med)) OR (lai_min IS NULL OR isnan(lai_min)) OR (lai_max IS NULL OR isnan(lai_max)) OR (lai_mean IS NULL OR isnan(lai_mean)) OR (lai_std IS NULL OR isnan(lai_std)) OR (lai_med IS NULL OR isnan(lai_med)) OR (ndvi_min IS NULL OR isnan(ndvi_min)) OR (ndvi_max IS NULL OR isnan(ndvi_max)) OR (ndvi_mean IS NULL OR isnan(ndvi_mean)) OR (ndvi_std IS NULL OR isnan(ndvi_std)) OR (ndvi_med IS NULL OR isnan(ndvi_med)) OR (evi_min IS NULL OR isnan(evi_min)) OR (evi_max IS NULL OR isnan(evi_max)) OR (evi_mean IS NULL OR isnan(evi_mean)) OR (evi_std IS NULL OR isnan(evi_std)) OR (evi_med IS NULL OR isnan(evi_med)) OR (elev_min IS NULL OR isnan(elev_min)) OR (elev_max IS NULL OR isnan(elev_max)) OR (elev_mean IS NULL OR isnan(elev_mean)) OR (elev_std IS NULL OR isnan(elev_std)) OR (elev_med IS NULL OR isnan(elev_med)) OR (slope_min IS NULL OR isnan(slope_min)) OR (slope_max IS NULL OR isnan(slope_max)) OR (slope_mean IS NULL OR isnan(slope_mean)) OR (slope_std IS NULL OR isnan(slope_std)) OR (slope_med IS NULL OR isnan(slope_med)) OR (ffmc_min IS NULL OR isnan(ffmc_min)) OR (ffmc_max IS NULL OR isnan(ffmc_max)) OR (ffmc_mean IS NULL OR isnan(ffmc_mean)) OR (ffmc_std IS NULL OR isnan(ffmc_std)) OR (ffmc_med IS NULL OR isnan(ffmc_med)) OR (dmc_min IS NULL OR isnan(dmc_min)) OR (dmc_max IS NULL OR isnan(dmc_max)) OR (dmc_mean IS NULL OR isnan(dmc_mean)) OR (dmc_std IS NULL OR isnan(dmc_std)) OR (dmc_med IS NULL OR isnan(dmc_med)) OR (dc_min IS NULL OR isnan(dc_min)) OR (dc_max IS NULL OR isnan(dc_max)) OR (dc_mean IS NULL OR isnan(dc_mean)) OR (dc_std IS NULL OR isnan(dc_std)) OR (dc_med IS NULL OR isnan(dc_med)) OR (isi_min IS NULL OR isnan(isi_min)) OR (isi_max IS NULL OR isnan(isi_max)) OR (isi_mean IS NULL OR isnan(isi_mean)) OR (isi_std IS NULL OR isnan(isi_std)) OR (isi_med IS NULL OR isnan(isi_med)) OR (bui_min IS NULL OR isnan(bui_min)) OR (bui_max IS NULL OR isnan(bui_max)) OR (bui_mean IS NULL OR isnan(bui_mean)) OR (bui_std IS NULL OR isnan(bui_std)) OR (bui_med IS NULL OR isnan(bui_med)) OR (fwi_min IS NULL OR isnan(fwi_min)) OR (fwi_max IS NULL OR isnan(fwi_max)) OR (fwi_mean IS NULL OR isnan(fwi_mean)) OR (fwi_std IS NULL OR isnan(fwi_std)) OR (fwi_med IS NULL OR isnan(fwi_med))) AS missing FROM fire_obs)
SELECT CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS rows_with_missing,
       CAST(count(*) FILTER (WHERE NOT missing) AS BIGINT) AS rows_complete,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE missing) / count(*) END AS percent_with_missing
FROM m
