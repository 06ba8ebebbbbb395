-- Each weather feature standardized by its mean and population deviation (1 when 0); NULL where missing.
WITH w AS (SELECT obs_id, CASE WHEN NOT isnan(t2m_min) THEN CAST(t2m_min AS DOUBLE) END AS t2m_min, CASE WHEN NOT isnan(t2m_max) THEN CAST(t2m_max AS DOUBLE) END AS t2m_max, CASE WHEN NOT isnan(t2m_mean) THEN CAST(t2m_mean AS DOUBLE) END AS t2m_mean, CASE WHEN NOT isnan(t2m_std) THEN CAST(t2m_std AS DOUBLE) END AS t2m_std, CASE WHEN NOT isnan(t2m_med) THEN CAST(t2m_med AS DOUBLE) END AS t2m_med, CASE WHEN NOT isnan(d2m_min) THEN CAST(d2m_min AS DOUBLE) END AS d2m_min, CASE WHEN NOT isnan(d2m_max) THEN CAST(d2m_max AS DOUBLE) END AS d2m_max, CASE WHEN NOT isnan(d2m_mean) THEN CAST(d2m_mean AS DOUBLE) END AS d2m_mean, CASE WHEN NOT isnan(d2m_std) THEN CAST(d2m_std AS DOUBLE) END AS d2m_std, CASE WHEN NOT isnan(d2m_med) THEN CAST(d2m_med AS DOUBLE) END AS d2m_med, CASE WHEN NOT isnan(rh_min) THEN CAST(rh_min AS DOUBLE) END AS rh_min, CASE WHEN NOT isnan(rh_max) THEN CAST(rh_max AS DOUBLE) END AS rh_max, CASE WHEN NOT isnan(rh_mean) THEN CAST(rh_mean AS DOUBLE) END AS rh_mean, CASE WHEN NOT isnan(rh_std) THEN CAST(rh_std AS DOUBLE) END AS rh_std, CASE WHEN NOT isnan(rh_med) THEN CAST(rh_med AS DOUBLE) END AS rh_med, CASE WHEN NOT isnan(wspd_min) THEN CAST(wspd_min AS DOUBLE) END AS wspd_min, CASE WHEN NOT isnan(wspd_max) THEN CAST(wspd_max AS DOUBLE) END AS wspd_max, CASE WHEN NOT isnan(wspd_mean) THEN CAST(wspd_mean AS DOUBLE) END AS wspd_mean, CASE WHEN NOT isnan(wspd_std) THEN CAST(wspd_std AS DOUBLE) END AS wspd_std, CASE WHEN NOT isnan(wspd_med) THEN CAST(wspd_med AS DOUBLE) END AS wspd_med, CASE WHEN NOT isnan(u10_min) THEN CAST(u10_min AS DOUBLE) END AS u10_min, CASE WHEN NOT isnan(u10_max) THEN CAST(u10_max AS DOUBLE) END AS u10_max, CASE WHEN NOT isnan(u10_mean) THEN CAST(u10_mean AS DOUBLE) END AS u10_mean, CASE WHEN NOT isnan(u10_std) THEN CAST(u10_std AS DOUBLE) END AS u10_std, CASE WHEN NOT isnan(u10_med) THEN CAST(u10_med AS DOUBLE) END AS u10_med, CASE WHEN NOT isnan(v10_min) THEN CAST(v10_min AS DOUBLE) END AS v10_min, CASE WHEN NOT isnan(v10_max) THEN CAST(v10_max AS DOUBLE) END AS v10_max, CASE WHEN NOT isnan(v10_mean) THEN CAST(v10_mean AS DOUBLE) END AS v10_mean, CASE WHEN NOT isnan(v10_std) THEN CAST(v10_std AS DOUBLE) END AS v10_std, CASE WHEN NOT isnan(v10_med) THEN CAST(v10_med AS DOUBLE) END AS v10_med, CASE WHEN NOT isnan(tp_min) THEN CAST(tp_min AS DOUBLE) END AS tp_min, CASE WHEN NOT isnan(tp_max) THEN CAST(tp_max AS DOUBLE) END AS tp_max, CASE WHEN NOT isnan(tp_mean) THEN CAST(tp_mean AS DOUBLE) END AS tp_mean, CASE WHEN NOT isnan(tp_std) THEN CAST(tp_std AS DOUBLE) END AS tp_std, CASE WHEN NOT isnan(tp_med) THEN CAST(tp_med AS DOUBLE) END AS tp_med, CASE WHEN NOT isnan(ssr_min) THEN CAST(ssr_min AS DOUBLE) END AS ssr_min, CASE WHEN NOT isnan(ssr_max) THEN CAST(ssr_max AS DOUBLE) END AS ssr_max, CASE WHEN NOT isnan(ssr_mean) THEN CAST(ssr_mean AS DOUBLE) END AS ssr_mean, CASE WHEN NOT isnan(ssr_std) THEN CAST(ssr_std AS DOUBLE) END AS ssr_std, CASE WHEN NOT isnan(ssr_med) THEN CAST(ssr_med AS DOUBLE) END AS ssr_med, CASE WHEN NOT isnan(swvl1_min) THEN CAST(swvl1_min AS DOUBLE) END AS swvl1_min, CASE WHEN NOT isnan(swvl1_max) THEN CAST(swvl1_max AS DOUBLE) END AS swvl1_max, CASE WHEN NOT isnan(swvl1_mean) THEN CAST(swvl1_mean AS DOUBLE) END AS swvl1_mean, CASE WHEN NOT isnan(swvl1_std) THEN CAST(swvl1_std AS DOUBLE) END AS swvl1_std, CASE WHEN NOT isnan(swvl1_med) THEN CAST(swvl1_med AS DOUBLE) END AS swvl1_med, CASE WHEN NOT isnan(lai_min) THEN CAST(lai_min AS DOUBLE) END AS lai_min, CASE WHEN NOT isnan(lai_max) THEN CAST(lai_max AS DOUBLE) END AS lai_max, CASE WHEN NOT isnan(lai_mean) THEN CAST(lai_mean AS DOUBLE) END AS lai_mean, CASE WHEN NOT isnan(lai_std) THEN CAST(lai_std AS DOUBLE) END AS lai_std, CASE WHEN NOT isnan(lai_med) THEN CAST(lai_med AS DOUBLE) END AS lai_med, CASE WHEN NOT isnan(ndvi_min) THEN CAST(ndvi_min AS DOUBLE) END AS ndvi_min, CASE WHEN NOT isnan(ndvi_max) THEN CAST(ndvi_max AS DOUBLE) END AS ndvi_max, CASE WHEN NOT isnan(ndvi_mean) THEN CAST(ndvi_mean AS DOUBLE) END AS ndvi_mean, CASE WHEN NOT isnan(ndvi_std) THEN CAST(ndvi_std AS DOUBLE) END AS ndvi_std, CASE WHEN NOT isnan(ndvi_med) THEN CAST(ndvi_med AS DOUBLE) END AS ndvi_med, CASE WHEN NOT isnan(evi_min) THEN CAST(evi_min AS DOUBLE) END AS evi_min, CASE WHEN NOT isnan(evi_max) THEN CAST(evi_max AS DOUBLE) END AS evi_max, CASE WHEN NOT isnan(evi_mean) THEN CAST(evi_mean AS DOUBLE) END AS evi_mean, CASE WHEN NOT isnan(evi_std) THEN CAST(evi_std AS DOUBLE) END AS evi_std, CASE WHEN NOT isnan(evi_med) THEN CAST(evi_med AS DOUBLE) END AS evi_med, CASE WHEN NOT isnan(elev_min) THEN CAST(elev_min AS DOUBLE) END AS elev_min, CASE WHEN NOT isnan(elev_max) THEN CAST(elev_max AS DOUBLE) END AS elev_max, CASE WHEN NOT isnan(elev_mean) THEN CAST(elev_mean AS DOUBLE) END AS elev_mean, CASE WHEN NOT isnan(elev_std) THEN CAST(elev_std AS DOUBLE) END AS elev_std, CASE WHEN NOT isnan(elev_med) THEN CAST(elev_med AS DOUBLE) END AS elev_med, CASE WHEN NOT isnan(slope_min) THEN CAST(slope_min AS DOUBLE) END AS slope_min, CASE WHEN NOT isnan(slope_max) THEN CAST(slope_max AS DOUBLE) END AS slope_max, CASE WHEN NOT isnan(slope_mean) THEN CAST(slope_mean AS DOUBLE) END AS slope_mean, CASE WHEN NOT isnan(slope_std) THEN CAST(slope_std AS DOUBLE) END AS slope_std, CASE WHEN NOT isnan(slope_med) THEN CAST(slope_med AS DOUBLE) END AS slope_med, CASE WHEN NOT isnan(ffmc_min) THEN CAST(ffmc_min AS DOUBLE) END AS ffmc_min, CASE WHEN NOT isnan(ffmc_max) THEN CAST(ffmc_max AS DOUBLE) END AS ffmc_max, CASE WHEN NOT isnan(ffmc_mean) THEN CAST(ffmc_mean AS DOUBLE) END AS ffmc_mean, CASE WHEN NOT isnan(ffmc_std) THEN CAST(ffmc_std AS DOUBLE) END AS ffmc_std, CASE WHEN NOT isnan(ffmc_med) THEN CAST(ffmc_med AS DOUBLE) END AS ffmc_med, CASE WHEN NOT isnan(dmc_min) THEN CAST(dmc_min AS DOUBLE) END AS dmc_min, CASE WHEN NOT isnan(dmc_max) THEN CAST(dmc_max AS DOUBLE) END AS dmc_max, CASE WHEN NOT isnan(dmc_mean) THEN CAST(dmc_mean AS DOUBLE) END AS dmc_mean, CASE WHEN NOT isnan(dmc_std) THEN CAST(dmc_std AS DOUBLE) END AS dmc_std, CASE WHEN NOT isnan(dmc_med) THEN CAST(dmc_med AS DOUBLE) END AS dmc_med, CASE WHEN NOT isnan(dc_min) THEN CAST(dc_min AS DOUBLE) END AS dc_min, CASE WHEN NOT isnan(dc_max) THEN CAST(dc_max AS DOUBLE) END AS dc_max, CASE WHEN NOT isnan(dc_mean) THEN CAST(dc_mean AS DOUBLE) END AS dc_mean, CASE WHEN NOT isnan(dc_std) THEN CAST(dc_std AS DOUBLE) END AS dc_std, CASE WHEN NOT isnan(dc_med) THEN CAST(dc_med AS DOUBLE) END AS dc_med, CASE WHEN NOT isnan(isi_min) THEN CAST(isi_min AS DOUBLE) END AS isi_min, CASE WHEN NOT isnan(isi_max) THEN CAST(isi_max AS DOUBLE) END AS isi_max, CASE WHEN NOT isnan(isi_mean) THEN CAST(isi_mean AS DOUBLE) END AS isi_mean, CASE WHEN NOT isnan(isi_std) THEN CAST(isi_std AS DOUBLE) END AS isi_std, CASE WHEN NOT isnan(isi_med) THEN CAST(isi_med AS DOUBLE) END AS isi_med, CASE WHEN NOT isnan(bui_min) THEN CAST(bui_min AS DOUBLE) END AS bui_min, CASE WHEN NOT isnan(bui_max) THEN CAST(bui_max AS DOUBLE) END AS bui_max, CASE WHEN NOT isnan(bui_mean) THEN CAST(bui_mean AS DOUBLE) END AS bui_mean, CASE WHEN NOT isnan(bui_std) THEN CAST(bui_std AS DOUBLE) END AS bui_std, CASE WHEN NOT isnan(bui_med) THEN CAST(bui_med AS DOUBLE) END AS bui_med, CASE WHEN NOT isnan(fwi_min) THEN CAST(fwi_min AS DOUBLE) END AS fwi_min, CASE WHEN NOT isnan(fwi_max) THEN CAST(fwi_max AS DOUBLE) END AS fwi_max, CASE WHEN NOT isnan(fwi_mean) THEN CAST(fwi_mean AS DOUBLE) END AS fwi_mean, CASE WHEN NOT isnan(fwi_std) THEN CAST(fwi_std AS DOUBLE) END AS fwi_std, CASE WHEN NOT isnan(fwi_med) THEN CAST(fwi_med AS DOUBLE) END AS fwi_med FROM fire_obs),
u AS (SELECT obs_id, feature, x FROM w UNPIVOT INCLUDE NULLS (x FOR feature IN (t2m_min, t2m_max, t2m_mean, t2m_std, t2m_med, d2m_min, d2m_max, d2m_mean, d2m_std, d2m_med, rh_min, rh_max, rh_mean, rh_std, rh_med, wspd_min, wspd_max, wspd_mean, wspd_std, wspd_med, u10_min, u10_max, u10_mean, u10_std, u10_med, v10_min, v10_max, v10_mean, v10_std, v10_med, tp_min, tp_max, tp_mean, tp_std, tp_med, ssr_min, ssr_max, ssr_mean, ssr_std, ssr_med, swvl1_min, swvl1_max, swvl1_mean, swvl1_std, swvl1_med, lai_min, lai_max, lai_mean, lai_std, lai_med, ndvi_min, ndvi_max, ndvi_mean, ndvi_std, ndvi_med, evi_min, evi_max, evi_mean, evi_std, evi_med, elev_min, elev_max, elev_mean, elev_std, elev_med, slope_min, slope_max, slope_mean, slope_std, slope_med, ffmc_min, ffmc_max, ffmc_mean, ffmc_std, ffmc_med, dmc_min, dmc_max, dmc_mean, dmc_std, dmc_med, dc_min, dc_max, dc_mean, dc_std, dc_med, isi_min, isi_max, isi_mean, isi_std, isi_med, bui_min, bui_max, bui_mean, bui_std, bui_med, fwi_min, fwi_max, fwi_mean, fwi_std, fwi_med))),
s AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi FROM u GROUP BY feature)
SELECT u.obs_id, u.feature,
       CASE WHEN u.x IS NULL THEN NULL WHEN s.lo = s.hi THEN 0.0
            ELSE (u.x - s.m) / CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 1.0 ELSE s.sd END END AS scaled
FROM u JOIN s USING (feature)
