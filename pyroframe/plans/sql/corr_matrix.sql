-- Pearson correlation of every ordered pair of numeric columns (except the record id) over complete rows.
WITH c AS (SELECT row_number() OVER () AS rid, CAST(Polygon_ID AS DOUBLE) AS Polygon_ID, CAST(area_km2 AS DOUBLE) AS area_km2, CAST(lc_class AS DOUBLE) AS lc_class, CAST(is_protected AS DOUBLE) AS is_protected, CAST(CH_mean AS DOUBLE) AS CH_mean, CAST(WCOMP AS DOUBLE) AS WCOMP, CAST(WDIR_ave AS DOUBLE) AS WDIR_ave, CAST(Neighbour AS DOUBLE) AS Neighbour, CAST(Neighbour_c_longitude AS DOUBLE) AS Neighbour_c_longitude, CAST(Neighbour_CH_mean AS DOUBLE) AS Neighbour_CH_mean, CAST(t2m_min AS DOUBLE) AS t2m_min, CAST(t2m_max AS DOUBLE) AS t2m_max, CAST(t2m_mean AS DOUBLE) AS t2m_mean, CAST(t2m_std AS DOUBLE) AS t2m_std, CAST(t2m_med AS DOUBLE) AS t2m_med, CAST(d2m_min AS DOUBLE) AS d2m_min, CAST(d2m_max AS DOUBLE) AS d2m_max, CAST(d2m_mean AS DOUBLE) AS d2m_mean, CAST(d2m_std AS DOUBLE) AS d2m_std, CAST(d2m_med AS DOUBLE) AS d2m_med, CAST(rh_min AS DOUBLE) AS rh_min, CAST(rh_max AS DOUBLE) AS rh_max, CAST(rh_mean AS DOUBLE) AS rh_mean, CAST(rh_std AS DOUBLE) AS rh_std, CAST(rh_med AS DOUBLE) AS rh_med, CAST(wspd_min AS DOUBLE) AS wspd_min, CAST(wspd_max AS DOUBLE) AS wspd_max, CAST(wspd_mean AS DOUBLE) AS wspd_mean, CAST(wspd_std AS DOUBLE) AS wspd_std, CAST(wspd_med AS DOUBLE) AS wspd_med, CAST(u10_min AS DOUBLE) AS u10_min, CAST(u10_max AS DOUBLE) AS u10_max, CAST(u10_mean AS DOUBLE) AS u10_mean, CAST(u10_std AS DOUBLE) AS u10_std, CAST(u10_med AS DOUBLE) AS u10_med, CAST(v10_min AS DOUBLE) AS v10_min, CAST(v10_max AS DOUBLE) AS v10_max, CAST(v10_mean AS DOUBLE) AS v10_mean, CAST(v10_std AS DOUBLE) AS v10_std, CAST(v10_med AS DOUBLE) AS v10_med, CAST(tp_min AS DOUBLE) AS tp_min, CAST(tp_max AS DOUBLE) AS tp_max, CAST(tp_mean AS DOUBLE) AS tp_mean, CAST(tp_std AS DOUBLE) AS tp_std, CAST(tp_med AS DOUBLE) AS tp_med, CAST(ssr_min AS DOUBLE) AS ssr_min, CAST(ssr_max AS DOUBLE) AS ssr_max, CAST(ssr_mean AS DOUBLE) AS ssr_mean, CAST(ssr_std AS DOUBLE) AS ssr_std, CAST(ssr_med AS DOUBLE) AS ssr_med, CAST(swvl1_min AS DOUBLE) AS swvl1_min, CAST(swvl1_max AS DOUBLE) AS swvl1_max, CAST(swvl1_mean AS DOUBLE) AS swvl1_mean, CAST(swvl1_std AS DOUBLE) AS swvl1_std, CAST(swvl1_med AS DOUBLE) AS swvl1_med, CAST(lai_min AS DOUBLE) AS lai_min, CAST(lai_max AS DOUBLE) AS lai_max, CAST(lai_mean AS DOUBLE) AS lai_mean, CAST(lai_std AS DOUBLE) AS lai_std, CAST(lai_med AS DOUBLE) AS lai_med, CAST(ndvi_min AS DOUBLE) AS ndvi_min, CAST(ndvi_max AS DOUBLE) AS ndvi_max, CAST(ndvi_mean AS DOUBLE) AS ndvi_mean, CAST(ndvi_std AS DOUBLE) AS ndvi_std, CAST(ndvi_med AS DOUBLE) AS ndvi_med, CAST(evi_min AS DOUBLE) AS evi_min, CAST(evi_max AS DOUBLE) AS evi_max, CAST(evi_mean AS DOUBLE) AS evi_mean, CAST(evi_std AS DOUBLE) AS evi_std, CAST(evi_med AS DOUBLE) AS evi_med, CAST(elev_min AS DOUBLE) AS elev_min, CAST(elev_max AS DOUBLE) AS elev_max, CAST(elev_mean AS DOUBLE) AS elev_mean, CAST(elev_std AS DOUBLE) AS elev_std, CAST(elev_med AS DOUBLE) AS elev_med, CAST(slope_min AS DOUBLE) AS slope_min, CAST(slope_max AS DOUBLE) AS slope_max, CAST(slope_mean AS DOUBLE) AS slope_mean, CAST(slope_std AS DOUBLE) AS slope_std, CAST(slope_med AS DOUBLE) AS slope_med, CAST(ffmc_min AS DOUBLE) AS ffmc_min, CAST(ffmc_max AS DOUBLE) AS ffmc_max, CAST(ffmc_mean AS DOUBLE) AS ffmc_mean, CAST(ffmc_std AS DOUBLE) AS ffmc_std, CAST(ffmc_med AS DOUBLE) AS ffmc_med, CAST(dmc_min AS DOUBLE) AS dmc_min, CAST(dmc_max AS DOUBLE) AS dmc_max, CAST(dmc_mean AS DOUBLE) AS dmc_mean, CAST(dmc_std AS DOUBLE) AS dmc_std, CAST(dmc_med AS DOUBLE) AS dmc_med, CAST(dc_min AS DOUBLE) AS dc_min, CAST(dc_max AS DOUBLE) AS dc_max, CAST(dc_mean AS DOUBLE) AS dc_mean, CAST(dc_std AS DOUBLE) AS dc_std, CAST(dc_med AS DOUBLE) AS dc_med, CAST(isi_min AS DOUBLE) AS isi_min, CAST(isi_max AS DOUBLE) AS isi_max, CAST(isi_mean AS DOUBLE) AS isi_mean, CAST(isi_std AS DOUBLE) AS isi_std, CAST(isi_med AS DOUBLE) AS isi_med, CAST(bui_min AS DOUBLE) AS bui_min, CAST(bui_max AS DOUBLE) AS bui_max, CAST(bui_mean AS DOUBLE) AS bui_mean, CAST(bui_std AS DOUBLE) AS bui_std, CAST(bui_med AS DOUBLE) AS bui_med, CAST(fwi_min AS DOUBLE) AS fwi_min, CAST(fwi_max AS DOUBLE) AS fwi_max, CAST(fwi_mean AS DOUBLE) AS fwi_mean, CAST(fwi_std AS DOUBLE) AS fwi_std, CAST(fwi_med AS DOUBLE) AS fwi_med FROM fire_obs WHERE NOT Polygon_ID IS NULL AND NOT area_km2 IS NULL AND NOT lc_class IS NULL AND NOT is_protected IS NULL AND NOT (CH_mean IS NULL OR isnan(CH_mean)) AND NOT (WCOMP IS NULL OR isnan(WCOMP)) AND NOT (WDIR_ave IS NULL OR isnan(WDIR_ave)) AND NOT Neighbour IS NULL AND NOT (Neighbour_c_longitude IS NULL OR isnan(Neighbour_c_longitude)) AND NOT (Neighbour_CH_mean IS NULL OR isnan(Neighbour_CH_mean)) AND NOT (t2m_min IS NULL OR isnan(t2m_min)) AND NOT (t2m_max IS NULL OR isnan(t2m_max)) AND NOT (t2m_mean IS NULL OR isnan(t2m_mean)) AND NOT (t2m_std IS NULL OR isnan(t2m_std)) AND NOT (t2m_med IS NULL OR isnan(t2m_med)) AND NOT (d2m_min IS NULL OR isnan(d2m_min)) AND NOT (d2m_max IS NULL OR isnan(d2m_max)) AND NOT (d2m_mean IS NULL OR isnan(d2m_mean)) AND NOT (d2m_std IS NULL OR isnan(d2m_std)) AND NOT (d2m_med IS NULL OR isnan(d2m_med)) AND NOT (rh_min IS NULL OR isnan(rh_min)) AND NOT (rh_max IS NULL OR isnan(rh_max)) AND NOT (rh_mean IS NULL OR isnan(rh_mean)) AND NOT (rh_std IS NULL OR isnan(rh_std)) AND NOT (rh_med IS NULL OR isnan(rh_med)) AND NOT (wspd_min IS NULL OR isnan(wspd_min)) AND NOT (wspd_max IS NULL OR isnan(wspd_max)) AND NOT (wspd_mean IS NULL OR isnan(wspd_mean)) AND NOT (wspd_std IS NULL OR isnan(wspd_std)) AND NOT (wspd_med IS NULL OR isnan(wspd_med)) AND NOT (u10_min IS NULL OR isnan(u10_min)) AND NOT (u10_max IS NULL OR isnan(u10_max)) AND NOT (u10_mean IS NULL OR isnan(u10_mean)) AND NOT (u10_std IS NULL OR isnan(u10_std)) AND NOT (u10_med IS NULL OR isnan(u10_med)) AND NOT (v10_min IS NULL OR isnan(v10_min)) AND NOT (v10_max IS NULL OR isnan(v10_max)) AND NOT (v10_mean IS NULL OR isnan(v10_mean)) AND NOT (v10_std IS NULL OR isnan(v10_std)) AND NOT (v10_med IS NULL OR isnan(v10_med)) AND NOT (tp_min IS NULL OR isnan(tp_min)) AND NOT (tp_max IS NULL OR isnan(tp_max)) AND NOT (tp_mean IS NULL OR isnan(tp_mean)) AND NOT (tp_std IS NULL OR isnan(tp_std)) AND NOT (tp_med IS NULL OR isnan(tp_med)) AND NOT (ssr_min IS NULL OR isnan(ssr_min)) AND NOT (ssr_max IS NULL OR isnan(ssr_max)) AND NOT (ssr_mean IS NULL OR isnan(ssr_mean)) AND NOT (ssr_std IS NULL OR isnan(ssr_std)) AND NOT (ssr_med IS NULL OR isnan(ssr_med)) AND NOT (swvl1_min IS NULL OR isnan(swvl1_min)) AND NOT (swvl1_max IS NULL OR isnan(swvl1_max)) AND NOT (swvl1_mean IS NULL OR isnan(swvl1_mean)) AND NOT (swvl1_std IS NULL OR isnan(swvl1_std)) AND NOT (swvl1_med IS NULL OR isnan(swvl1_med)) AND NOT (lai_min IS NULL OR isnan(lai_min)) AND NOT (lai_max IS NULL OR isnan(lai_max)) AND NOT (lai_mean IS NULL OR isnan(lai_mean)) AND NOT (lai_std IS NULL OR isnan(lai_std)) AND NOT (lai_med IS NULL OR isnan(lai_med)) AND NOT (ndvi_min IS NULL OR isnan(ndvi_min)) AND NOT (ndvi_max IS NULL OR isnan(ndvi_max)) AND NOT (ndvi_mean IS NULL OR isnan(ndvi_mean)) AND NOT (ndvi_std IS NULL OR isnan(ndvi_std)) AND NOT (ndvi_med IS NULL OR isnan(ndvi_med)) AND NOT (evi_min IS NULL OR isnan(evi_min)) AND NOT (evi_max IS NULL OR isnan(evi_max)) AND NOT (evi_mean IS NULL OR isnan(evi_mean)) AND NOT (evi_std IS NULL OR isnan(evi_std)) AND NOT (evi_med IS NULL OR isnan(evi_med)) AND NOT (elev_min IS NULL OR isnan(elev_min)) AND NOT (elev_max IS NULL OR isnan(elev_max)) AND NOT (elev_mean IS NULL OR isnan(elev_mean)) AND NOT (elev_std IS NULL OR isnan(elev_std)) AND NOT (elev_med IS NULL OR isnan(elev_med)) AND NOT (slope_min IS NULL OR isnan(slope_min)) AND NOT (slope_max IS NULL OR isnan(slope_max)) AND NOT (slope_mean IS NULL OR isnan(slope_mean)) AND NOT (slope_std IS NULL OR isnan(slope_std)) AND NOT (slope_med IS NULL OR isnan(slope_med)) AND NOT (ffmc_min IS NULL OR isnan(ffmc_min)) AND NOT (ffmc_max IS NULL OR isnan(ffmc_max)) AND NOT (ffmc_mean IS NULL OR isnan(ffmc_mean)) AND NOT (ffmc_std IS NULL OR isnan(ffmc_std)) AND NOT (ffmc_med IS NULL OR isnan(ffmc_med)) AND NOT (dmc_min IS NULL OR isnan(dmc_min)) AND NOT (dmc_max IS NULL OR isnan(dmc_max)) AND NOT (dmc_mean IS NULL OR isnan(dmc_mean)) AND NOT (dmc_std IS NULL OR isnan(dmc_std)) AND NOT (dmc_med IS NULL OR isnan(dmc_med)) AND NOT (dc_min IS NULL OR isnan(dc_min)) AND NOT (dc_max IS NULL OR isnan(dc_max)) AND NOT (dc_mean IS NULL OR isnan(dc_mean)) AND NOT (dc_std IS NULL OR isnan(dc_std)) AND NOT (dc_med IS NULL OR isnan(dc_med)) AND NOT (isi_min IS NULL OR isnan(isi_min)) AND NOT (isi_max IS NULL OR isnan(isi_max)) AND NOT (isi_mean IS NULL OR isnan(isi_mean)) AND NOT (isi_std IS NULL OR isnan(isi_std)) AND NOT (isi_med IS NULL OR isnan(isi_med)) AND NOT (bui_min IS NULL OR isnan(bui_min)) AND NOT (bui_max IS NULL OR isnan(bui_max)) AND NOT (bui_mean IS NULL OR isnan(bui_mean)) AND NOT (bui_std IS NULL OR isnan(bui_std)) AND NOT (bui_med IS NULL OR isnan(bui_med)) AND NOT (fwi_min IS NULL OR isnan(fwi_min)) AND NOT (fwi_max IS NULL OR isnan(fwi_max)) AND NOT (fwi_mean IS NULL OR isnan(fwi_mean)) AND NOT (fwi_std IS NULL OR isnan(fwi_std)) AND NOT (fwi_med IS NULL OR isnan(fwi_med))),
n AS (SELECT count(*) AS rows FROM c),
u AS (UNPIVOT c ON Polygon_ID, area_km2, lc_class, is_protected, CH_mean, WCOMP, WDIR_ave, Neighbour, Neighbour_c_longitude, Neighbour_CH_mean, t2m_min, t2m_max, t2m_mean, t2m_std, t2m_med, d2m_min, d2m_max, d2m_mean, d2m_std, d2m_med, rh_min, rh_max, rh_mean, rh_std, rh_med, wspd_min, wspd_max, wspd_mean, wspd_std, wspd_med, u10_min, u10_max, u10_mean, u10_std, u10_med, v10_min, v10_max, v10_mean, v10_std, v10_med, tp_min, tp_max, tp_mean, tp_std, tp_med, ssr_min, ssr_max, ssr_mean, ssr_std, ssr_med, swvl1_min, swvl1_max, swvl1_mean, swvl1_std, swvl1_med, lai_min, lai_max, lai_mean, lai_std, lai_med, ndvi_min, ndvi_max, ndvi_mean, ndvi_std, ndvi_med, evi_min, evi_max, evi_mean, evi_std, evi_med, elev_min, elev_max, elev_mean, elev_std, elev_med, slope_min, slope_max, slope_mean, slope_std, slope_med, ffmc_min, ffmc_max, ffmc_mean, ffmc_std, ffmc_med, dmc_min, dmc_max, dmc_mean, dmc_std, dmc_med, dc_min, dc_max, dc_mean, dc_std, dc_med, isi_min, isi_max, isi_mean, isi_std, isi_med, bui_min, bui_max, bui_mean, bui_std, bui_med, fwi_min, fwi_max, fwi_mean, fwi_std, fwi_med INTO NAME col VALUE v),
p AS (SELECT a.col AS column1, b.col AS column2, corr(a.v, b.v) AS r FROM u a JOIN u b USING (rid) GROUP BY ALL),
names AS (SELECT unnest(['Polygon_ID', 'area_km2', 'lc_class', 'is_protected', 'CH_mean', 'WCOMP', 'WDIR_ave', 'Neighbour', 'Neighbour_c_longitude', 'Neighbour_CH_mean', 't2m_min', 't2m_max', 't2m_mean', 't2m_std', 't2m_med', 'd2m_min', 'd2m_max', 'd2m_mean', 'd2m_std', 'd2m_med', 'rh_min', 'rh_max', 'rh_mean', 'rh_std', 'rh_med', 'wspd_min', 'wspd_max', 'wspd_mean', 'wspd_std', 'wspd_med', 'u10_min', 'u10_max', 'u10_mean', 'u10_std', 'u10_med', 'v10_min', 'v10_max', 'v10_mean', 'v10_std', 'v10_med', 'tp_min', 'tp_max', 'tp_mean', 'tp_std', 'tp_med', 'ssr_min', 'ssr_max', 'ssr_mean', 'ssr_std', 'ssr_med', 'swvl1_min', 'swvl1_max', 'swvl1_mean', 'swvl1_std', 'swvl1_med', 'lai_min', 'lai_max', 'lai_mean', 'lai_std', 'lai_med', 'ndvi_min', 'ndvi_max', 'ndvi_mean', 'ndvi_std', 'ndvi_med', 'evi_min', 'evi_max', 'evi_mean', 'evi_std', 'evi_med', 'elev_min', 'elev_max', 'elev_mean', 'elev_std', 'elev_med', 'slope_min', 'slope_max', 'slope_mean', 'slope_std', 'slope_med', 'ffmc_min', 'ffmc_max', 'ffmc_mean', 'ffmc_std', 'ffmc_med', 'dmc_min', 'dmc_max', 'dmc_mean', 'dmc_std', 'dmc_med', 'dc_min', 'dc_max', 'dc_mean', 'dc_std', 'dc_med', 'isi_min', 'isi_max', 'isi_mean', 'isi_std', 'isi_med', 'bui_min', 'bui_max', 'bui_mean', 'bui_std', 'bui_med', 'fwi_min', 'fwi_max', 'fwi_mean', 'fwi_std', 'fwi_med']) AS col)
SELECT x.col AS column1, y.col AS column2,
       CASE WHEN (SELECT rows FROM n) < 2 THEN NULL
            WHEN x.col = y.col THEN 1.0
            WHEN p.r IS NULL OR isnan(p.r) OR isinf(p.r) THEN NULL
            ELSE greatest(-1.0, least(1.0, p.r)) END AS correlation
FROM names x CROSS JOIN names y LEFT JOIN p ON p.column1 = x.col AND p.column2 = y.col
