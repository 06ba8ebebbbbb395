-- Every ordered pair of different numeric columns with a defined pairwise-complete correlation, ranked.
WITH c AS (SELECT row_number() OVER () AS rid, CASE WHEN NOT Polygon_ID IS NULL THEN CAST(Polygon_ID AS DOUBLE) END AS Polygon_ID, CASE WHEN NOT area_km2 IS NULL THEN CAST(area_km2 AS DOUBLE) END AS area_km2, CASE WHEN NOT lc_class IS NULL THEN CAST(lc_class AS DOUBLE) END AS lc_class, CASE WHEN NOT is_protected IS NULL THEN CAST(is_protected AS DOUBLE) END AS is_protected, CASE WHEN NOT (CH_mean IS NULL OR isnan(CH_mean)) THEN CAST(CH_mean AS DOUBLE) END AS CH_mean, CASE WHEN NOT (WCOMP IS NULL OR isnan(WCOMP)) THEN CAST(WCOMP AS DOUBLE) END AS WCOMP, CASE WHEN NOT (WDIR_ave IS NULL OR isnan(WDIR_ave)) THEN CAST(WDIR_ave AS DOUBLE) END AS WDIR_ave, CASE WHEN NOT Neighbour IS NULL THEN CAST(Neighbour AS DOUBLE) END AS Neighbour, CASE WHEN NOT (Neighbour_c_longitude IS NULL OR isnan(Neighbour_c_longitude)) THEN CAST(Neighbour_c_longitude AS DOUBLE) END AS Neighbour_c_longitude, CASE WHEN NOT (Neighbour_CH_mean IS NULL OR isnan(Neighbour_CH_mean)) THEN CAST(Neighbour_CH_mean AS DOUBLE) END AS Neighbour_CH_mean, CASE WHEN NOT (t2m_min IS NULL OR isnan(t2m_min)) THEN CAST(t2m_min AS DOUBLE) END AS t2m_min, CASE WHEN NOT (t2m_max IS NULL OR isnan(t2m_max)) THEN CAST(t2m_max AS DOUBLE) END AS t2m_max, CASE WHEN NOT (t2m_mean IS NULL OR isnan(t2m_mean)) THEN CAST(t2m_mean AS DOUBLE) END AS t2m_mean, CASE WHEN NOT (t2m_std IS NULL OR isnan(t2m_std)) THEN CAST(t2m_std AS DOUBLE) END AS t2m_std, CASE WHEN NOT (t2m_med IS NULL OR isnan(t2m_med)) THEN CAST(t2m_med AS DOUBLE) END AS t2m_med, CASE WHEN NOT (d2m_min IS NULL OR isnan(d2m_min)) THEN CAST(d2m_min AS DOUBLE) END AS d2m_min, CASE WHEN NOT (d2m_max IS NULL OR isnan(d2m_max)) THEN CAST(d2m_max AS DOUBLE) END AS d2m_max, CASE WHEN NOT (d2m_mean IS NULL OR isnan(d2m_mean)) THEN CAST(d2m_mean AS DOUBLE) END AS d2m_mean, CASE WHEN NOT (d2m_std IS NULL OR isnan(d2m_std)) THEN CAST(d2m_std AS DOUBLE) END AS d2m_std, CASE WHEN NOT (d2m_med IS NULL OR isnan(d2m_med)) THEN CAST(d2m_med AS DOUBLE) END AS d2m_med, CASE WHEN NOT (rh_min IS NULL OR isnan(rh_min)) THEN CAST(rh_min AS DOUBLE) END AS rh_min, CASE WHEN NOT (rh_max IS NULL OR isnan(rh_max)) THEN CAST(rh_max AS DOUBLE) END AS rh_max, CASE WHEN NOT (rh_mean IS NULL OR isnan(rh_mean)) THEN CAST(rh_mean AS DOUBLE) END AS rh_mean, CASE WHEN NOT (rh_std IS NULL OR isnan(rh_std)) THEN CAST(rh_std AS DOUBLE) END AS rh_std, CASE WHEN NOT (rh_med IS NULL OR isnan(rh_med)) THEN CAST(rh_med AS DOUBLE) END AS rh_med, CASE WHEN NOT (wspd_min IS NULL OR isnan(wspd_min)) THEN CAST(wspd_min AS DOUBLE) END AS wspd_min, CASE WHEN NOT (wspd_max IS NULL OR isnan(wspd_max)) THEN CAST(wspd_max AS DOUBLE) END AS wspd_max, CASE WHEN NOT (wspd_mean IS NULL OR isnan(wspd_mean)) THEN CAST(wspd_mean AS DOUBLE) END AS wspd_mean, CASE WHEN NOT (wspd_std IS NULL OR isnan(wspd_std)) THEN CAST(wspd_std AS DOUBLE) END AS wspd_std, CASE WHEN NOT (wspd_med IS NULL OR isnan(wspd_med)) THEN CAST(wspd_med AS DOUBLE) END AS wspd_med, CASE WHEN NOT (u10_min IS NULL OR isnan(u10_min)) THEN CAST(u10_min AS DOUBLE) END AS u10_min, CASE WHEN NOT (u10_max IS NULL OR isnan(u10_max)) THEN CAST(u10_max AS DOUBLE) END AS u10_max, CASE WHEN NOT (u10_mean IS NULL OR isnan(u10_mean)) THEN CAST(u10_mean AS DOUBLE) END AS u10_mean, CASE WHEN NOT (u10_std IS NULL OR isnan(u10_std)) THEN CAST(u10_std AS DOUBLE) END AS u10_std, CASE WHEN NOT (u10_med IS NULL OR isnan(u10_med)) THEN CAST(u10_med AS DOUBLE) END AS u10_med, CASE WHEN NOT (v10_min IS NULL OR isnan(v10_min)) THEN CAST(v10_min AS DOUBLE) END AS v10_min, CASE WHEN NOT (v10_max IS NULL OR isnan(v10_max)) THEN CAST(v10_max AS DOUBLE) END AS v10_max, CASE WHEN NOT (v10_mean IS NULL OR isnan(v10_mean)) THEN CAST(v10_mean AS DOUBLE) END AS v10_mean, CASE WHEN NOT (v10_std IS NULL OR isnan(v10_std)) THEN CAST(v10_std AS DOUBLE) END AS v10_std, CASE WHEN NOT (v10_med IS NULL OR isnan(v10_med)) THEN CAST(v10_med AS DOUBLE) END AS v10_med, CASE WHEN NOT (tp_min IS NULL OR isnan(tp_min)) THEN CAST(tp_min AS DOUBLE) END AS tp_min, CASE WHEN NOT (tp_max IS NULL OR isnan(tp_max)) THEN CAST(tp_max AS DOUBLE) END AS tp_max, CASE WHEN NOT (tp_mean IS NULL OR isnan(tp_mean)) THEN CAST(tp_mean AS DOUBLE) END AS tp_mean, CASE WHEN NOT (tp_std IS NULL OR isnan(tp_std)) THEN CAST(tp_std AS DOUBLE) END AS tp_std, CASE WHEN NOT (tp_med IS NULL OR isnan(tp_med)) THEN CAST(tp_med AS DOUBLE) END AS tp_med, CASE WHEN NOT (ssr_min IS NULL OR isnan(ssr_min)) THEN CAST(ssr_min AS DOUBLE) END AS ssr_min, CASE WHEN NOT (ssr_max IS NULL OR isnan(ssr_max)) THEN CAST(ssr_max AS DOUBLE) END AS ssr_max, CASE WHEN NOT (ssr_mean IS NULL OR isnan(ssr_mean)) THEN CAST(ssr_mean AS DOUBLE) END AS ssr_mean, CASE WHEN NOT (ssr_std IS NULL OR isnan(ssr_std)) THEN CAST(ssr_std AS DOUBLE) END AS ssr_std, CASE WHEN NOT (ssr_med IS NULL OR isnan(ssr_med)) THEN CAST(ssr_med AS DOUBLE) END AS ssr_med, CASE WHEN NOT (swvl1_min IS NULL OR isnan(swvl1_min)) THEN CAST(swvl1_min AS DOUBLE) END AS swvl1_min, CASE WHEN NOT (swvl1_max IS NULL OR isnan(swvl1_max)) THEN CAST(swvl1_max AS DOUBLE) END AS swvl1_max, CASE WHEN NOT (swvl1_mean IS NULL OR isnan(swvl1_mean)) THEN CAST(swvl1_mean AS DOUBLE) END AS swvl1_mean, CASE WHEN NOT (swvl1_std IS NULL OR isnan(swvl1_std)) THEN CAST(swvl1_std AS DOUBLE) END AS swvl1_std, CASE WHEN NOT (swvl1_med IS NULL OR isnan(swvl1_med)) THEN CAST(swvl1_med AS DOUBLE) END AS swvl1_med, CASE WHEN NOT (lai_min IS NULL OR isnan(lai_min)) THEN CAST(lai_min AS DOUBLE) END AS lai_min, CASE WHEN NOT (lai_max IS NULL OR isnan(lai_max)) THEN CAST(lai_max AS DOUBLE) END AS lai_max, CASE WHEN NOT (lai_mean IS NULL OR isnan(lai_mean)) THEN CAST(lai_mean AS DOUBLE) END AS lai_mean, CASE WHEN NOT (lai_std IS NULL OR isnan(lai_std)) THEN CAST(lai_std AS DOUBLE) END AS lai_std, CASE WHEN NOT (lai_med IS NULL OR isnan(lai_med)) THEN CAST(lai_med AS DOUBLE) END AS lai_med, CASE WHEN NOT (ndvi_min IS NULL OR isnan(ndvi_min)) THEN CAST(ndvi_min AS DOUBLE) END AS ndvi_min, CASE WHEN NOT (ndvi_max IS NULL OR isnan(ndvi_max)) THEN CAST(ndvi_max AS DOUBLE) END AS ndvi_max, CASE WHEN NOT (ndvi_mean IS NULL OR isnan(ndvi_mean)) THEN CAST(ndvi_mean AS DOUBLE) END AS ndvi_mean, CASE WHEN NOT (ndvi_std IS NULL OR isnan(ndvi_std)) THEN CAST(ndvi_std AS DOUBLE) END AS ndvi_std, CASE WHEN NOT (ndvi_med IS NULL OR isnan(ndvi_med)) THEN CAST(ndvi_med AS DOUBLE) END AS ndvi_med, CASE WHEN NOT (evi_min IS NULL OR isnan(evi_min)) THEN CAST(evi_min AS DOUBLE) END AS evi_min, CASE WHEN NOT (evi_max IS NULL OR isnan(evi_max)) THEN CAST(evi_max AS DOUBLE) END AS evi_max, CASE WHEN NOT (evi_mean IS NULL OR isnan(evi_mean)) THEN CAST(evi_mean AS DOUBLE) END AS evi_mean, CASE WHEN NOT (evi_std IS NULL OR isnan(evi_std)) THEN CAST(evi_std AS DOUBLE) END AS evi_std, CASE WHEN NOT (evi_med IS NULL OR isnan(evi_med)) THEN CAST(evi_med AS DOUBLE) END AS evi_med, CASE WHEN NOT (elev_min IS NULL OR isnan(elev_min)) THEN CAST(elev_min AS DOUBLE) END AS elev_min, CASE WHEN NOT (elev_max IS NULL OR isnan(elev_max)) THEN CAST(elev_max AS DOUBLE) END AS elev_max, CASE WHEN NOT (elev_mean IS NULL OR isnan(elev_mean)) THEN CAST(elev_mean AS DOUBLE) END AS elev_mean, CASE WHEN NOT (elev_std IS NULL OR isnan(elev_std)) THEN CAST(elev_std AS DOUBLE) END AS elev_std, CASE WHEN NOT (elev_med IS NULL OR isnan(elev_med)) THEN CAST(elev_med AS DOUBLE) END AS elev_med, CASE WHEN NOT (slope_min IS NULL OR isnan(slope_min)) THEN CAST(slope_min AS DOUBLE) END AS slope_min, CASE WHEN NOT (slope_max IS NULL OR isnan(slope_max)) THEN CAST(slope_max AS DOUBLE) END AS slope_max, CASE WHEN NOT (slope_mean IS NULL OR isnan(slope_mean)) THEN CAST(slope_mean AS DOUBLE) END AS slope_mean, CASE WHEN NOT (slope_std IS NULL OR isnan(slope_std)) THEN CAST(slope_std AS DOUBLE) END AS slope_std, CASE WHEN NOT (slope_med IS NULL OR isnan(slope_med)) THEN CAST(slope_med AS DOUBLE) END AS slope_med, CASE WHEN NOT (ffmc_min IS NULL OR isnan(ffmc_min)) THEN CAST(ffmc_min AS DOUBLE) END AS ffmc_min, CASE WHEN NOT (ffmc_max IS NULL OR isnan(ffmc_max)) THEN CAST(ffmc_max AS DOUBLE) END AS ffmc_max, CASE WHEN NOT (ffmc_mean IS NULL OR isnan(ffmc_mean)) THEN CAST(ffmc_mean AS DOUBLE) END AS ffmc_mean, CASE WHEN NOT (ffmc_std IS NULL OR isnan(ffmc_std)) THEN CAST(ffmc_std AS DOUBLE) END AS ffmc_std, CASE WHEN NOT (ffmc_med IS NULL OR isnan(ffmc_med)) THEN CAST(ffmc_med AS DOUBLE) END AS ffmc_med, CASE WHEN NOT (dmc_min IS NULL OR isnan(dmc_min)) THEN CAST(dmc_min AS DOUBLE) END AS dmc_min, CASE WHEN NOT (dmc_max IS NULL OR isnan(dmc_max)) THEN CAST(dmc_max AS DOUBLE) END AS dmc_max, CASE WHEN NOT (dmc_mean IS NULL OR isnan(dmc_mean)) THEN CAST(dmc_mean AS DOUBLE) END AS dmc_mean, CASE WHEN NOT (dmc_std IS NULL OR isnan(dmc_std)) THEN CAST(dmc_std AS DOUBLE) END AS dmc_std, CASE WHEN NOT (dmc_med IS NULL OR isnan(dmc_med)) THEN CAST(dmc_med AS DOUBLE) END AS dmc_med, CASE WHEN NOT (dc_min IS NULL OR isnan(dc_min)) THEN CAST(dc_min AS DOUBLE) END AS dc_min, CASE WHEN NOT (dc_max IS NULL OR isnan(dc_max)) THEN CAST(dc_max AS DOUBLE) END AS dc_max, CASE WHEN NOT (dc_mean IS NULL OR isnan(dc_mean)) THEN CAST(dc_mean AS DOUBLE) END AS dc_mean, CASE WHEN NOT (dc_std IS NULL OR isnan(dc_std)) THEN CAST(dc_std AS DOUBLE) END AS dc_std, CASE WHEN NOT (dc_med IS NULL OR isnan(dc_med)) THEN CAST(dc_med AS DOUBLE) END AS dc_med, CASE WHEN NOT (isi_min IS NULL OR isnan(isi_min)) THEN CAST(isi_min AS DOUBLE) END AS isi_min, CASE WHEN NOT (isi_max IS NULL OR isnan(isi_max)) THEN CAST(isi_max AS DOUBLE) END AS isi_max, CASE WHEN NOT (isi_mean IS NULL OR isnan(isi_mean)) THEN CAST(isi_mean AS DOUBLE) END AS isi_mean, CASE WHEN NOT (isi_std IS NULL OR isnan(isi_std)) THEN CAST(isi_std AS DOUBLE) END AS isi_std, CASE WHEN NOT (isi_med IS NULL OR isnan(isi_med)) THEN CAST(isi_med AS DOUBLE) END AS isi_med, CASE WHEN NOT (bui_min IS NULL OR isnan(bui_min)) THEN CAST(bui_min AS DOUBLE) END AS bui_min, CASE WHEN NOT (bui_max IS NULL OR isnan(bui_max)) THEN CAST(bui_max AS DOUBLE) END AS bui_max, CASE WHEN NOT (bui_mean IS NULL OR isnan(bui_mean)) THEN CAST(bui_mean AS DOUBLE) END AS bui_mean, CASE WHEN NOT (bui_std IS NULL OR isnan(bui_std)) THEN CAST(bui_std AS DOUBLE) END AS bui_std, CASE WHEN NOT (bui_med IS NULL OR isnan(bui_med)) THEN CAST(bui_med AS DOUBLE) END AS bui_med, CASE WHEN NOT (fwi_min IS NULL OR isnan(fwi_min)) THEN CAST(fwi_min AS DOUBLE) END AS fwi_min, CASE WHEN NOT (fwi_max IS NULL OR isnan(fwi_max)) THEN CAST(fwi_max AS DOUBLE) END AS fwi_max, CASE WHEN NOT (fwi_mean IS NULL OR isnan(fwi_mean)) THEN CAST(fwi_mean AS DOUBLE) END AS fwi_mean, CASE WHEN NOT (fwi_std IS NULL OR isnan(fwi_std)) THEN CAST(fwi_std AS DOUBLE) END AS fwi_std, CASE WHEN NOT (fwi_med IS NULL OR isnan(fwi_med)) THEN CAST(fwi_med AS DOUBLE) END AS fwi_med FROM fire_obs),
u AS (SELECT rid, col, v, CASE col WHEN 'Polygon_ID' THEN 0 WHEN 'area_km2' THEN 1 WHEN 'lc_class' THEN 2 WHEN 'is_protected' THEN 3 WHEN 'CH_mean' THEN 4 WHEN 'WCOMP' THEN 5 WHEN 'WDIR_ave' THEN 6 WHEN 'Neighbour' THEN 7 WHEN 'Neighbour_c_longitude' THEN 8 WHEN 'Neighbour_CH_mean' THEN 9 WHEN 't2m_min' THEN 10 WHEN 't2m_max' THEN 11 WHEN 't2m_mean' THEN 12 WHEN 't2m_std' THEN 13 WHEN 't2m_med' THEN 14 WHEN 'd2m_min' THEN 15 WHEN 'd2m_max' THEN 16 WHEN 'd2m_mean' THEN 17 WHEN 'd2m_std' THEN 18 WHEN 'd2m_med' THEN 19 WHEN 'rh_min' THEN 20 WHEN 'rh_max' THEN 21 WHEN 'rh_mean' THEN 22 WHEN 'rh_std' THEN 23 WHEN 'rh_med' THEN 24 WHEN 'wspd_min' THEN 25 WHEN 'wspd_max' THEN 26 WHEN 'wspd_mean' THEN 27 WHEN 'wspd_std' THEN 28 WHEN 'wspd_med' THEN 29 WHEN 'u10_min' THEN 30 WHEN 'u10_max' THEN 31 WHEN 'u10_mean' THEN 32 WHEN 'u10_std' THEN 33 WHEN 'u10_med' THEN 34 WHEN 'v10_min' THEN 35 WHEN 'v10_max' THEN 36 WHEN 'v10_mean' THEN 37 WHEN 'v10_std' THEN 38 WHEN 'v10_med' THEN 39 WHEN 'tp_min' THEN 40 WHEN 'tp_max' THEN 41 WHEN 'tp_mean' THEN 42 WHEN 'tp_std' THEN 43 WHEN 'tp_med' THEN 44 WHEN 'ssr_min' THEN 45 WHEN 'ssr_max' THEN 46 WHEN 'ssr_mean' THEN 47 WHEN 'ssr_std' THEN 48 WHEN 'ssr_med' THEN 49 WHEN 'swvl1_min' THEN 50 WHEN 'swvl1_max' THEN 51 WHEN 'swvl1_mean' THEN 52 WHEN 'swvl1_std' THEN 53 WHEN 'swvl1_med' THEN 54 WHEN 'lai_min' THEN 55 WHEN 'lai_max' THEN 56 WHEN 'lai_mean' THEN 57 WHEN 'lai_std' THEN 58 WHEN 'lai_med' THEN 59 WHEN 'ndvi_min' THEN 60 WHEN 'ndvi_max' THEN 61 WHEN 'ndvi_mean' THEN 62 WHEN 'ndvi_std' THEN 63 WHEN 'ndvi_med' THEN 64 WHEN 'evi_min' THEN 65 WHEN 'evi_max' THEN 66 WHEN 'evi_mean' THEN 67 WHEN 'evi_std' THEN 68 WHEN 'evi_med' THEN 69 WHEN 'elev_min' THEN 70 WHEN 'elev_max' THEN 71 WHEN 'elev_mean' THEN 72 WHEN 'elev_std' THEN 73 WHEN 'elev_med' THEN 74 WHEN 'slope_min' THEN 75 WHEN 'slope_max' THEN 76 WHEN 'slope_mean' THEN 77 WHEN 'slope_std' THEN 78 WHEN 'slope_med' THEN 79 WHEN 'ffmc_min' THEN 80 WHEN 'ffmc_max' THEN 81 WHEN 'ffmc_mean' THEN 82 WHEN 'ffmc_std' THEN 83 WHEN 'ffmc_med' THEN 84 WHEN 'dmc_min' THEN 85 WHEN 'dmc_max' THEN 86 WHEN 'dmc_mean' THEN 87 WHEN 'dmc_std' THEN 88 WHEN 'dmc_med' THEN 89 WHEN 'dc_min' THEN 90 WHEN 'dc_max' THEN 91 WHEN 'dc_mean' THEN 92 WHEN 'dc_std' THEN 93 WHEN 'dc_med' THEN 94 WHEN 'isi_min' THEN 95 WHEN 'isi_max' THEN 96 WHEN 'isi_mean' THEN 97 WHEN 'isi_std' THEN 98 WHEN 'isi_med' THEN 99 WHEN 'bui_min' THEN 100 WHEN 'bui_max' THEN 101 WHEN 'bui_mean' THEN 102 WHEN 'bui_std' THEN 103 WHEN 'bui_med' THEN 104 WHEN 'fwi_min' THEN 105 WHEN 'fwi_max' THEN 106 WHEN 'fwi_mean' THEN 107 WHEN 'fwi_std' THEN 108 WHEN 'fwi_med' THEN 109 END AS p FROM (UNPIVOT c ON Polygon_ID, area_km2, lc_class, is_protected, CH_mean, WCOMP, WDIR_ave, Neighbour, Neighbour_c_longitude, Neighbour_CH_mean, t2m_min, t2m_max, t2m_mean, t2m_std, t2m_med, d2m_min, d2m_max, d2m_mean, d2m_std, d2m_med, rh_min, rh_max, rh_mean, rh_std, rh_med, wspd_min, wspd_max, wspd_mean, wspd_std, wspd_med, u10_min, u10_max, u10_mean, u10_std, u10_med, v10_min, v10_max, v10_mean, v10_std, v10_med, tp_min, tp_max, tp_mean, tp_std, tp_med, ssr_min, ssr_max, ssr_mean, ssr_std, ssr_med, swvl1_min, swvl1_max, swvl1_mean, swvl1_std, swvl1_med, lai_min, lai_max, lai_mean, lai_std, lai_med, ndvi_min, ndvi_max, ndvi_mean, ndvi_std, ndvi_med, evi_min, evi_max, evi_mean, evi_std, evi_med, elev_min, elev_max, elev_mean, elev_std, elev_med, slope_min, slope_max, slope_mean, slope_std, slope_med, ffmc_min, ffmc_max, ffmc_mean, ffmc_std, ffmc_med, dmc_min, dmc_max, dmc_mean, dmc_std, dmc_med, dc_min, dc_max, dc_mean, dc_std, dc_med, isi_min, isi_max, isi_mean, isi_std, isi_med, bui_min, bui_max, bui_mean, bui_std, bui_med, fwi_min, fwi_max, fwi_mean, fwi_std, fwi_med INTO NAME col VALUE v)),
half AS (SELECT a.col AS feature_1, b.col AS feature_2, a.p AS p1, b.p AS p2, corr(a.v, b.v) AS r, count(*) AS k
         FROM u a JOIN u b ON a.rid = b.rid AND a.p < b.p GROUP BY ALL),
pr AS (SELECT * FROM half UNION ALL SELECT feature_2, feature_1, p2, p1, r, k FROM half)
SELECT CAST(row_number() OVER (ORDER BY r DESC, p1, p2) - 1 AS INT) AS rank, feature_1, feature_2,
       greatest(-1.0, least(1.0, r)) AS correlation
FROM pr WHERE k >= 2 AND r IS NOT NULL AND NOT isnan(r) AND NOT isinf(r)
