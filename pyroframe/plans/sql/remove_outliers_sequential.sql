-- Interquartile filters on the target mean, then fwi_mean, then wspd_mean, each on the survivors.
WITH a AS (SELECT obs_id, CASE WHEN frp IS NOT NULL AND list_bool_and(list_transform(string_split(frp, ','), lambda t: regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN CAST(list_avg(list_transform(string_split(frp, ','), lambda t: CAST(trim(t) AS DOUBLE))) AS FLOAT) END AS frp, fwi_mean, wspd_mean FROM fire_obs),
qa AS (SELECT quantile_cont(CAST(frp AS DOUBLE), 0.25) q1, quantile_cont(CAST(frp AS DOUBLE), 0.75) q3 FROM a WHERE frp IS NOT NULL),
b AS (SELECT a.* FROM a, qa WHERE CAST(frp AS DOUBLE) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
qb AS (SELECT quantile_cont(fwi_mean, 0.25) q1, quantile_cont(fwi_mean, 0.75) q3 FROM b WHERE fwi_mean IS NOT NULL AND NOT isnan(fwi_mean)),
c AS (SELECT b.* FROM b, qb WHERE NOT isnan(fwi_mean) AND fwi_mean BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
qc AS (SELECT quantile_cont(wspd_mean, 0.25) q1, quantile_cont(wspd_mean, 0.75) q3 FROM c WHERE wspd_mean IS NOT NULL AND NOT isnan(wspd_mean))
SELECT c.obs_id, c.frp, c.fwi_mean, c.wspd_mean FROM c, qc
WHERE NOT isnan(wspd_mean) AND wspd_mean BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
