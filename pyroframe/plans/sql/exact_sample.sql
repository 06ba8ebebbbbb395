-- The floor(1% of rows) rows with the smallest (key hash, key).
WITH h AS (SELECT *, CAST('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 8) AS BIGINT) AS hv, count(*) OVER () AS n FROM fire_obs)
SELECT obs_id, Polygon_ID, acq_date, frp, Shape, evi_std FROM h
QUALIFY row_number() OVER (ORDER BY hv, obs_id) <= floor(n * 0.01)
