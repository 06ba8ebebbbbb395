-- Rows whose key hash is below 0.1 are test, the rest train.
SELECT obs_id, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.1 THEN 'test' ELSE 'train' END AS split FROM fire_obs
