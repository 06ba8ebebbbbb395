-- Points labelled by the overall mean target, then round-half-even 1% by smallest (key hash, key).
WITH c AS (SELECT *, CASE WHEN frp < avg(frp) OVER () THEN 1 ELSE 2 END AS class, CAST('0x' || substr(md5('42:' || CAST(point_id AS VARCHAR)), 1, 8) AS BIGINT) AS hv,
                  count(*) OVER () AS n FROM fire_points)
SELECT point_id, pca_0, pca_1, CAST(frp AS DOUBLE) AS frp, CAST(class AS INT) AS class FROM c
QUALIFY row_number() OVER (ORDER BY hv, point_id) <= round_even(n * 0.01, 0)
