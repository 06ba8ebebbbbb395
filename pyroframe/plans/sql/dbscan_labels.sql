-- Density clusters of the projected points (eps 0.8, at least 5 neighbours counting the point itself),
-- labelled by the smallest core point id; border points take the smallest adjacent label; noise is -1.
WITH RECURSIVE
nb AS (SELECT a.point_id AS a, b.point_id AS b FROM fire_points a JOIN fire_points b
       ON (a.pca_0 - b.pca_0) * (a.pca_0 - b.pca_0) + (a.pca_1 - b.pca_1) * (a.pca_1 - b.pca_1) <= 0.64),
core AS (SELECT a FROM nb GROUP BY a HAVING count(*) >= 5),
cedge AS (SELECT nb.a, nb.b FROM nb JOIN core c1 ON nb.a = c1.a JOIN core c2 ON nb.b = c2.a),
reach(a, r) AS (SELECT a, a FROM core
                UNION SELECT reach.a, cedge.b FROM reach JOIN cedge ON reach.r = cedge.a),
core_label AS (SELECT a, min(r) AS label FROM reach GROUP BY a),
border AS (SELECT nb.a, min(cl.label) AS label FROM nb JOIN core_label cl ON nb.b = cl.a
           WHERE nb.a NOT IN (SELECT a FROM core) GROUP BY nb.a)
SELECT p.point_id, CAST(coalesce(cl.label, bo.label, -1) AS BIGINT) AS cluster
FROM fire_points p LEFT JOIN core_label cl ON cl.a = p.point_id LEFT JOIN border bo ON bo.a = p.point_id
