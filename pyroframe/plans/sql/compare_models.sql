-- Metric rows by run against the five usual models, first value text per model, N/A where absent.
WITH f AS (SELECT path, content FROM model_reports WHERE suffix(path, '.txt')),
l AS (SELECT path, unnest(string_split(coalesce(content, ''), chr(10))) AS raw,
             unnest(generate_series(1, len(string_split(coalesce(content, ''), chr(10))))) AS pos FROM f),
k AS (SELECT path, pos, regexp_replace(raw, '\r$', '') AS line FROM l),
kept AS (SELECT * FROM k WHERE trim(line, ' ') <> '' AND contains(line, ':')),
p AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS run,
             split_part(regexp_extract(path, '([^/]*)$', 1), '.', 1) AS model,
             CAST(row_number() OVER (PARTITION BY path ORDER BY pos) - 1 AS INT) AS position,
             trim(split_part(line, ':', 1), ' ') AS metric,
             trim(substr(line, strpos(line, ':') + 1), ' ') AS value_text
      FROM kept),
v AS (SELECT *, trim(regexp_replace(replace(value_text, ',', ''), '\s+seconds$', ''), ' ') AS cleaned FROM p),
parsed AS (SELECT path, run, model, position, metric, value_text FROM v),
ordered AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY path, position) AS rn FROM parsed),
metrics AS (SELECT run, metric, min(rn) AS first FROM ordered GROUP BY run, metric),
cells AS (SELECT run, metric, model, arg_min(value_text, rn) AS value_text FROM ordered
          WHERE model IN ('lr', 'dt', 'rf', 'xgb', 'nn') GROUP BY run, metric, model)
SELECT m.run, CAST(row_number() OVER (PARTITION BY m.run ORDER BY m.first) - 1 AS INT) AS position, m.metric,
       coalesce(max(CASE WHEN c.model = 'lr' THEN c.value_text END), 'N/A') AS lr,
       coalesce(max(CASE WHEN c.model = 'dt' THEN c.value_text END), 'N/A') AS dt,
       coalesce(max(CASE WHEN c.model = 'rf' THEN c.value_text END), 'N/A') AS rf,
       coalesce(max(CASE WHEN c.model = 'xgb' THEN c.value_text END), 'N/A') AS xgb,
       coalesce(max(CASE WHEN c.model = 'nn' THEN c.value_text END), 'N/A') AS nn
FROM metrics m LEFT JOIN cells c ON c.run = m.run AND c.metric = m.metric
GROUP BY m.run, m.metric, m.first
