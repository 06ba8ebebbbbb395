-- Normalized report lines per run and model: first value per metric, usual metric order, two decimals.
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
parsed AS (SELECT path, run, model, position, metric,
       CASE WHEN lower(cleaned) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE)
            WHEN lower(cleaned) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE)
            WHEN lower(cleaned) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(cleaned, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(cleaned AS DOUBLE)
       END AS value
FROM v),
picked AS (SELECT run, model, metric, arg_min(value, (path, position)) AS value, min((path, position)) AS first
           FROM parsed WHERE value IS NOT NULL GROUP BY run, model, metric),
ordered AS (SELECT *, CASE metric WHEN 'MSE' THEN 0 WHEN 'RMSE' THEN 1 WHEN 'MAE' THEN 2 WHEN 'MAPE' THEN 3
                                  WHEN 'R2' THEN 4 WHEN 'Execution time' THEN 5 ELSE 6 END AS o FROM picked)
SELECT run, model, CAST(row_number() OVER (PARTITION BY run, model ORDER BY o, first) - 1 AS INT) AS position,
       metric || ': ' || CASE WHEN isnan(value) THEN 'nan' WHEN value = 'Infinity'::DOUBLE THEN 'inf'
                              WHEN value = '-Infinity'::DOUBLE THEN '-inf' ELSE format('{:,.2f}', value) END
              || CASE WHEN metric = 'Execution time' THEN ' seconds' ELSE '' END AS line
FROM ordered
