-- Every kept line of every .txt metric report: run, model, position among kept lines, metric, value text and number.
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
v AS (SELECT *, trim(regexp_replace(replace(value_text, ',', ''), '\s+seconds$', ''), ' ') AS cleaned FROM p)
SELECT path, run, model, position, metric, value_text,
       CASE WHEN lower(cleaned) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE)
            WHEN lower(cleaned) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE)
            WHEN lower(cleaned) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(cleaned, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(cleaned AS DOUBLE)
       END AS value
FROM v
