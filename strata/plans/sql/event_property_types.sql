WITH parsed AS (
  SELECT props, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND len(json_keys(props)) = len(list_distinct(json_keys(props)))
                     THEN props::JSON END AS fields
  FROM events WHERE props IS NOT NULL
),
typed AS (
  SELECT unnest(json_keys(fields)) AS field, unnest(list_transform(json_keys(fields), lambda k: json_type(fields, '$."' || k || '"'))) AS kind
  FROM parsed WHERE fields IS NOT NULL
),
counted AS (
  SELECT field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
                          WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type, count(*) AS rows
  FROM typed GROUP BY 1, 2
)
SELECT field, type, rows, count(*) FILTER (type <> 'null') OVER (PARTITION BY field) > 1 AS drifts FROM counted
UNION ALL
SELECT NULL, 'invalid', count(*), false FROM parsed WHERE fields IS NULL HAVING count(*) > 0
