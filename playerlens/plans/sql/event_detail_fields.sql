-- Top-level fields of the JSON detail by kind of value.
WITH t AS (
  SELECT row_number() OVER () AS r, ingest_ts, detail FROM action_events
  WHERE CASE WHEN json_valid(detail) THEN json_type(detail) = 'OBJECT' ELSE false END
), tree AS (
  SELECT t.r, t.ingest_ts, j.key, j.type, j.path, j.fullkey FROM t, json_tree(t.detail) j
), faulty AS (
  SELECT r FROM tree GROUP BY r HAVING count(*) > count(DISTINCT fullkey)
), fields AS (
  SELECT key AS field, ingest_ts, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM tree WHERE path = '$' AND key IS NOT NULL AND r NOT IN (SELECT r FROM faulty)
)
SELECT field, json_type, count(*) AS n_rows, timezone('UTC', min(ingest_ts)) AS first_ingest, timezone('UTC', max(ingest_ts)) AS last_ingest,
  (SELECT count(DISTINCT f.json_type) FILTER (f.json_type <> 'null') FROM fields f WHERE f.field = fields.field) AS n_types
FROM fields GROUP BY field, json_type
