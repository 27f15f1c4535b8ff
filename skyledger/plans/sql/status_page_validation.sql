-- Every page classified as usable or not, with its record count.
WITH p AS (
  SELECT page_id, http_status, body, json_valid(body) AS valid FROM status_pages
),
j AS (
  SELECT *, json_type(doc) AS doc_type,
    json_exists(CASE WHEN json_type(doc) = 'OBJECT' THEN doc END, '$.data') AS has_data,
    json_type(CASE WHEN json_type(doc) = 'OBJECT' THEN doc END, '$.data') AS data_type
  FROM (SELECT *, CASE WHEN valid THEN body END AS doc FROM p)
),
o AS (
  SELECT page_id, http_status,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
         WHEN NOT valid THEN 'malformed'
         WHEN doc_type <> 'OBJECT' OR NOT has_data THEN 'error_body'
         WHEN data_type IS DISTINCT FROM 'ARRAY' THEN 'null_data'
         WHEN json_array_length(CASE WHEN data_type = 'ARRAY' THEN doc END, '$.data') = 0 THEN 'empty'
         ELSE 'ok' END AS outcome,
    doc
  FROM j
)
SELECT page_id, http_status, outcome,
  coalesce(json_array_length(CASE WHEN outcome = 'ok' THEN doc END, '$.data'), 0)::BIGINT AS records FROM o
