-- Distinct node ids linked to the query node (pos 0) in either direction.
WITH ok AS (
  SELECT graph_id, body FROM graph_exports
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.nodes') = 'ARRAY'),
entries AS (
  SELECT graph_id, CAST(pos AS INTEGER) AS pos, json_extract(body, '$.nodes[' || pos || ']') AS n
  FROM (SELECT graph_id, body, unnest(range(CAST(json_array_length(body, '$.nodes') AS BIGINT))) AS pos FROM ok)),
nodes AS (
  SELECT graph_id, pos, json_extract_string(n, '$.id') AS id, json_extract_string(n, '$.name') AS name,
         json_extract_string(n, '$.labels') AS labels,
         CASE WHEN json_type(n, '$.match') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(n, '$.match') AS DOUBLE) END AS match,
         CASE json_type(n, '$.features')
              WHEN 'ARRAY' THEN list_transform(range(CAST(json_array_length(n, '$.features') AS BIGINT)),
                                               lambda i: json_extract_string(n, '$.features[' || i || ']'))
              WHEN 'VARCHAR' THEN [json_extract_string(n, '$.features')] END AS features
  FROM entries),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY graph_id, id ORDER BY pos) AS rn FROM nodes) WHERE rn = 1),
lok AS (
  SELECT graph_id, body FROM graph_exports
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.links') = 'ARRAY'),
links AS (
  SELECT graph_id, CAST(pos AS INTEGER) AS pos,
         json_extract_string(body, '$.links[' || pos || '].source') AS source,
         json_extract_string(body, '$.links[' || pos || '].target') AS target
  FROM (SELECT graph_id, body, unnest(range(CAST(json_array_length(body, '$.links') AS BIGINT))) AS pos FROM lok)),
q AS (SELECT graph_id, id AS query_id FROM nodes WHERE pos = 0),
adj AS (SELECT l.graph_id, l.target AS id FROM links l JOIN q ON q.graph_id = l.graph_id AND l.source = q.query_id
        UNION SELECT l.graph_id, l.source AS id FROM links l JOIN q ON q.graph_id = l.graph_id AND l.target = q.query_id)
SELECT DISTINCT a.graph_id, a.id FROM adj a JOIN firsts f ON f.graph_id = a.graph_id AND f.id = a.id
