-- Per saved graph: parse status, entries, distinct ids, links, dangling links, query id.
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
ids AS (SELECT graph_id, count(*) AS node_entries, count(DISTINCT id) AS nodes FROM nodes GROUP BY graph_id),
lc AS (SELECT l.graph_id, count(*) AS links,
              sum(CASE WHEN NOT EXISTS (SELECT 1 FROM nodes n WHERE n.graph_id = l.graph_id AND n.id = l.source)
                         OR NOT EXISTS (SELECT 1 FROM nodes n WHERE n.graph_id = l.graph_id AND n.id = l.target)
                       THEN 1 ELSE 0 END) AS dangling
       FROM links l GROUP BY l.graph_id),
q AS (SELECT graph_id, id AS query_id FROM nodes WHERE pos = 0)
SELECT g.graph_id, (ok.graph_id IS NOT NULL) AS parse_ok,
       CAST(CASE WHEN ok.graph_id IS NULL THEN 0 ELSE coalesce(ids.node_entries, 0) END AS INTEGER) AS node_entries,
       CAST(CASE WHEN ok.graph_id IS NULL THEN 0 ELSE coalesce(ids.nodes, 0) END AS INTEGER) AS nodes,
       CAST(CASE WHEN ok.graph_id IS NULL THEN 0 ELSE coalesce(lc.links, 0) END AS INTEGER) AS links,
       CAST(CASE WHEN ok.graph_id IS NULL THEN 0 ELSE coalesce(lc.dangling, 0) END AS INTEGER) AS dangling_links,
       CASE WHEN ok.graph_id IS NULL THEN NULL ELSE q.query_id END AS query_id
FROM graph_exports g LEFT JOIN ok ON ok.graph_id = g.graph_id LEFT JOIN ids ON ids.graph_id = g.graph_id
LEFT JOIN lc ON lc.graph_id = g.graph_id LEFT JOIN q ON q.graph_id = g.graph_id
