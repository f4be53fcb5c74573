-- Link entries of saved graphs with a links list.
WITH lok AS (
  SELECT graph_id, body FROM graph_exports
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.links') = 'ARRAY'),
links AS (
  SELECT graph_id, CAST(pos AS INTEGER) AS pos,
         json_extract_string(body, '$.links[' || pos || '].source') AS source,
         json_extract_string(body, '$.links[' || pos || '].target') AS target
  FROM (SELECT graph_id, body, unnest(range(CAST(json_array_length(body, '$.links') AS BIGINT))) AS pos FROM lok))
SELECT graph_id, pos, source, target FROM links
