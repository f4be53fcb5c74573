-- Pairs first_id < second_id occurring together on an indexed sample.
WITH ids AS (SELECT list_distinct(labels) AS s FROM embedding_index),
pairs AS (SELECT a AS first_id, b AS second_id FROM ids, unnest(ids.s) AS x(a), unnest(ids.s) AS y(b) WHERE a < b),
names AS (SELECT label_id, label_name FROM label_taxonomy)
SELECT p.first_id, p.second_id, n1.label_name AS first_name, n2.label_name AS second_name, count(*) AS samples
FROM pairs p LEFT JOIN names n1 ON n1.label_id = p.first_id LEFT JOIN names n2 ON n2.label_id = p.second_id
GROUP BY 1, 2, 3, 4
