-- Rows whose (logit > 0) vector equals the label vector at all 29 positions.
WITH m AS (
  SELECT list_transform(range(29), lambda i: CASE WHEN embedding[i + 1] > 0 THEN 1 ELSE 0 END)
         = list_transform(range(29), lambda i: CASE WHEN list_contains(labels, i) THEN 1 ELSE 0 END) AS ok
  FROM embedding_index)
SELECT count(*) AS rows, coalesce(sum(CASE WHEN ok THEN 1 ELSE 0 END), 0)::BIGINT AS exact_matches,
       sum(CASE WHEN ok THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM m
