-- Per label set: samples and mean of (matches - 1) / (min(100, N) - 1).
WITH n AS (SELECT count(*) AS n FROM embedding_index),
d AS (
  SELECT q.sha256 AS query_sha256, e.sha256, list_sort(list_distinct(q.labels)) AS qs, list_sort(list_distinct(e.labels)) AS es,
         sqrt(list_sum(list_transform(range(1, 30), lambda i: (q.embedding[i] - e.embedding[i]) * (q.embedding[i] - e.embedding[i])))) AS distance
  FROM embedding_index q, embedding_index e),
r AS (SELECT *, row_number() OVER (PARTITION BY query_sha256 ORDER BY distance, (sha256 = query_sha256) DESC, sha256) AS rk FROM d),
m AS (SELECT query_sha256, any_value(qs) AS label_set, sum(CASE WHEN qs = es THEN 1 ELSE 0 END) AS matches
      FROM r WHERE rk <= least(100, (SELECT n FROM n)) GROUP BY query_sha256)
SELECT label_set, count(*) AS samples,
       avg(CASE WHEN (SELECT n FROM n) <= 1 THEN 0.0 ELSE (matches - 1) / (least(100, (SELECT n FROM n)) - 1) END) AS mean_purity
FROM m GROUP BY label_set
