-- 0-based ranks among each sample's min(100, N) nearest of samples with exactly its label set.
WITH d AS (
  SELECT q.sha256 AS query_sha256, e.sha256, list_sort(list_distinct(q.labels)) AS qs, list_sort(list_distinct(e.labels)) AS es,
         sqrt(list_sum(list_transform(range(1, 30), lambda i: (q.embedding[i] - e.embedding[i]) * (q.embedding[i] - e.embedding[i])))) AS distance
  FROM embedding_index q, embedding_index e),
r AS (SELECT *, row_number() OVER (PARTITION BY query_sha256 ORDER BY distance, (sha256 = query_sha256) DESC, sha256) AS rk FROM d),
k AS (SELECT * FROM r WHERE rk <= least(100, (SELECT count(*) FROM embedding_index)) AND qs = es)
SELECT query_sha256 AS sha256, list_sort(list(CAST(rk - 1 AS INTEGER))) AS matching_ranks, CAST(count(*) AS INTEGER) AS matches
FROM k GROUP BY query_sha256
