-- min(100, N) nearest index rows of every index row; itself first among ties, then sha256.
WITH d AS (
  SELECT q.sha256 AS query_sha256, e.sha256,
         sqrt(list_sum(list_transform(range(1, 30), lambda i: (q.embedding[i] - e.embedding[i]) * (q.embedding[i] - e.embedding[i])))) AS distance
  FROM embedding_index q, embedding_index e),
r AS (SELECT *, row_number() OVER (PARTITION BY query_sha256 ORDER BY distance, (sha256 = query_sha256) DESC, sha256) AS rk FROM d)
SELECT query_sha256, CAST(rk AS INTEGER) AS rank, sha256, distance FROM r
WHERE rk <= least(100, (SELECT count(*) FROM embedding_index))
