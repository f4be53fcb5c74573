-- The min(500, N) nearest index rows per request, query row first among ties, then sha256.
WITH q AS (
  SELECT r.request_id, e.sha256 AS q_sha256, e.embedding AS q_emb
  FROM lookup_requests r JOIN embedding_index e ON r.sha256 = e.sha256),
d AS (
  SELECT q.request_id, q.q_sha256, e.sha256,
         sqrt(list_sum(list_transform(range(1, 30), lambda i: (q.q_emb[i] - e.embedding[i]) * (q.q_emb[i] - e.embedding[i])))) AS distance
  FROM q, embedding_index e),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, (sha256 = q_sha256) DESC, sha256) AS rk
  FROM d)
SELECT request_id, CAST(rk AS INTEGER) AS rank, sha256, distance
FROM ranked WHERE rk <= least(500, (SELECT count(*) FROM embedding_index))
