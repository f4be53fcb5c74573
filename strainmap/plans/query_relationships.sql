-- Query row plus same-label-set rows among each request's min(500, N) nearest index rows.
WITH names AS (SELECT map(list(label_id), list(label_name)) AS m FROM label_taxonomy),
q AS (
  SELECT r.request_id, r.indicators, e.sha256 AS q_sha256, e.embedding AS q_emb, e.labels AS q_labels
  FROM lookup_requests r JOIN embedding_index e ON r.sha256 = e.sha256),
d AS (
  SELECT q.request_id, q.indicators, q.q_sha256, q.q_labels, e.sha256, e.labels,
         sqrt(list_sum(list_transform(range(1, 30), lambda i: (q.q_emb[i] - e.embedding[i]) * (q.q_emb[i] - e.embedding[i])))) AS distance
  FROM q, embedding_index e),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, (sha256 = q_sha256) DESC, sha256) AS rk
  FROM d),
kept AS (
  SELECT * FROM ranked
  WHERE rk <= least(500, (SELECT count(*) FROM embedding_index))
    AND (sha256 = q_sha256 OR list_sort(list_distinct(labels)) = list_sort(list_distinct(q_labels)))),
meta AS (
  SELECT sha256 AS m_sha256,
         map(['source_tags', 'type', 'file_mime', 'md5', 'file_name', 'source', 'first_seen'],
             [coalesce(source_tags, ''), coalesce("type", ''), coalesce(file_mime, ''), coalesce(md5, ''),
              coalesce(file_name, ''), coalesce("source", ''),
              coalesce(strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '')]) AS mm
  FROM objects)
SELECT k.request_id, k.sha256,
       list_transform(k.labels, lambda x: names.m[x]) AS labels,
       CASE WHEN k.sha256 = k.q_sha256 THEN 0.0 ELSE k.distance END AS distance,
       CASE WHEN meta.mm IS NULL THEN []::VARCHAR[]
            ELSE list_transform(
                   list_filter(CASE WHEN k.indicators IS NULL OR len(k.indicators) = 0 THEN ['type'] ELSE k.indicators END,
                               lambda i: list_contains(['source_tags', 'type', 'file_mime', 'md5', 'file_name', 'source', 'first_seen'], i)),
                   lambda i: meta.mm[i]) END AS features
FROM kept k CROSS JOIN names LEFT JOIN meta ON k.sha256 = meta.m_sha256
