-- Requested metadata values of each request whose id is exactly an objects row.
WITH meta AS (
  SELECT sha256,
         map(['source_tags', 'type', 'file_mime', 'md5', 'file_name', 'source', 'first_seen'],
             [coalesce(source_tags, ''), coalesce("type", ''), coalesce(file_mime, ''), coalesce(md5, ''),
              coalesce(file_name, ''), coalesce("source", ''),
              coalesce(strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '')]) AS mm
  FROM objects)
SELECT r.request_id, r.sha256,
       list_transform(
         list_filter(CASE WHEN r.indicators IS NULL OR len(r.indicators) = 0 THEN ['type'] ELSE r.indicators END,
                     lambda i: list_contains(['source_tags', 'type', 'file_mime', 'md5', 'file_name', 'source', 'first_seen'], i)),
         lambda i: meta.mm[i]) AS features
FROM lookup_requests r JOIN meta ON r.sha256 = meta.sha256
