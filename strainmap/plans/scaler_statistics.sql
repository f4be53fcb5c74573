-- Per-position minimum and maximum of the 197 imputed, fixed-width dense training values.
WITH f AS (SELECT * FROM service_features WHERE service_name IN ('CUCKOO', 'objdump', 'peinfo', 'richheader')),
per AS (
  SELECT sha256, service_name, features, labels, "timestamp",
         row_number() OVER (PARTITION BY sha256, service_name
                            ORDER BY "timestamp" DESC, features DESC NULLS LAST, labels DESC NULLS LAST) AS rn
  FROM f),
lat AS (
  SELECT sha256, labels, "timestamp",
         row_number() OVER (PARTITION BY sha256
                            ORDER BY "timestamp" DESC, service_name DESC, features DESC NULLS LAST, labels DESC NULLS LAST) AS rn
  FROM f),
w AS (
  SELECT sha256,
         CAST(max(CASE WHEN service_name = 'CUCKOO' THEN features END) AS INTEGER[]) AS features_cuckoo,
         max(CASE WHEN service_name = 'objdump' THEN features END) AS features_objdump,
         max(CASE WHEN service_name = 'peinfo' THEN features END) AS features_peinfo,
         max(CASE WHEN service_name = 'richheader' THEN features END) AS features_richheader
  FROM per WHERE rn = 1 GROUP BY sha256),
wide AS (
  SELECT w.*, lat.labels, lat."timestamp" FROM w JOIN lat ON lat.sha256 = w.sha256 AND lat.rn = 1),
fam AS (SELECT label_name, label_id, category_id FROM label_taxonomy WHERE kind = 'family'),
fmaps AS (SELECT list(label_name) AS fnames, map(list(label_name), list(label_id)) AS fid,
                 map(list(label_id), list(coalesce(category_id, 29))) AS fcat FROM fam),
kept AS (
  SELECT wide.*, list_transform(wide.labels, lambda l: fmaps.fid[l]) AS ids, fmaps.fcat
  FROM wide, fmaps
  WHERE wide.labels IS NOT NULL AND len(wide.labels) > 0
    AND len(list_filter(wide.labels, lambda l: NOT list_contains(fmaps.fnames, l))) = 0),
train AS (
  SELECT sha256, "timestamp",
         CAST(CASE WHEN len(ids) = 1 THEN [ids[1], fcat[ids[1]]] ELSE ids END AS INTEGER[]) AS label_ids
  FROM kept),
keyed AS (SELECT *, CAST(100 * label_ids[1] + label_ids[2] AS INTEGER) AS class_key FROM train),
dense AS (
  SELECT k.sha256, list_concat(CASE WHEN k.features_objdump IS NULL OR len(k.features_objdump) = 0 THEN list_transform(range(100), lambda i: 0.0) ELSE list_transform(range(1, 101), lambda i: coalesce(k.features_objdump[i], 0.0)) END, CASE WHEN k.features_peinfo IS NULL OR len(k.features_peinfo) = 0 THEN list_transform(range(17), lambda i: 0.0) ELSE list_transform(range(1, 18), lambda i: coalesce(k.features_peinfo[i], 0.0)) END,
                               CASE WHEN k.features_richheader IS NULL OR len(k.features_richheader) = 0 THEN list_transform(range(80), lambda i: 0.0) ELSE list_transform(range(1, 81), lambda i: coalesce(k.features_richheader[i], 0.0)) END) AS d
  FROM kept k)
SELECT CAST(pos - 1 AS INTEGER) AS pos, min(v) AS min_value, max(v) AS max_value
FROM (SELECT unnest(d) AS v, unnest(range(1, 198)) AS pos FROM dense)
GROUP BY pos
