-- API-call ids (non-zero) per family in the 150 model inputs: positions, samples and vocabulary token.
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
cnn AS (
  SELECT k.sha256, k.labels, list_transform(CASE WHEN k.features_cuckoo IS NULL OR len(k.features_cuckoo) = 0 THEN list_transform(range(150), lambda i: 0.0) ELSE list_transform(range(1, 151), lambda i: coalesce(k.features_cuckoo[i], 0.0)) END, lambda x: CAST(x AS INTEGER)) AS c
  FROM kept k),
fams AS (SELECT DISTINCT sha256, unnest(labels) AS family, c FROM cnn),
hits AS (SELECT f.family, f.sha256, unnest(f.c) AS api_id FROM fams f
         WHERE f.family IN (SELECT label_name FROM label_taxonomy WHERE kind = 'family')),
tok AS (SELECT token, CAST(min(line_no) + 1 AS INTEGER) AS api_id FROM vocab_lines WHERE vocab = 'api_calls' GROUP BY token)
SELECT h.family, CAST(h.api_id AS INTEGER) AS api_id, tok.token AS api_token, count(*) AS occurrences,
       count(DISTINCT h.sha256) AS samples
FROM hits h LEFT JOIN tok ON tok.api_id = h.api_id
WHERE h.api_id <> 0
GROUP BY h.family, h.api_id, tok.token
