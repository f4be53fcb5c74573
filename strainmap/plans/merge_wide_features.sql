-- One row per sample: each feature service's latest block, labels and timestamp of the latest row.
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
  SELECT w.*, lat.labels, lat."timestamp" FROM w JOIN lat ON lat.sha256 = w.sha256 AND lat.rn = 1)
SELECT sha256, features_cuckoo, features_objdump, features_peinfo, features_richheader, labels, "timestamp" FROM wide
