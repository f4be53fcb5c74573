-- Samples whose latest rows per feature service hold two or more distinct label lists.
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
c AS (SELECT sha256, count(*) AS services,
             count(DISTINCT labels) + max(CASE WHEN labels IS NULL THEN 1 ELSE 0 END) AS label_variants
      FROM per WHERE rn = 1 GROUP BY sha256)
SELECT c.sha256, CAST(c.services AS INTEGER) AS services, CAST(c.label_variants AS INTEGER) AS label_variants,
       lat.labels AS merged_labels
FROM c JOIN lat ON lat.sha256 = c.sha256 AND lat.rn = 1 WHERE c.label_variants >= 2
