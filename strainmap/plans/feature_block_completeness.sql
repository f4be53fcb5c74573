-- Latest block per (sample, feature service): null, empty, short, long or all-zero against the model widths.
WITH w AS (SELECT * FROM (VALUES ('CUCKOO', 150), ('objdump', 100), ('peinfo', 17), ('richheader', 80)) t(service_name, width)),
r AS (SELECT f.*, w.width,
             row_number() OVER (PARTITION BY f.sha256, f.service_name
                                ORDER BY f."timestamp" DESC, f.features DESC NULLS LAST, f.labels DESC NULLS LAST) AS rn
      FROM service_features f JOIN w ON w.service_name = f.service_name)
SELECT service_name, count(*) AS samples,
       count(CASE WHEN features IS NULL THEN 1 END) AS null_blocks,
       count(CASE WHEN features IS NOT NULL AND len(features) = 0 THEN 1 END) AS empty_blocks,
       count(CASE WHEN len(features) > 0 AND len(features) < width THEN 1 END) AS short_blocks,
       count(CASE WHEN len(features) > width THEN 1 END) AS long_blocks,
       count(CASE WHEN len(features) > 0 AND len(list_filter(features, lambda x: x <> 0)) = 0 THEN 1 END) AS all_zero_blocks
FROM r WHERE rn = 1 GROUP BY service_name
