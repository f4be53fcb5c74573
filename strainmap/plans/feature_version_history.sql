-- Per (sample, service): rows, distinct timestamps, first and last, and whether features took two or more values.
SELECT sha256, service_name, count(*) AS rows, count(DISTINCT "timestamp") AS versions,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       (count(DISTINCT features) + max(CASE WHEN features IS NULL THEN 1 ELSE 0 END)) > 1 AS changed
FROM service_features GROUP BY sha256, service_name
