-- Objects rows per label parsed from non-benign tags, and whether the label is a known family.
WITH fam AS (SELECT label_name FROM label_taxonomy WHERE kind = 'family'),
p AS (SELECT sha256, string_split(source_tags[2:length(source_tags) - 1], ',') AS parts
      FROM objects WHERE source_tags IS NOT NULL AND NOT contains(source_tags, 'benign')),
l AS (SELECT sha256, parts, list_position(parts, 'malicious') AS mpos FROM p),
m AS (SELECT sha256, CASE WHEN mpos IS NULL THEN parts ELSE list_concat(parts[1:mpos - 1], parts[mpos + 1:]) END AS labels FROM l),
x AS (SELECT DISTINCT sha256, unnest(labels) AS label FROM m)
SELECT label, count(*) AS samples, label IN (SELECT label_name FROM fam) AS known FROM x GROUP BY label
