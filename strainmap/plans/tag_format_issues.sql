-- Samples whose tag strings are null, benign, unbraced, lack or repeat malicious, or give empty, padded or unknown labels.
WITH fam AS (SELECT list(label_name) AS names FROM label_taxonomy WHERE kind = 'family'),
p AS (SELECT sha256, source_tags,
             string_split(CASE WHEN length(source_tags) >= 2 THEN source_tags[2:length(source_tags) - 1] ELSE '' END, ',') AS parts
      FROM objects),
l AS (SELECT *, list_position(parts, 'malicious') AS mpos FROM p),
m AS (SELECT *, CASE WHEN mpos IS NULL THEN parts ELSE list_concat(parts[1:mpos - 1], parts[mpos + 1:]) END AS labels FROM l),
i AS (
  SELECT m.sha256, m.source_tags,
         CASE WHEN m.source_tags IS NULL THEN ['null'] ELSE list_sort(list_distinct(list_filter([
           CASE WHEN contains(m.source_tags, 'benign') THEN 'benign' END,
           CASE WHEN NOT (starts_with(m.source_tags, '{') AND ends_with(m.source_tags, '}')) THEN 'not_braced' END,
           CASE WHEN len(list_filter(m.parts, lambda x: x = 'malicious')) = 0 THEN 'no_malicious' END,
           CASE WHEN len(list_filter(m.parts, lambda x: x = 'malicious')) >= 2 THEN 'repeated_malicious' END,
           CASE WHEN len(list_filter(m.labels, lambda x: x <> '')) = 0 THEN 'empty_labels' END,
           CASE WHEN len(list_filter(m.labels, lambda x: regexp_matches(x, '^\s|\s$'))) > 0 THEN 'padded_label' END,
           CASE WHEN len(list_filter(m.labels, lambda x: NOT list_contains(fam.names, x))) > 0 THEN 'unknown_label' END
         ], lambda x: x IS NOT NULL))) END AS issues
  FROM m, fam)
SELECT sha256, source_tags, issues FROM i WHERE len(issues) > 0
