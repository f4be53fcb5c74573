-- Predicted ids (logit > 0) and names per indexed sample, and set agreement with its labels.
WITH names AS (SELECT map(list(label_id), list(label_name)) AS m FROM label_taxonomy),
p AS (SELECT sha256, labels, list_transform(list_filter(range(29), lambda i: embedding[i + 1] > 0), lambda i: CAST(i AS INTEGER)) AS ids
      FROM embedding_index)
SELECT p.sha256, p.ids AS predicted_ids, list_transform(p.ids, lambda i: names.m[i]) AS predicted_names,
       list_sort(list_distinct(p.ids)) = list_sort(list_distinct(p.labels)) AS agrees
FROM p, names
