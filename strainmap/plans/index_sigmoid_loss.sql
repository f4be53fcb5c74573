-- Mean over rows and 29 positions of max(z,0) - z*y + ln(1 + exp(-|z|)).
SELECT count(*) AS rows,
       avg(list_sum(list_transform(range(29), lambda i:
             greatest(embedding[i + 1], 0) - embedding[i + 1] * (CASE WHEN list_contains(labels, i) THEN 1 ELSE 0 END)
             + ln(1 + exp(-abs(embedding[i + 1]))))) / 29.0) AS loss
FROM embedding_index
