-- Per label set: count, mean embedding and mean distance to it.
WITH r AS (SELECT list_sort(list_distinct(labels)) AS label_set, embedding FROM embedding_index),
c AS (SELECT label_set, count(*) AS samples,
             [avg(embedding[1]), avg(embedding[2]), avg(embedding[3]), avg(embedding[4]), avg(embedding[5]),
              avg(embedding[6]), avg(embedding[7]), avg(embedding[8]), avg(embedding[9]), avg(embedding[10]),
              avg(embedding[11]), avg(embedding[12]), avg(embedding[13]), avg(embedding[14]), avg(embedding[15]),
              avg(embedding[16]), avg(embedding[17]), avg(embedding[18]), avg(embedding[19]), avg(embedding[20]),
              avg(embedding[21]), avg(embedding[22]), avg(embedding[23]), avg(embedding[24]), avg(embedding[25]),
              avg(embedding[26]), avg(embedding[27]), avg(embedding[28]), avg(embedding[29])] AS centroid
      FROM r GROUP BY label_set)
SELECT c.label_set, c.samples, c.centroid,
       avg(sqrt(list_sum(list_transform(range(1, 30), lambda i: (r.embedding[i] - c.centroid[i]) * (r.embedding[i] - c.centroid[i]))))) AS spread
FROM c JOIN r ON r.label_set = c.label_set
GROUP BY c.label_set, c.samples, c.centroid
