-- 29 x 29 grid: rows whose predictions (logit > 0) include p and whose distinct labels include t.
WITH rows_ AS (
  SELECT list_filter(range(29), lambda i: embedding[i + 1] > 0) AS p,
         list_filter(list_distinct(labels), lambda t: t >= 0 AND t < 29) AS t
  FROM embedding_index),
cells AS (
  SELECT CAST(pp AS INTEGER) AS predicted, CAST(tt AS INTEGER) AS actual, count(*) AS samples
  FROM (SELECT unnest(p) AS pp, t FROM rows_) x, unnest(x.t) AS u(tt)
  GROUP BY 1, 2),
grid AS (SELECT CAST(a.i AS INTEGER) AS predicted, CAST(b.i AS INTEGER) AS actual
         FROM range(29) a(i), range(29) b(i))
SELECT g.predicted, g.actual, coalesce(c.samples, 0)::BIGINT AS samples
FROM grid g LEFT JOIN cells c ON g.predicted = c.predicted AND g.actual = c.actual
