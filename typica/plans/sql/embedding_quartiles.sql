-- Midpoint quartiles of each of the 64 dimensions over the usable embeddings.
WITH usable AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))
),
long AS (
  SELECT generate_subscripts(embedding, 1) - 1 AS dim, CAST(unnest(embedding) AS DOUBLE) AS v FROM usable
),
sorted AS (
  SELECT d.dim, count(l.v) AS n, list(l.v ORDER BY l.v) FILTER (WHERE l.v IS NOT NULL) AS xs
  FROM (SELECT CAST(range AS INTEGER) AS dim FROM range(64)) d LEFT JOIN long l ON l.dim = d.dim
  GROUP BY d.dim
)
SELECT CAST(dim AS INTEGER) AS dim, n,
       CASE WHEN n > 0 THEN (xs[CAST(floor((n - 1) * 0.25) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.25) AS BIGINT) + 1]) / 2 END AS q1,
       CASE WHEN n > 0 THEN (xs[CAST(floor((n - 1) * 0.5) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.5) AS BIGINT) + 1]) / 2 END AS median,
       CASE WHEN n > 0 THEN (xs[CAST(floor((n - 1) * 0.75) AS BIGINT) + 1] + xs[CAST(ceil((n - 1) * 0.75) AS BIGINT) + 1]) / 2 END AS q3
FROM sorted
