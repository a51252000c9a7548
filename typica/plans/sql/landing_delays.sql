-- Midpoint quartiles of the delay between an event and its landing, in microseconds.
WITH delays AS (
  SELECT epoch_us(ingest_ts) - epoch_us(event_ts) AS x,
         row_number() OVER (ORDER BY epoch_us(ingest_ts) - epoch_us(event_ts)) - 1 AS i, count(*) OVER () AS n
  FROM login_events
)
SELECT count(*) AS n,
       avg(x) FILTER (i IN (floor((n - 1) * 0.25), ceil((n - 1) * 0.25))) AS q1,
       avg(x) FILTER (i IN (floor((n - 1) * 0.5), ceil((n - 1) * 0.5))) AS median,
       avg(x) FILTER (i IN (floor((n - 1) * 0.75), ceil((n - 1) * 0.75))) AS q3
FROM delays
