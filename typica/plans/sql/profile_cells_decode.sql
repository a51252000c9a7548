-- Stored profiles: newest cell per coordinate, one typed row per row key.
WITH cur AS (
  SELECT decode(row_key) AS row_key, substr(decode("column"), 14) AS q,
         decode(arg_max(value, version)) AS value, max(version) AS version
  FROM profile_cells WHERE starts_with(decode("column"), 'cluster_info:')
  GROUP BY row_key, "column"
),
wide AS (
  SELECT row_key, max(version) AS version,
         max(CASE WHEN q = 'CLUSTER_ID' THEN value END) AS cid,
         max(CASE WHEN q = 'MAX_DIST' THEN value END) AS mx,
         max(CASE WHEN q = 'MIN_DIST' THEN value END) AS mn,
         max(CASE WHEN q = 'MEAN_DIST' THEN value END) AS av,
         max(CASE WHEN q = 'CLUSTER_CENTER' THEN value END) AS ctr,
         max(CASE WHEN q = 'CLUSTER_DENSITY' THEN value END) AS dens,
         max(CASE WHEN q = 'THRESHOLD' THEN value END) AS thr
  FROM cur GROUP BY row_key
)
SELECT row_key, try_cast(trim(cid) AS INTEGER) AS cluster, try_cast(trim(mx) AS DOUBLE) AS max_dist,
       try_cast(trim(mn) AS DOUBLE) AS min_dist, try_cast(trim(av) AS DOUBLE) AS mean_dist,
       list_transform(list_filter(string_split_regex(trim(regexp_replace(ctr, '[\[\]]', '', 'g')), '[\s,]+'), lambda x: x <> ''),
                      lambda x: CAST(x AS DOUBLE)) AS center,
       try_cast(trim(dens) AS BIGINT) AS density, try_cast(trim(thr) AS DOUBLE) AS threshold, version
FROM wide
