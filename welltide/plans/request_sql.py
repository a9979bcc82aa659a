"""Reference SQL (DuckDB dialect) for the request-log jobs."""

NORMALIZED_CTE = """
raw AS (SELECT DISTINCT * FROM request_log WHERE scope_type = 'http'),
res AS (SELECT raw.*, coalesce(r.template, '<unmatched>') AS endpoint
        FROM raw LEFT JOIN (SELECT DISTINCT template FROM routes) r
          ON r.template = split_part(raw.path, '?', 1)),
n AS (SELECT make_timestamp(epoch_us(ts)) AS ts, instance, method, endpoint,
             CAST(coalesce(status, 500) AS VARCHAR) AS status_code, latency_s
      FROM res WHERE endpoint <> '/metrics')
"""

NORMALIZED_REQUESTS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM n"

MINUTE_START = "make_timestamp((epoch_us(ts) // 60000000) * 60000000)"

REQUESTS_PER_MINUTE_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT instance, method, endpoint, status_code, {MINUTE_START} AS minute, count(*) AS requests
FROM n GROUP BY ALL
"""

ERRORS_PER_MINUTE_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT instance, method, endpoint, status_code, {MINUTE_START} AS minute, count(*) AS errors
FROM n WHERE CAST(status_code AS INTEGER) >= 400 GROUP BY ALL
"""

BUCKET_BOUNDS = "[0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 'inf'::DOUBLE]"

LATENCY_HISTOGRAM_SQL = f"""
WITH {NORMALIZED_CTE},
g AS (SELECT instance, method, endpoint, {MINUTE_START} AS minute, sum(latency_s) AS latency_sum,
             count(*) AS request_count, list(latency_s) AS lat
      FROM n GROUP BY ALL),
b AS (SELECT g.*, unnest({BUCKET_BOUNDS}) AS le FROM g)
SELECT instance, method, endpoint, minute, le,
       CAST(len(list_filter(lat, lambda x: x <= le)) AS BIGINT) AS bucket_count, latency_sum,
       request_count
FROM b
"""

CUMULATIVE_REQUEST_SAMPLES_SQL = f"""
WITH {NORMALIZED_CTE},
s AS (SELECT *, CAST(ceil(epoch_us(ts) / 15000000.0) AS BIGINT) AS slot FROM n),
last AS (SELECT max(slot) AS l FROM s),
inc AS (
  SELECT 'api_requests_total' AS metric, instance, coalesce(method, '') AS method, endpoint,
         status_code, NULL::DOUBLE AS le, slot, count(*)::DOUBLE AS inc FROM s GROUP BY ALL
  UNION ALL
  SELECT 'api_request_errors_total', instance, coalesce(method, ''), endpoint, status_code,
         NULL::DOUBLE, slot, count(*)::DOUBLE FROM s
  WHERE CAST(status_code AS INTEGER) >= 400 GROUP BY ALL
  UNION ALL
  SELECT 'api_request_latency_seconds_bucket', instance, coalesce(method, ''), endpoint, '',
         le, slot, count(*) FILTER (WHERE latency_s <= le)::DOUBLE
  FROM s, (SELECT unnest({BUCKET_BOUNDS}) AS le) GROUP BY ALL
  UNION ALL
  SELECT 'api_request_latency_seconds_sum', instance, coalesce(method, ''), endpoint, '',
         NULL::DOUBLE, slot, sum(latency_s) FROM s GROUP BY ALL
  UNION ALL
  SELECT 'api_request_latency_seconds_count', instance, coalesce(method, ''), endpoint, '',
         NULL::DOUBLE, slot, count(*)::DOUBLE FROM s GROUP BY ALL),
ser AS (SELECT metric, instance, method, endpoint, status_code, le, min(slot) AS s0
        FROM inc GROUP BY ALL),
grid AS (SELECT ser.*, unnest(generate_series(s0, (SELECT l FROM last))) AS slot FROM ser),
j AS (SELECT g.metric, g.instance, g.method, g.endpoint, g.status_code, g.le, g.slot,
             coalesce(i.inc, 0) AS inc
      FROM grid g LEFT JOIN inc i ON g.metric = i.metric AND g.instance = i.instance
        AND g.method = i.method AND g.endpoint = i.endpoint AND g.status_code = i.status_code
        AND g.le IS NOT DISTINCT FROM i.le AND g.slot = i.slot)
SELECT metric, instance, method, endpoint, status_code, le,
       make_timestamp(slot * 15000000) AS ts,
       sum(inc) OVER (PARTITION BY metric, instance, method, endpoint, status_code, le
                      ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM j
"""
