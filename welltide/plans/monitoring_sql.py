"""Reference SQL (DuckDB dialect) for the time-series jobs, written the direct way.

Each constant computes what the job of the same subject returns, over tables registered under
their own names. Windows are range joins of samples to the grid and rates follow their
definition sample by sample, so the SQL shares no shortcut with the Spark plans.
"""

SERIES = "metric, job, instance, method, endpoint, status_code, cpu, mode, le"

# The evaluation grid: every 30 s from the UTC midnight of the first sample to the last sample.
GRID_CTE = """
bounds AS (SELECT (epoch_us(min(ts)) // 86400000000) * 86400000000 AS o, epoch_us(max(ts)) AS hi
           FROM samples),
grid AS (SELECT o + k * 30000000 AS t
         FROM (SELECT o, unnest(generate_series(0, (hi - o) // 30000000)) AS k FROM bounds))
"""


def distinct_samples_cte(where: str) -> str:
    return (f"SELECT DISTINCT {SERIES}, epoch_us(ts) AS us, value FROM samples WHERE {where}")


def instant_cte(name: str, where: str, lookback_us: int = 300_000_000) -> str:
    """CTE ``name``: the latest sample of each series in ``[t - lookback, t]``."""
    return f"""
{name}_s AS ({distinct_samples_cte(where)}),
{name} AS (SELECT {SERIES}, g.t, arg_max(s.value, s.us) AS value, max(s.us) AS sus
           FROM grid g JOIN {name}_s s ON s.us BETWEEN g.t - {lookback_us} AND g.t
           GROUP BY {SERIES}, g.t)
"""


def rate_cte(name: str, where: str, width_s: int) -> str:
    """CTE ``name``: per-series extrapolated rate over ``[t - width, t]``."""
    w = width_s * 1_000_000
    return f"""
{name}_s AS ({distinct_samples_cte(where)}),
{name}_w AS (SELECT s.*, g.t,
                    lag(s.value) OVER (PARTITION BY {SERIES}, g.t ORDER BY s.us) AS prev
             FROM grid g JOIN {name}_s s ON s.us BETWEEN g.t - {w} AND g.t),
{name}_a AS (SELECT {SERIES}, t, count(*) AS n, min(us) AS tf, max(us) AS tl,
                    arg_min(value, us) AS vf, arg_max(value, us) AS vl,
                    sum(CASE WHEN value < prev THEN prev ELSE 0 END) AS resets
             FROM {name}_w GROUP BY {SERIES}, t HAVING count(*) >= 2),
{name}_c AS (SELECT *, (vl - vf) + resets AS delta, (tl - tf) / 1e6 AS span,
                    ((tl - tf) / 1e6) / (n - 1) AS gap, (tf - (t - {w})) / 1e6 AS head0,
                    (t - tl) / 1e6 AS tail0 FROM {name}_a),
{name}_d AS (SELECT *, CASE WHEN head0 >= gap * 1.1 THEN gap / 2 ELSE head0 END AS head1,
                    CASE WHEN tail0 >= gap * 1.1 THEN gap / 2 ELSE tail0 END AS tail1
             FROM {name}_c),
{name}_e AS (SELECT *, CASE WHEN delta > 0 AND vf >= 0 AND span * (vf / delta) < head1
                            THEN span * (vf / delta) ELSE head1 END AS head2 FROM {name}_d),
{name} AS (SELECT {SERIES}, t, delta * (((span + head2) + tail1) / span / {float(width_s)}) AS value
           FROM {name}_e)
"""


def quantiles_cte(name: str, source: str, groups: str, qs: str) -> str:
    """CTE ``name``: quantiles ``qs`` of cumulative buckets ``source(t, <groups>, le, v)``."""
    part = f"t{', ' + groups if groups else ''}"
    return f"""
{name}_m AS (SELECT *, max(v) OVER (PARTITION BY {part} ORDER BY le
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
             FROM {source}),
{name}_m2 AS (SELECT *, lag(c) OVER (PARTITION BY {part} ORDER BY le) AS prev_c,
                     lag(le) OVER (PARTITION BY {part} ORDER BY le) AS prev_le,
                     count(*) OVER (PARTITION BY {part}) AS nb,
                     max(le) OVER (PARTITION BY {part}) AS top,
                     max(c) OVER (PARTITION BY {part}) AS total,
                     row_number() OVER (PARTITION BY {part} ORDER BY le DESC) AS rdesc
              FROM {name}_m),
{name}_hit AS (SELECT m.*, q.q, q.q * m.total AS rnk,
                      row_number() OVER (PARTITION BY {part.replace('t', 'm.t', 1)}, q.q
                                         ORDER BY m.le) AS rn
               FROM {name}_m2 m, (SELECT unnest({qs}::DOUBLE[]) AS q) q WHERE m.c >= q.q * m.total),
{name}_top2 AS (SELECT {part}, le AS last_finite FROM {name}_m2 WHERE rdesc = 2),
{name} AS (SELECT h.{part.replace(', ', ', h.')}, h.q,
                  CASE WHEN h.nb < 2 OR h.top <> 'inf'::DOUBLE OR h.total <= 0 THEN NULL
                       WHEN h.le = 'inf'::DOUBLE THEN x.last_finite
                       ELSE coalesce(h.prev_le, 0) + (h.le - coalesce(h.prev_le, 0))
                            * ((h.rnk - coalesce(h.prev_c, 0)) / (h.c - coalesce(h.prev_c, 0)))
                  END AS value
           FROM {name}_hit h LEFT JOIN {name}_top2 x USING ({part})
           WHERE h.rn = 1)
"""


def states_sql(active: str, hold_us: int, columns: str) -> str:
    """Alert states from CTE ``active(job, instance, t, value)`` (gaps and islands).

    ``columns`` may use ``t``, ``value``, ``at_t`` (the run start) and ``state``.
    """
    return f"""
isl AS (SELECT *, t - 30000000 * row_number() OVER (PARTITION BY job, instance ORDER BY t) AS grp
        FROM {active}),
runs AS (SELECT *, min(t) OVER (PARTITION BY job, instance, grp) AS at_t,
                max(t) OVER (PARTITION BY job, instance, grp) AS last_t FROM isl),
states AS (
  SELECT job, instance, t, value, at_t,
         CASE WHEN t - at_t >= {hold_us} THEN 'firing' ELSE 'pending' END AS state FROM runs
  UNION ALL
  SELECT DISTINCT job, instance, last_t + 30000000, NULL::DOUBLE, at_t, 'resolved' FROM runs
  WHERE last_t - at_t >= {hold_us} AND last_t + 30000000 <= (SELECT max(t) FROM grid))
SELECT {columns} FROM states
"""


TS = "make_timestamp(t) AS eval_ts"

UP_INSTANT_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up'")}
SELECT job, instance, {TS}, make_timestamp(sus) AS sample_ts, value FROM inst
"""

UP_RANGE_WINDOW_SQL = f"""
WITH {GRID_CTE}, s AS ({distinct_samples_cte("metric = 'up'")})
SELECT s.job, s.instance, make_timestamp(g.t) AS eval_ts, make_timestamp(s.us) AS ts, s.value
FROM grid g JOIN s ON s.us BETWEEN g.t - 60000000 AND g.t
"""

REQUEST_RATE_SQL = f"""
WITH {GRID_CTE}, {rate_cte('r', "metric = 'api_requests_total'", 300)}
SELECT job, instance, method, endpoint, status_code, {TS}, value FROM r
"""

UP_AVG_OVER_DAY_SQL = f"""
WITH {GRID_CTE}, s AS ({distinct_samples_cte("metric = 'up'")})
SELECT s.job, s.instance, make_timestamp(g.t) AS eval_ts, avg(s.value) AS value
FROM grid g JOIN s ON s.us BETWEEN g.t - 86400000000 AND g.t
GROUP BY {', '.join('s.' + c for c in SERIES.split(', '))}, g.t
"""

TARGETS_UP_PER_JOB_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up'")}
SELECT {TS}, job, sum(value) AS value FROM inst GROUP BY t, job
"""

CPU_MODE_RATE_MEAN_SQL = f"""
WITH {GRID_CTE}, {rate_cte('r', "metric = 'node_cpu_seconds_total'", 300)}
SELECT {TS}, instance, mode, avg(value) AS value FROM r GROUP BY t, instance, mode
"""

LIFETIME_LATENCY_QUANTILES_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'api_request_latency_seconds_bucket'")},
bk AS (SELECT t, instance, endpoint, le, sum(value) AS v FROM inst GROUP BY t, instance, endpoint, le),
{quantiles_cte('hq', 'bk', 'instance, endpoint', '[0.5, 0.95, 0.99]')}
SELECT {TS}, instance, endpoint, q, value FROM hq
"""

USED_MEMORY_BYTES_SQL = f"""
WITH {GRID_CTE}, {instant_cte('tot', "metric = 'node_memory_MemTotal_bytes'")},
{instant_cte('av', "metric = 'node_memory_MemAvailable_bytes'")}
SELECT make_timestamp(a.t) AS eval_ts, a.job, a.instance, a.value - b.value AS value
FROM tot a JOIN av b ON a.t = b.t AND a.job IS NOT DISTINCT FROM b.job
  AND a.instance IS NOT DISTINCT FROM b.instance AND a.method IS NOT DISTINCT FROM b.method
  AND a.endpoint IS NOT DISTINCT FROM b.endpoint
  AND a.status_code IS NOT DISTINCT FROM b.status_code AND a.cpu IS NOT DISTINCT FROM b.cpu
  AND a.mode IS NOT DISTINCT FROM b.mode AND a.le IS NOT DISTINCT FROM b.le
"""

DEBUG_ERRORS_OR_ZERO_SQL = f"""
WITH {GRID_CTE},
{instant_cte('inst', "metric = 'api_request_errors_total' AND endpoint = '/api/v1/_debug/error'")},
x AS (SELECT t, sum(value) AS v FROM inst GROUP BY t)
SELECT make_timestamp(g.t) AS eval_ts, coalesce(x.v, 0.0) AS value, x.v IS NULL AS defaulted
FROM grid g LEFT JOIN x ON g.t = x.t
"""

LOW_MEMORY_HOSTS_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'node_memory_MemAvailable_bytes'")}
SELECT {TS}, job, instance, value FROM inst WHERE NOT isnan(value) AND value < 157286400
"""

LOW_MEMORY_STATES_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'node_memory_MemAvailable_bytes'")},
act AS (SELECT job, instance, t, value FROM inst WHERE NOT isnan(value) AND value < 157286400),
{states_sql('act', 60_000_000, "job, instance, make_timestamp(t) AS eval_ts, value, "
         "make_timestamp(at_t) AS active_at, state")}
"""

API_NO_DATA_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up' AND job = 'forecast-api'")}
SELECT make_timestamp(g.t) AS eval_ts FROM grid g WHERE g.t NOT IN (SELECT t FROM inst)
"""

UP_SCALED_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up'")}
SELECT {TS}, job, instance, value * 100 AS times_100, 100 - value AS hundred_minus FROM inst
"""

REQUEST_RATE_FLOORED_SQL = f"""
WITH {GRID_CTE}, {rate_cte('r', "metric = 'api_requests_total'", 300)}
SELECT {TS}, CASE WHEN sum(value) < 1.0 THEN 1.0 ELSE sum(value) END AS value FROM r GROUP BY t
"""

UP_REDUCERS_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up'")}
SELECT job, instance,
       arg_max(value, t) FILTER (WHERE NOT isnan(value)) AS last_not_null,
       max(value) FILTER (WHERE t = (SELECT max(t) FROM grid)) AS last,
       avg(value) AS mean, max(value) AS max, sum(value) AS sum
FROM inst GROUP BY {SERIES}
"""

SCRAPE_UP_SQL = """
WITH b AS (SELECT (epoch_us(min(ts)) // 86400000000) * 86400000000 AS o, epoch_us(max(ts)) AS hi
           FROM scrapes),
slots AS (SELECT o + k * 15000000 AS s FROM (SELECT o, unnest(generate_series(0, (hi - o) // 15000000)) AS k
                                             FROM b)),
tg AS (SELECT DISTINCT job, instance FROM targets)
SELECT tg.job, tg.instance, make_timestamp(sl.s) AS slot_start,
       CASE WHEN EXISTS (SELECT 1 FROM scrapes x WHERE x.instance = tg.instance AND x.ok
                         AND epoch_us(x.ts) >= sl.s AND epoch_us(x.ts) < sl.s + 15000000)
            THEN 1 ELSE 0 END AS up
FROM tg, slots sl
"""

SAMPLES_WITH_TARGET_LABELS_SQL = """
SELECT s.metric, s.job, s.instance, s.method, s.endpoint, s.status_code, s.cpu, s.mode, s.le,
       make_timestamp(epoch_us(s.ts)) AS ts, s.value, t.service, t.env, t.component
FROM (SELECT DISTINCT * FROM samples) s
LEFT JOIN (SELECT DISTINCT instance, service, env, component FROM targets) t
  ON s.instance = t.instance
"""

API_SNAPSHOT_TOTALS_SQL = """
WITH snaps AS (SELECT DISTINCT instance, ts FROM samples WHERE job = 'forecast-api'),
ep AS (SELECT unnest(['/api/v1/forecast', '/api/v1/wells']) AS endpoint),
c AS (SELECT DISTINCT metric, job, instance, method, endpoint, status_code, cpu, mode, le, ts, value
      FROM samples WHERE job = 'forecast-api' AND metric = 'api_requests_total'),
tot AS (SELECT s.instance, s.ts, e.endpoint,
               coalesce((SELECT sum(c.value) FROM c WHERE c.instance = s.instance AND c.ts = s.ts
                         AND c.endpoint = e.endpoint), 0.0) AS total
        FROM snaps s, ep e)
SELECT instance, make_timestamp(epoch_us(ts)) AS ts, endpoint, total,
       total - lag(total) OVER (PARTITION BY instance, endpoint ORDER BY ts) AS change
FROM tot
"""

DISTINCT_SAMPLES_SQL = """
SELECT DISTINCT metric, job, instance, method, endpoint, status_code, cpu, mode, le,
       make_timestamp(epoch_us(ts)) AS ts, value FROM samples
"""

SERVER_ERROR_COUNTERS_SQL = """
SELECT DISTINCT metric, job, instance, method, endpoint, status_code, cpu, mode, le,
       make_timestamp(epoch_us(ts)) AS ts, value
FROM samples WHERE metric = 'api_requests_total' AND regexp_full_match(status_code, '5..')
"""

EVAL_GRID_SQL = f"""
WITH {GRID_CTE} SELECT {TS} FROM grid
"""

PROBE_UPTIME_SQL = """
WITH b AS (SELECT (epoch_us(min(ts)) // 86400000000) * 86400000000 AS o, epoch_us(max(ts)) AS hi
           FROM scrapes),
slots AS (SELECT o + k * 15000000 AS s
          FROM (SELECT o, unnest(generate_series(0, (hi - o) // 15000000)) AS k FROM b)),
grid AS (SELECT o + k * 30000000 AS t
         FROM (SELECT o, unnest(generate_series(0, (hi - o) // 30000000)) AS k FROM b)),
tg AS (SELECT DISTINCT job, instance FROM targets),
health AS (SELECT tg.job, tg.instance, sl.s,
                  CASE WHEN EXISTS (SELECT 1 FROM scrapes x WHERE x.instance = tg.instance AND x.ok
                                    AND epoch_us(x.ts) >= sl.s AND epoch_us(x.ts) < sl.s + 15000000)
                       THEN 1.0 ELSE 0.0 END AS up
           FROM tg, slots sl)
SELECT make_timestamp(g.t) AS eval_ts, h.job, h.instance, 100.0 * avg(h.up) AS value
FROM grid g JOIN health h ON h.s + 15000000 BETWEEN g.t - 86400000000 AND g.t
GROUP BY g.t, h.job, h.instance
"""


def _number(x: str) -> str:
    return (f"CASE WHEN isnan({x}) THEN 'NaN' WHEN {x} = 'inf'::DOUBLE THEN '+Inf' "
            f"WHEN {x} = '-inf'::DOUBLE THEN '-Inf' ELSE CAST({x} AS VARCHAR) END")


def _escaped(x: str) -> str:
    return f"replace(replace(replace({x}, '\\\\', '\\\\\\\\'), '\"', '\\\\\"'), chr(10), '\\\\n')"


_LABEL_PARTS = ", ".join(
    f"CASE WHEN {c} <> '' THEN '{c}=\"' || {_escaped(c)} || '\"' END"
    for c in ("method", "endpoint", "status_code", "cpu", "mode"))

METRIC_TEXT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM samples),
labelled AS (SELECT *, concat_ws(',', {_LABEL_PARTS},
                                 CASE WHEN le IS NOT NULL THEN 'le="' || {_number('le')} || '"' END)
                       AS lbl,
                    regexp_replace(metric, '_(bucket|sum|count)$', '') AS family,
                    CASE WHEN regexp_matches(metric, '_(bucket|sum|count)$') THEN 'histogram'
                         WHEN suffix(metric, '_total') THEN 'counter' ELSE 'gauge' END AS type
             FROM d),
fam AS (SELECT instance, ts, family, max(type) AS type FROM labelled GROUP BY ALL)
SELECT instance, make_timestamp(epoch_us(ts)) AS ts,
       metric || CASE WHEN lbl <> '' THEN '{{' || lbl || '}}' ELSE '' END || ' '
              || {_number('value')} AS line
FROM labelled
UNION ALL
SELECT instance, make_timestamp(epoch_us(ts)), '# HELP ' || family || ' ' || family
       || ' (archived sample)' FROM fam
UNION ALL
SELECT instance, make_timestamp(epoch_us(ts)), '# TYPE ' || family || ' ' || type FROM fam
"""

_SERIES = "metric, job, instance, method, endpoint, status_code, cpu, mode, le"

HOURLY_VALUES_SQL = f"""
WITH one AS (SELECT {_SERIES}, epoch_us(ts) AS us, any_value(value) AS value FROM samples
             WHERE CAST(value AS VARCHAR) <> 'nan' GROUP BY ALL),  -- isnan() trusts file statistics without NaN
g AS (SELECT *, make_timestamp(us // 3600000000 * 3600000000) AS hour,
             lag(value) OVER (PARTITION BY {_SERIES} ORDER BY us) AS before FROM one)
SELECT {_SERIES}, hour, count(*) AS n,
       min(value) AS min, max(value) AS max, avg(value) AS mean, arg_max(value, us) AS last,
       CASE WHEN regexp_full_match(metric, '.*_(total|bucket|sum|count)') THEN
         sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END)
       END AS increase
FROM g GROUP BY {_SERIES}, hour
"""

LABEL_VALUES_SQL = f"""
WITH s AS (SELECT DISTINCT {_SERIES} FROM samples),
l AS ({" UNION ALL ".join(f"SELECT metric, '{c}' AS label, CAST({c} AS VARCHAR) AS v FROM s"
                          for c in _SERIES.split(', ')[1:])})
SELECT metric, label, count(DISTINCT v) AS label_values, count(*) AS series,
       count(DISTINCT v) < 100 AS within_limit
FROM l WHERE v <> '' GROUP BY metric, label
"""
