"""Reference SQL (DuckDB dialect) for the KPI and alert-rule jobs, written the direct way."""

from welltide.plans.monitoring_sql import GRID_CTE, TS, instant_cte, quantiles_cte, rate_cte, states_sql

_REQ = "metric = 'api_requests_total'"
_BUCKET = "metric = 'api_request_latency_seconds_bucket'"
_FIVE = "regexp_full_match(status_code, '5..')"

SERVICE_STATUS_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up' AND job = 'forecast-api'")}
SELECT {TS}, instance, value,
       CASE WHEN value = 1 THEN 'ACTIVO' WHEN value = 0 THEN 'CAÍDO' END AS text FROM inst
"""

SERVICE_STATUS_COLOR_SQL = f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up' AND job = 'forecast-api'")}
SELECT {TS}, instance, value,
       CASE WHEN value = 1 THEN 'ACTIVO' WHEN value = 0 THEN 'CAÍDO' END AS text,
       CASE WHEN value IS NULL OR isnan(value) THEN NULL WHEN value >= 1 THEN 'green'
            ELSE 'red' END AS color FROM inst
"""

UPTIME_PERCENT_SQL = f"""
WITH {GRID_CTE}, s AS (SELECT DISTINCT instance, epoch_us(ts) AS us, value FROM samples
                       WHERE metric = 'up' AND job = 'forecast-api')
SELECT make_timestamp(g.t) AS eval_ts, s.instance, 100.0 * avg(s.value) AS value
FROM grid g JOIN s ON s.us BETWEEN g.t - 86400000000 AND g.t GROUP BY g.t, s.instance
"""

_ERROR_SUMS = f"""
WITH {GRID_CTE}, {rate_cte('r', _REQ, 300)},
sums AS (SELECT t, coalesce(sum(value) FILTER (WHERE {_FIVE}), 0.0) AS num, sum(value) AS den
         FROM r GROUP BY t)
"""

ERROR_PERCENT_SQL = _ERROR_SUMS + f"""
SELECT {TS}, num / (CASE WHEN den < 1.0 THEN 1.0 ELSE den END) * 100 AS value FROM sums
"""

ERROR_RATIO_SQL = _ERROR_SUMS + f"""
, x AS (SELECT t, num / (CASE WHEN den < 1.0 THEN 1.0 ELSE den END) AS value FROM sums)
SELECT {TS}, value,
       CASE WHEN value >= 0.05 THEN 'red' WHEN value >= 0.01 THEN 'orange' ELSE 'green' END AS band
FROM x
"""

THROUGHPUT_SQL = f"""
WITH {GRID_CTE}, {rate_cte('r', _REQ, 60)}
SELECT {TS}, sum(value) AS value FROM r GROUP BY t
"""

ENDPOINT_THROUGHPUT_SQL = f"""
WITH {GRID_CTE}, {rate_cte('r', _REQ, 300)}
SELECT {TS}, endpoint, sum(value) AS value FROM r GROUP BY t, endpoint
"""

_BUCKET_SUMS = f"""
WITH {GRID_CTE}, {rate_cte('r', _BUCKET, 300)},
bk AS (SELECT t, le, sum(value) AS v FROM r GROUP BY t, le)
"""

LATENCY_P99_SQL = _BUCKET_SUMS + f"""
, {quantiles_cte('hq', 'bk', '', '[0.99]')}
SELECT {TS}, value FROM hq
"""

LATENCY_QUANTILES_SQL = _BUCKET_SUMS + f"""
, {quantiles_cte('hq', 'bk', '', '[0.5, 0.95, 0.99]')}
SELECT {TS}, q, value FROM hq
"""

ENDPOINT_LATENCY_SQL = f"""
WITH {GRID_CTE}, {rate_cte('r', _BUCKET, 300)},
bk AS (SELECT t, endpoint, le, sum(value) AS v FROM r GROUP BY t, endpoint, le),
{quantiles_cte('hq', 'bk', 'endpoint', '[0.5, 0.95]')}
SELECT {TS}, endpoint, q, value, 'p' || CAST(round(q * 100) AS INTEGER) || ' ' || endpoint AS name
FROM hq
"""

_CPU = f"""
WITH {GRID_CTE}, {rate_cte('r', "metric = 'node_cpu_seconds_total' AND job = 'node' AND mode = 'idle'", 300)},
cpu AS (SELECT t, instance, 100.0 - avg(value) * 100 AS value FROM r GROUP BY t, instance)
"""

CPU_PERCENT_SQL = _CPU + f"SELECT {TS}, instance, value FROM cpu"

_MEM = f"""
WITH {GRID_CTE}, {instant_cte('tot', "metric = 'node_memory_MemTotal_bytes' AND job = 'node'")},
{instant_cte('av', "metric = 'node_memory_MemAvailable_bytes' AND job = 'node'")},
mem AS (SELECT a.t, a.instance,
               CASE WHEN isnan(a.value) OR isnan(b.value) OR a.value = 0 THEN NULL
                    ELSE (a.value - b.value) / a.value * 100 END AS value
        FROM tot a JOIN av b ON a.t = b.t AND a.instance = b.instance AND a.job = b.job
          AND a.method = b.method AND a.endpoint = b.endpoint
          AND a.status_code = b.status_code AND a.cpu = b.cpu AND a.mode = b.mode
          AND a.le IS NOT DISTINCT FROM b.le)
"""

MEMORY_PERCENT_SQL = _MEM + f"SELECT {TS}, instance, value FROM mem"

MEMORY_BAND_SQL = _MEM + f"""
SELECT {TS}, instance, value,
       CASE WHEN value IS NULL OR isnan(value) THEN NULL WHEN value >= 90 THEN 'red'
            WHEN value >= 75 THEN 'yellow' ELSE 'green' END AS band FROM mem
"""


def _alert(active_sql: str, hold_s: int, alertname: str, severity: str, component: str) -> str:
    cols = (f"'{alertname}' AS alertname, job, instance, '{severity}' AS severity, "
            f"'{component}' AS component, make_timestamp(t) AS eval_ts, value, "
            "make_timestamp(at_t) AS active_at, state")
    return active_sql + ", " + states_sql("act", hold_s * 1_000_000, cols)


SERVICE_DOWN_SQL = _alert(f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up' AND job = 'forecast-api'")},
act AS (SELECT job, instance, t, value FROM inst WHERE value = 0)""",
                          60, "ServicioCaido", "critical", "api")

LOW_UPTIME_SQL = _alert(f"""
WITH {GRID_CTE}, s AS (SELECT DISTINCT job, instance, epoch_us(ts) AS us, value FROM samples
                       WHERE metric = 'up' AND job = 'forecast-api'),
m AS (SELECT s.job, s.instance, g.t, avg(s.value) AS value
      FROM grid g JOIN s ON s.us BETWEEN g.t - 86400000000 AND g.t GROUP BY s.job, s.instance, g.t),
act AS (SELECT job, instance, t, value FROM m WHERE value < 0.995)""",
                        300, "UptimeBajo", "warning", "api")

HIGH_LATENCY_SQL = _alert(f"""
WITH {GRID_CTE}, {rate_cte('r', _BUCKET + " AND endpoint = '/api/v1/forecast'", 300)},
bk AS (SELECT t, le, sum(value) AS v FROM r GROUP BY t, le),
{quantiles_cte('hq', 'bk', '', '[0.99]')},
act AS (SELECT '' AS job, '' AS instance, t, value FROM hq
        WHERE value IS NOT NULL AND NOT isnan(value) AND value > 5)""",
                          120, "LatenciaForecastAlta", "warning", "api")

HIGH_ERROR_RATE_SQL = _alert(f"""
WITH {GRID_CTE}, {rate_cte('r', _REQ, 300)},
sums AS (SELECT t, sum(value) FILTER (WHERE {_FIVE}) AS num, sum(value) AS den FROM r GROUP BY t),
x AS (SELECT t, num / den AS value FROM sums WHERE num IS NOT NULL AND den <> 0),
act AS (SELECT '' AS job, '' AS instance, t, value FROM x WHERE NOT isnan(value) AND value > 0.01)""",
                             120, "TasaErrorAlta", "critical", "api")

HIGH_CPU_SQL = _alert(_CPU + """,
act AS (SELECT 'node' AS job, instance, t, value FROM cpu WHERE NOT isnan(value) AND value > 80)""",
                      300, "CPUHostAlta", "warning", "host")

HIGH_MEMORY_SQL = _alert(_MEM + """,
act AS (SELECT 'node' AS job, instance, t, value FROM mem
        WHERE value IS NOT NULL AND NOT isnan(value) AND value > 85)""",
                         300, "MemoriaHostAlta", "warning", "host")

SCRAPE_FAILED_SQL = _alert(f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up'")},
act AS (SELECT job, instance, t, value FROM inst WHERE value = 0)""",
                           120, "PrometheusScrapeFallo", "warning", "prometheus")

SERVICE_DOWN_OR_SILENT_SQL = _alert(f"""
WITH {GRID_CTE}, {instant_cte('inst', "metric = 'up' AND job = 'forecast-api'")},
act AS (SELECT job, instance, t, value FROM inst WHERE NOT isnan(value) AND value < 0.5
        UNION ALL
        SELECT 'forecast-api', '', t, NULL::DOUBLE FROM grid WHERE t NOT IN (SELECT t FROM inst))""",
                                    60, "ServicioCaido", "critical", "api")

_RULE_SQL = (
    ("alert_service_down", SERVICE_DOWN_SQL), ("alert_low_uptime", LOW_UPTIME_SQL),
    ("alert_high_latency", HIGH_LATENCY_SQL), ("alert_high_error_rate", HIGH_ERROR_RATE_SQL),
    ("alert_high_cpu", HIGH_CPU_SQL), ("alert_high_memory", HIGH_MEMORY_SQL),
    ("alert_scrape_failed", SCRAPE_FAILED_SQL),
    ("alert_service_down_or_silent", SERVICE_DOWN_OR_SILENT_SQL),
)

ALERT_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, * FROM ({sql})" for name, sql in _RULE_SQL)

ROUTED_ALERTS_SQL = f"""
SELECT a.*,
       CASE WHEN severity = 'critical' THEN 1 WHEN component = 'host' THEN 2
            WHEN component = 'prometheus' THEN 3 ELSE 0 END AS route,
       CASE WHEN severity = 'critical' THEN 'email-ops' ELSE 'webhook-demo' END AS receiver,
       CASE WHEN severity = 'critical' THEN 0 WHEN component = 'host' THEN 30
            WHEN component = 'prometheus' THEN 60 ELSE 10 END AS group_wait_s,
       300 AS group_interval_s,
       CASE WHEN severity = 'critical' THEN 3600 WHEN component IN ('host', 'prometheus')
            THEN 7200 ELSE 14400 END AS repeat_interval_s
FROM ({ALERT_HISTORY_SQL}) a
"""

ANNOTATED_ALERTS_SQL = f"""
SELECT rule, job, instance, eval_ts,
       CASE WHEN rule = 'alert_scrape_failed' THEN 'Prometheus no puede scrapear ' || instance
       END AS summary,
       CASE WHEN rule = 'alert_scrape_failed' THEN 'Job ' || job || ' no responde.'
            ELSE 'El servicio en ' || instance || ' no responde.' END AS description
FROM ({ALERT_HISTORY_SQL}) a
WHERE rule IN ('alert_scrape_failed', 'alert_service_down')
"""

_PANELS = (
    ("kpi_service_status", "'instance=' || instance", SERVICE_STATUS_SQL),
    ("kpi_uptime", "'instance=' || instance", UPTIME_PERCENT_SQL),
    ("kpi_error_percent", "''", ERROR_PERCENT_SQL),
    ("kpi_latency_p99", "''", LATENCY_P99_SQL),
    ("kpi_throughput", "''", THROUGHPUT_SQL),
    ("kpi_latency_quantiles", "'q=' || CAST(q AS VARCHAR)", LATENCY_QUANTILES_SQL),
    ("kpi_endpoint_throughput", "'endpoint=' || endpoint", ENDPOINT_THROUGHPUT_SQL),
    ("kpi_cpu_percent", "'instance=' || instance", CPU_PERCENT_SQL),
    ("kpi_memory_percent", "'instance=' || instance", MEMORY_PERCENT_SQL),
)
_REDUCERS = (
    ("lastNotNull", ("kpi_service_status", "kpi_uptime", "kpi_error_percent", "kpi_latency_p99")),
    ("last", ("kpi_throughput", "kpi_latency_quantiles", "kpi_endpoint_throughput")),
    ("mean", ("kpi_throughput", "kpi_endpoint_throughput", "kpi_cpu_percent",
              "kpi_memory_percent")),
    ("max", ("kpi_latency_quantiles", "kpi_cpu_percent", "kpi_memory_percent")),
    ("sum", ("kpi_endpoint_throughput",)),
)
_BANDS = """
CASE WHEN value IS NULL OR isnan(value) THEN NULL
     WHEN panel = 'kpi_service_status' THEN CASE WHEN value >= 1 THEN 'green' ELSE 'red' END
     WHEN panel = 'kpi_uptime' THEN CASE WHEN value >= 99.95 THEN 'green'
                                         WHEN value >= 99.5 THEN 'yellow' ELSE 'red' END
     WHEN panel = 'kpi_error_percent' THEN CASE WHEN value >= 1 THEN 'red'
                                                WHEN value >= 0.5 THEN 'yellow' ELSE 'green' END
     WHEN panel = 'kpi_latency_p99' THEN CASE WHEN value >= 5 THEN 'red'
                                              WHEN value >= 3 THEN 'yellow' ELSE 'green' END
     WHEN panel = 'kpi_cpu_percent' THEN CASE WHEN value >= 85 THEN 'red'
                                              WHEN value >= 70 THEN 'yellow' ELSE 'green' END
     WHEN panel = 'kpi_memory_percent' THEN CASE WHEN value >= 90 THEN 'red'
                                                 WHEN value >= 75 THEN 'yellow' ELSE 'green' END
END"""

DASHBOARD_PANELS_SQL = "WITH parts AS (" + "\nUNION ALL\n".join(
    f"SELECT '{panel}' AS panel, {series} AS series, eval_ts, value FROM ({sql})"
    for panel, series, sql in _PANELS) + """),
clean AS (SELECT panel, series, eval_ts,
                 CASE WHEN value IS NULL OR isnan(value) THEN NULL ELSE value END AS value
          FROM parts),
red AS (SELECT panel, series,
               arg_max(value, eval_ts) FILTER (WHERE value IS NOT NULL) AS "lastNotNull",
               arg_max_null(value, eval_ts) AS "last", avg(value) AS "mean",
               max(value) AS "max", sum(value) AS "sum"
        FROM clean GROUP BY panel, series),
picked AS (""" + "\nUNION ALL\n".join(
    f"SELECT panel, series, '{r}' AS reducer, \"{r}\" AS value FROM red "
    f"WHERE panel IN ({', '.join(repr(p) for p in panels)})" for r, panels in _REDUCERS) + f""")
SELECT panel, series, reducer, value, {_BANDS} AS band FROM picked
"""


def _si_scaled(source: str) -> str:
    """``source`` with ``u`` and ``p``: the value divided (or multiplied) by 1000 while it stays
    at or above 1000 (or below 1), and the SI prefix of the steps taken, one layer per step."""
    sql = f"SELECT *, value AS u, '' AS p FROM ({source})"
    for up, down in zip(("k", "M", "G", "T", "P", "E", "Z", "Y"),
                        ("m", "µ", "n", "p", "f", "a", "z", "y")):
        sql = (f"SELECT * REPLACE ("
               f"CASE WHEN abs(value) >= 1 AND abs(u) >= 1000 THEN u / 1000 "
               f"WHEN abs(value) < 1 AND abs(u) < 1 THEN u * 1000 ELSE u END AS u, "
               f"CASE WHEN abs(value) >= 1 AND abs(u) >= 1000 THEN '{up}' "
               f"WHEN abs(value) < 1 AND abs(u) < 1 THEN '{down}' ELSE p END AS p) FROM ({sql})")
    return sql


HUMANIZED_VALUES_SQL = f"""
SELECT rule, instance, eval_ts, value,
       CASE WHEN rule = 'alert_high_error_rate' THEN printf('%.4g', value * 100) || '%'
            WHEN value = 0 THEN '0'
            ELSE printf('%.4g', u) || p END AS value_text
FROM ({_si_scaled(f"SELECT * FROM ({ALERT_HISTORY_SQL}) WHERE rule IN "
                  "('alert_high_cpu', 'alert_high_error_rate') AND value IS NOT NULL")})
"""

NOTIFICATION_TIMELINE_SQL = f"""
WITH RECURSIVE routed AS ({ROUTED_ALERTS_SQL}),
runs AS (SELECT route, alertname, component, receiver, group_wait_s, repeat_interval_s,
                epoch_us(min(eval_ts) FILTER (WHERE state = 'firing')) AS fired,
                epoch_us(min(eval_ts) FILTER (WHERE state = 'resolved')) AS resolved
         FROM routed GROUP BY route, alertname, component, receiver, group_wait_s,
                               repeat_interval_s, rule, job, instance, active_at),
ev AS (SELECT route, alertname, component, fired AS t, 1 AS fires, 0 AS resolves FROM runs
       WHERE fired IS NOT NULL
       UNION ALL
       SELECT route, alertname, component, resolved, 0, 1 FROM runs
       WHERE fired IS NOT NULL AND resolved IS NOT NULL),
grp AS (SELECT DISTINCT route, alertname, component, receiver,
               group_wait_s::BIGINT * 1000000 AS wait, repeat_interval_s::BIGINT * 1000000 AS rep
        FROM runs WHERE fired IS NOT NULL),
bounds AS (SELECT (epoch_us(min(ts)) // 86400000000) * 86400000000 AS o, epoch_us(max(ts)) AS hi
           FROM samples),
horizon AS (SELECT o + ((hi - o) // 30000000) * 30000000 AS h FROM bounds),
flush(route, alertname, component, f, prev, lastn, kind, open_after) AS (
  SELECT g.route, g.alertname, g.component, s.t0 + g.wait, NULL::BIGINT, NULL::BIGINT,
         'firing',
         (SELECT sum(fires) - sum(resolves) FROM ev e WHERE e.route = g.route
            AND e.alertname = g.alertname AND e.component = g.component AND e.t <= s.t0 + g.wait)
  FROM grp g, (SELECT route, alertname, component, min(t) AS t0 FROM ev WHERE fires = 1
               GROUP BY ALL) s
  WHERE s.route = g.route AND s.alertname = g.alertname AND s.component = g.component
  UNION ALL
  SELECT n.route, n.alertname, n.component, n.f, n.prev, n.lastn,
         CASE WHEN n.fired > 0 THEN 'firing' WHEN n.resolved > 0 THEN 'resolved'
              WHEN n.f - n.lastn >= n.rep THEN 'repeat' END,
         n.open_after
  FROM (
    SELECT x.*, g.rep,
           (SELECT coalesce(sum(fires), 0) FROM ev e WHERE e.route = x.route
              AND e.alertname = x.alertname AND e.component = x.component
              AND e.t > x.prev AND e.t <= x.f) AS fired,
           (SELECT coalesce(sum(resolves), 0) FROM ev e WHERE e.route = x.route
              AND e.alertname = x.alertname AND e.component = x.component
              AND e.t > x.prev AND e.t <= x.f) AS resolved,
           (SELECT coalesce(sum(fires) - sum(resolves), 0) FROM ev e WHERE e.route = x.route
              AND e.alertname = x.alertname AND e.component = x.component
              AND e.t <= x.f) AS open_after
    FROM (
      SELECT p.route, p.alertname, p.component, p.f AS prev,
             CASE WHEN p.kind IS NOT NULL THEN p.f ELSE p.lastn END AS lastn,
             CASE WHEN p.open_after > 0 THEN p.f + 300000000
                  ELSE (SELECT min(t) FROM ev e WHERE e.route = p.route
                          AND e.alertname = p.alertname AND e.component = p.component
                          AND e.fires = 1 AND e.t > p.f) + g.wait END AS f,
             p.open_after AS was_open
      FROM flush p JOIN grp g USING (route, alertname, component)
    ) x JOIN grp g USING (route, alertname, component)
    WHERE x.f IS NOT NULL
      AND (x.f <= (SELECT h FROM horizon)
           OR EXISTS (SELECT 1 FROM ev e WHERE e.route = x.route AND e.alertname = x.alertname
                        AND e.component = x.component AND e.t > x.prev))
  ) n
)
SELECT g.receiver, f.alertname, f.component, f.route, make_timestamp(f.f) AS notify_ts, f.kind
FROM flush f JOIN grp g USING (route, alertname, component)
WHERE f.kind IS NOT NULL
"""

_DESCRIPTIONS = """
CASE rule
  WHEN 'alert_service_down' THEN 'El servicio en ' || instance || ' no responde.'
  WHEN 'alert_low_uptime' THEN 'Solo ' || pct || ' de disponibilidad en un día; se espera 99.5% o más.'
  WHEN 'alert_high_latency' THEN 'Una de cada cien previsiones tarda ' || hum || ' s o más.'
  WHEN 'alert_high_error_rate' THEN 'Fallan ' || pct || ' de las peticiones.'
  WHEN 'alert_high_cpu' THEN 'Procesador ocupado al ' || hum || ' por ciento.'
  WHEN 'alert_high_memory' THEN 'Queda poca memoria libre: ' || hum || ' por ciento en uso.'
  WHEN 'alert_scrape_failed' THEN 'Job ' || job || ' no responde.'
  WHEN 'alert_service_down_or_silent'
    THEN 'Sin respuesta de ' || instance || ' o sin datos suyos.'
END"""

_RUNS = f"""
SELECT route, alertname, component, receiver, rule, job, instance,
       min(eval_ts) FILTER (WHERE state = 'firing') AS fired,
       min(eval_ts) FILTER (WHERE state = 'resolved') AS resolved,
       arg_min(value, eval_ts) FILTER (WHERE state = 'firing') AS value
FROM ({ROUTED_ALERTS_SQL})
GROUP BY route, alertname, component, receiver, rule, job, instance, active_at
"""

NOTIFICATION_OUTBOX_SQL = f"""
WITH tl AS ({NOTIFICATION_TIMELINE_SQL}),
notes AS (SELECT *, lag(notify_ts) OVER (PARTITION BY route, alertname, component
                                          ORDER BY notify_ts) AS prev FROM tl),
scaled AS ({_si_scaled(f"SELECT * FROM ({_RUNS}) WHERE fired IS NOT NULL")}),
runs AS (SELECT *, printf('%.4g', value * 100) || '%' AS pct,
                CASE WHEN value = 0 THEN '0' ELSE printf('%.4g', u) || p END AS hum
         FROM scaled),
described AS (SELECT *, {_DESCRIPTIONS} AS description FROM runs)
SELECT n.receiver, n.alertname, n.component, n.notify_ts, n.kind, n.alertname AS title,
       coalesce(string_agg(d.description || chr(10), ''
                           ORDER BY d.instance, d.rule, d.job, d.description), '') AS text
FROM notes n LEFT JOIN described d
  ON d.route = n.route AND d.alertname = n.alertname AND d.component = n.component
 AND d.fired <= n.notify_ts
 AND (d.resolved IS NULL OR n.prev IS NULL OR d.resolved > n.prev)
GROUP BY n.receiver, n.alertname, n.component, n.notify_ts, n.kind
"""
