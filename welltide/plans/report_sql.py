"""Reference SQL (DuckDB dialect) for the service reports and the usage of wells."""

from welltide.plans.alert_sql import ALERT_HISTORY_SQL
from welltide.plans.request_sql import NORMALIZED_CTE

_GROUPS = "GROUP BY GROUPING SETS ((day, instance), (day), (instance), ())"

OBJECTIVES_SQL = f"""
WITH {NORMALIZED_CTE},
r AS (SELECT CAST(ts AS DATE) AS day, * FROM n),
up AS (SELECT DISTINCT * FROM samples WHERE metric = 'up' AND job = 'forecast-api'),
u AS (SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, instance, value FROM up)
SELECT 'availability' AS objective, day, instance, count(*) AS observations,
       avg(CAST(value = 1 AS INTEGER)) AS value, 0.995::DOUBLE AS target,
       avg(CAST(value = 1 AS INTEGER)) >= 0.995 AS met FROM u {_GROUPS}
UNION ALL
SELECT *, value < 5 FROM (
  SELECT 'latency', day, instance, count(*),
         list_sort(list(latency_s))[(99 * count(*) + 99) // 100] AS value, 5.0::DOUBLE
  FROM r WHERE endpoint = '/api/v1/forecast' {_GROUPS})
UNION ALL
SELECT 'errors', day, instance, count(*), avg(CAST(status_code LIKE '5%' AS INTEGER)), 0.01::DOUBLE,
       avg(CAST(status_code LIKE '5%' AS INTEGER)) < 0.01 FROM r {_GROUPS}
"""

INCIDENTS_SQL = f"""
WITH {NORMALIZED_CTE},
i AS (SELECT rule, alertname, job, instance, severity, component, active_at,
             min(eval_ts) FILTER (WHERE state = 'firing') AS fired_at,
             min(eval_ts) FILTER (WHERE state = 'resolved') AS resolved_at
      FROM ({ALERT_HISTORY_SQL}) GROUP BY ALL)
SELECT i.*, CAST((epoch_us(resolved_at) - epoch_us(active_at)) // 1000000 AS BIGINT) AS duration_s,
       (SELECT count(*) FROM n WHERE n.ts >= active_at AND (resolved_at IS NULL OR n.ts < resolved_at)) AS requests,
       (SELECT count(*) FROM n WHERE n.ts >= active_at AND (resolved_at IS NULL OR n.ts < resolved_at)
                                 AND status_code LIKE '5%') AS failed
FROM i WHERE fired_at IS NOT NULL
"""

WELL_CALLS_SQL = """
WITH l AS (SELECT DISTINCT * FROM request_log
           WHERE scope_type = 'http' AND split_part(path, '?', 1) = '/api/v1/forecast'),
p AS (SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, coalesce(status, 500) AS status,
             list_filter(string_split(substr(path, strpos(path, '?') + 1), '&'),
                         lambda x: strpos(path, '?') > 0 AND
                           url_decode(replace(split_part(x, '=', 1), '+', ' ')) = 'id_well')[-1] AS param
      FROM l),
c AS (SELECT day, status, CASE WHEN param IS NULL THEN NULL WHEN strpos(param, '=') = 0 THEN ''
                   ELSE url_decode(replace(substr(param, strpos(param, '=') + 1), '+', ' ')) END AS id_well
      FROM p),
g AS (SELECT day, id_well, count(*) AS calls, count(*) FILTER (WHERE status = 200) AS answered
      FROM c GROUP BY day, id_well)
SELECT day, g.id_well, w.id_well IS NOT NULL AS in_catalogue, field, asset, calls, answered
FROM g LEFT JOIN wells w ON w.id_well = g.id_well
"""
