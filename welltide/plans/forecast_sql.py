"""Reference SQL (DuckDB dialect) for the forecast and well-list jobs."""

_STRICT = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
           "AND substr({c}, 1, 4) <> '0000' THEN TRY_CAST({c} AS DATE) END")

_VALIDATED = f"""
d AS (SELECT DISTINCT * FROM forecast_requests),
p AS (SELECT *, {_STRICT.format(c='date_start')} AS ds, {_STRICT.format(c='date_end')} AS de FROM d),
v AS (SELECT *,
        CASE WHEN NOT key_ok THEN 403
             WHEN id_well IS NULL OR ds IS NULL OR de IS NULL THEN 422
             WHEN de < ds THEN 400 ELSE 200 END AS status,
        CASE WHEN NOT key_ok THEN 'invalid api key'
             WHEN id_well IS NULL THEN 'id_well is missing'
             WHEN ds IS NULL THEN 'date_start is missing or not YYYY-MM-DD'
             WHEN de IS NULL THEN 'date_end is missing or not YYYY-MM-DD'
             WHEN de < ds THEN 'date_end is before date_start' END AS reason
      FROM p)
"""

FORECAST_REQUEST_STATUS_SQL = f"""
WITH {_VALIDATED}
SELECT request_id, status, reason,
       CASE WHEN status IN (200, 400) THEN ds END AS date_start_d,
       CASE WHEN status IN (200, 400) THEN de END AS date_end_d
FROM v
"""

FORECAST_POINTS_SQL = f"""
WITH {_VALIDATED},
ok AS (SELECT request_id, id_well, ds, de FROM v WHERE status = 200),
pts AS (SELECT request_id, id_well, ds, unnest(generate_series(0, de - ds)) AS i FROM ok)
SELECT request_id, id_well, CAST(ds + CAST(i AS INTEGER) AS DATE) AS date,
       round(100.0 + 2.5 * i, 2) AS prod
FROM pts
"""

_WELL_VALIDATED = f"""
d AS (SELECT DISTINCT * FROM well_requests),
v AS (SELECT *, {_STRICT.format(c='date_query')} AS dq FROM d),
s AS (SELECT *, CASE WHEN NOT key_ok THEN 403 WHEN dq IS NULL THEN 422 ELSE 200 END AS status
      FROM v)
"""

WELL_REQUEST_STATUS_SQL = f"""
WITH {_WELL_VALIDATED}
SELECT request_id, status, CASE WHEN status = 200 THEN dq END AS date_query_d FROM s
"""

WELL_LIST_SQL = f"""
WITH {_WELL_VALIDATED}
SELECT s.request_id, w.id_well FROM s, wells w WHERE s.status = 200
"""

_CURRENT = f"""
WITH {_VALIDATED},
ok AS (SELECT request_id, id_well, received_at, ds, de FROM v WHERE status = 200),
pts AS (SELECT request_id, id_well, received_at, ds, unnest(generate_series(0, de - ds)) AS i FROM ok),
days AS (SELECT request_id, id_well, received_at, CAST(ds + CAST(i AS INTEGER) AS DATE) AS date,
                round(100.0 + 2.5 * i, 2) AS prod FROM pts)
"""

FORECAST_TOTALS_SQL = f"""
{_CURRENT},
cur AS (SELECT * FROM days
        QUALIFY row_number() OVER (PARTITION BY id_well, date ORDER BY received_at DESC, request_id DESC) = 1),
j AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, w.asset, w.field, cur.id_well, prod
      FROM cur LEFT JOIN wells w ON w.id_well = cur.id_well)
SELECT 'total' AS level, month, NULL AS asset, NULL AS field, NULL AS id_well,
       count(DISTINCT id_well) AS wells, count(*) AS well_days, sum(prod) AS prod FROM j GROUP BY month
UNION ALL
SELECT 'asset', month, asset, NULL, NULL, count(DISTINCT id_well), count(*), sum(prod) FROM j GROUP BY month, asset
UNION ALL
SELECT 'field', month, asset, field, NULL, count(DISTINCT id_well), count(*), sum(prod) FROM j GROUP BY month, asset, field
UNION ALL
SELECT 'well', month, asset, field, id_well, 1, count(*), sum(prod) FROM j GROUP BY month, asset, field, id_well
"""

FORECAST_VERSIONS_SQL = f"""
{_CURRENT},
one AS (SELECT * FROM days
        QUALIFY row_number() OVER (PARTITION BY id_well, date, received_at ORDER BY request_id DESC) = 1),
changed AS (SELECT * FROM one
            QUALIFY prod IS DISTINCT FROM lag(prod) OVER (PARTITION BY id_well, date ORDER BY received_at))
SELECT id_well, date, prod, request_id, make_timestamp(epoch_us(received_at)) AS valid_from,
       make_timestamp(epoch_us(lead(received_at) OVER (PARTITION BY id_well, date ORDER BY received_at))) AS valid_to
FROM changed
"""

FORECAST_SCENARIOS_SQL = f"""
{_CURRENT},
cur AS (SELECT * FROM days
        QUALIFY row_number() OVER (PARTITION BY id_well, date ORDER BY received_at DESC, request_id DESC) = 1),
b AS (SELECT date, prod, asset, coalesce(lower(trim(status)) = 'shut-in', FALSE) AS shut
      FROM cur LEFT JOIN wells w ON w.id_well = cur.id_well),
s AS (SELECT unnest(['late_start', 'downtime', 'both']) AS scenario),
m AS (SELECT scenario, asset, prod,
             CASE WHEN shut AND scenario <> 'downtime' THEN CAST(date + 30 AS DATE) ELSE date END AS date FROM b, s),
c AS (SELECT scenario, asset, date, CASE WHEN scenario <> 'late_start' AND asset = 'ASSET-05'
               AND date BETWEEN DATE '2026-06-01' AND DATE '2026-06-14' THEN 0 ELSE prod END AS prod FROM m),
u AS (SELECT scenario, asset, CAST(date_trunc('month', date) AS DATE) AS month, prod AS b, 0 AS s FROM b, s
      UNION ALL SELECT scenario, asset, CAST(date_trunc('month', date) AS DATE), 0, prod FROM c)
SELECT scenario, asset, month, sum(b) AS base_prod, sum(s) AS scenario_prod, sum(s) - sum(b) AS change
FROM u GROUP BY scenario, asset, month
"""
