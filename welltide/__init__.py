"""welltide: PySpark jobs for well production forecasts and the monitoring of the forecast service.

The package turns tables of forecast requests into daily production forecasts, turns request logs
into counters and latency histograms, evaluates rates, quantiles, uptime and host utilisation over
labelled metric samples, and evaluates alert rules into alert-state and notification tables.

Layout:
    sources    readers and writers: tables, metric text, the sample store
    functions  column expressions: strict dates, quantiles, bands, number formatting
    operators  DataFrame -> DataFrame building blocks
    plans      composed jobs: KPIs, alert rules, dashboards, batch jobs over a table folder
    streaming  Structured Streaming versions of the forecast, metrics and alert jobs
"""

__version__ = "0.1.0"
