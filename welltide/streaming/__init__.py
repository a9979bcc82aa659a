"""Structured Streaming versions of the forecast, request-metrics, KPI and alert jobs.

Every stream saves its progress in a checkpoint folder and writes through an exactly-once sink
(the parquet file sink, or ``foreachBatch`` writes keyed by batch id), so a stopped job resumes
where it stopped without losing or repeating output. Event-time jobs use a watermark; windows
and alert states are emitted once the watermark passes them, so the last ones close when a later
event moves the watermark on. Filters that do not involve the event time run before the
watermark, so such a heartbeat must be a row the job reads: a metrics-endpoint scrape in the
request log, an ``up`` sample in the samples.
"""
