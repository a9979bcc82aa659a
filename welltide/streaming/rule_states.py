"""All alert rules over a stream of samples, kept in one alert-state history.

Every micro-batch is added to the stored samples, and the rules are then evaluated up to ``delay``
before the latest of them, from where they were evaluated last. The history itself is the state: runs
that were open go on, also after a restart, and silence is noticed because evaluation times pass
whether samples arrive or not. A batch that is delivered again replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.operators.series import SERIES_LABELS
from welltide.plans import rules
from welltide.plans.alert_history import evaluate_into
from welltide.sources.store import apply_retention, merge_into_store, path_exists, read_store


def evaluate_stored(spark, out: str, delay_s: float = 0) -> None:
    """Evaluate all rules over the samples stored in ``out``, up to ``delay_s`` before the latest."""
    samples = read_store(spark, f"{out}/samples")
    latest_us = samples.select(F.max(F.unix_micros("ts"))).first()[0]
    end = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=latest_us) - dt.timedelta(seconds=delay_s)
    evaluate_into(samples, out, list(rules.RULES_BY_NAME), end=end)


def stream_rule_states(samples: DataFrame, out: str, checkpoint: str, delay_s: float = 60,
                       keep_days: int = 15, available_now: bool = True):
    """Keep the alert-state history in ``out`` up to date with a stream of ``samples``.

    Samples may arrive up to ``delay_s`` out of order. With ``available_now`` the stream ends with its
    input, and the remaining times up to the latest sample are evaluated too.
    """
    def take(batch: DataFrame, _: int) -> None:
        if batch.isEmpty():
            return
        merge_into_store(batch.sparkSession, batch, f"{out}/samples", [*SERIES_LABELS, "ts"])
        evaluate_stored(batch.sparkSession, out, delay_s)
        apply_retention(batch.sparkSession, f"{out}/samples", keep_days=keep_days)

    writer = samples.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if path_exists(samples.sparkSession, f"{out}/samples"):
            evaluate_stored(samples.sparkSession, out)
    return query
