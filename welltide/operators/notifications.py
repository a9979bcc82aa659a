"""Alert routing, notification timelines and the outbox of notification messages.

Routing assigns each alert the first matching notification route. Alerts of one route, alert name
and component form a group. A group starts when one of its alerts fires while it has none,
flushes one ``group_wait`` later and then every ``group_interval``, and ends after a flush at
which none of its alerts is unresolved. A flush notifies ``firing`` if an alert fired since the
previous flush, else ``resolved`` if a notified alert resolved since then, else ``repeat`` once
``repeat_interval`` has passed since the last notification.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions.timegrid import US, micros


@dataclass(frozen=True)
class Route:
    """A notification route: label matchers (ANDed) and its receiver and timers, in seconds."""

    route: int
    matchers: tuple[tuple[str, str], ...]
    receiver: str
    group_wait_s: int
    repeat_interval_s: int
    group_interval_s: int = 300


# The notification policy, in matching order; the last entry is the default route.
ROUTES = (
    Route(1, (("severity", "critical"),), "email-ops", 0, 3600),
    Route(2, (("component", "host"),), "webhook-demo", 30, 7200),
    Route(3, (("component", "prometheus"),), "webhook-demo", 60, 7200),
    Route(0, (), "webhook-demo", 10, 14400),
)

GROUP = ["route", "alertname", "component"]
# Notifications are bounded by groups x flushes of the evaluated span; checked before broadcast.
DIGEST_BUCKETS = 32


def _route_struct(r: Route) -> Column:
    return F.struct(F.lit(r.route).alias("route"), F.lit(r.receiver).alias("receiver"),
                    F.lit(r.group_wait_s).alias("group_wait_s"),
                    F.lit(r.group_interval_s).alias("group_interval_s"),
                    F.lit(r.repeat_interval_s).alias("repeat_interval_s"))


def route_alerts(alerts: DataFrame, routes: tuple[Route, ...] = ROUTES) -> DataFrame:
    """Adds ``route``, ``receiver``, ``group_wait_s``, ``group_interval_s``, ``repeat_interval_s``
    of the first route whose matchers all hold (exact, case-sensitive), else the default."""
    chain = None
    default = None
    for r in routes:
        if not r.matchers:
            default = _route_struct(r)
            continue
        cond = F.lit(True)
        for name, value in r.matchers:
            cond = cond & (F.col(name) == F.lit(value))
        cond = F.coalesce(cond, F.lit(False))
        chain = F.when(cond, _route_struct(r)) if chain is None else chain.when(cond,
                                                                               _route_struct(r))
    picked = chain.otherwise(default) if chain is not None else default
    return alerts.withColumn("_route", picked).select(
        *alerts.columns, *[F.col(f"_route.{f}").alias(f) for f in
                           ("route", "receiver", "group_wait_s", "group_interval_s",
                            "repeat_interval_s")])


def alert_runs(routed: DataFrame) -> DataFrame:
    """One row per alert that fired: a run of ``(rule, job, instance)`` from ``active_at``.

    Returns the group columns, timers, ``rule``, ``job``, ``instance``, ``active_at``,
    ``fired_at``, ``resolved_at`` (NULL while unresolved) and ``value`` at the first firing row.
    """
    firing = F.col("state") == "firing"
    return (routed.groupBy(*GROUP, "receiver", "group_wait_s", "group_interval_s",
                           "repeat_interval_s", "rule", "job", "instance", "active_at")
            .agg(F.min(F.when(firing, F.col("eval_ts"))).alias("fired_at"),
                 F.min(F.when(F.col("state") == "resolved", F.col("eval_ts"))).alias("resolved_at"),
                 F.min_by(F.col("value"), F.when(firing, F.col("eval_ts"))).alias("value"))
            .where(F.col("fired_at").isNotNull()))


TIMELINE_SCHEMA = ("receiver string, alertname string, component string, route int, "
                   "notify_us long, kind string")


def _timeline(pdf: pd.DataFrame) -> pd.DataFrame:
    """Flush schedule of one group, from its per-time counts of fired and resolved alerts."""
    pdf = pdf.sort_values("us")
    first = pdf.iloc[0]
    wait = int(first["group_wait_s"]) * US
    interval = int(first["group_interval_s"]) * US
    repeat = int(first["repeat_interval_s"]) * US
    horizon = int(pdf["horizon_us"].max())
    times = pdf["us"].to_numpy()
    fires = pdf["fires"].to_numpy()
    resolves = pdf["resolves"].to_numpy()
    out = []
    i, n = 0, len(times)
    unresolved = 0
    while i < n:
        while i < n and fires[i] == 0:
            unresolved -= int(resolves[i])
            i += 1
        if i >= n:
            break
        flush = int(times[i]) + wait
        last = None
        while True:
            fired = resolved = 0
            while i < n and times[i] <= flush:
                fired += int(fires[i])
                resolved += int(resolves[i])
                i += 1
            unresolved += fired - resolved
            kind = None
            if fired > 0 or last is None:
                kind = "firing"
            elif resolved > 0:
                kind = "resolved"
            elif flush - last >= repeat:
                kind = "repeat"
            if kind is not None:
                out.append((flush, kind))
                last = flush
            if unresolved <= 0:
                unresolved = 0
                break
            flush += interval
            if flush > horizon and i >= n:
                break
        if i >= n:
            break
    return pd.DataFrame({
        "receiver": first["receiver"], "alertname": first["alertname"],
        "component": first["component"], "route": int(first["route"]),
        "notify_us": [t for t, _ in out], "kind": [k for _, k in out]},
        columns=["receiver", "alertname", "component", "route", "notify_us", "kind"])


def notification_timeline(routed: DataFrame, horizon_us: Column) -> DataFrame:
    """When each alert group notifies, and of what kind, up to the end of the history.

    The alert rows are first reduced, with partial aggregates, to one row per group and time at
    which alerts fired or resolved. A group's input is therefore bounded by the number of
    evaluation times, whatever the number of alerts, and only that flush schedule, which depends
    on the previous notification, runs in a grouped pandas function. Flushes stop at
    ``horizon_us`` for groups still unresolved there.

    Returns ``receiver``, ``alertname``, ``component``, ``route``, ``notify_ts``, ``kind``.
    """
    runs = alert_runs(routed)
    keys = GROUP + ["receiver", "group_wait_s", "group_interval_s", "repeat_interval_s"]
    fired = runs.select(*keys, micros("fired_at").alias("us"), F.lit(1).alias("fires"),
                        F.lit(0).alias("resolves"))
    resolved = runs.where(F.col("resolved_at").isNotNull()).select(
        *keys, micros("resolved_at").alias("us"), F.lit(0).alias("fires"),
        F.lit(1).alias("resolves"))
    events = (fired.unionByName(resolved).groupBy(*keys, "us")
              .agg(F.sum("fires").alias("fires"), F.sum("resolves").alias("resolves"))
              .withColumn("horizon_us", horizon_us))
    # Ship this module's code with the function, so Python workers need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    timeline = events.groupBy(*GROUP).applyInPandas(_timeline, TIMELINE_SCHEMA)
    return timeline.select("receiver", "alertname", "component", "route",
                           F.timestamp_micros(F.col("notify_us")).alias("notify_ts"), "kind")


def notification_digest(timeline: DataFrame, runs: DataFrame, description: str = "description"
                        ) -> DataFrame:
    """One outbox message per notification: title is the alert name, text lists, one per line in
    instance order, the descriptions of the group's alerts that are firing at the notification
    or resolved since the group's previous notification.

    There are few groups and a group can hold a large part of all alerts, so alerts are also dealt
    into buckets by instance, and each notification meets every bucket. A notification always has
    an alert, so no message is lost.
    """
    w = Window.partitionBy(*GROUP).orderBy("notify_ts")
    notes = timeline.withColumn("_prev", F.lag("notify_ts").over(w))
    notes = notes.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(DIGEST_BUCKETS - 1)))).alias("n")
    r = runs.select(*[F.col(g).alias(f"_a_{g}") for g in GROUP], "instance", "rule", "job",
                    "fired_at", "resolved_at", F.col(description).alias("_desc"),
                    F.pmod(F.hash("instance"), F.lit(DIGEST_BUCKETS)).alias("_a_bucket")).alias("a")
    n, a = (lambda c: F.col(f"n.{c}")), (lambda c: F.col(f"a.{c}"))
    cond = ((n("route") == a("_a_route")) & (n("alertname") == a("_a_alertname"))
            & (n("component") == a("_a_component")) & (n("_bucket") == a("_a_bucket"))
            & (a("fired_at") <= n("notify_ts"))
            & (a("resolved_at").isNull() | n("_prev").isNull()
               | (a("resolved_at") > n("_prev"))))
    joined = notes.join(r, cond).select(
        n("receiver").alias("receiver"), n("alertname").alias("alertname"),
        n("component").alias("component"), n("route").alias("route"),
        n("notify_ts").alias("notify_ts"), n("kind").alias("kind"), a("instance").alias("instance"),
        a("rule").alias("rule"), a("job").alias("job"), a("_desc").alias("_desc"))
    lines = F.array_sort(F.collect_list(F.when(F.col("_desc").isNotNull(), F.struct(
        F.col("instance"), F.col("rule"), F.col("job"), F.col("_desc")))))
    return (joined.groupBy("receiver", "alertname", "component", "route", "notify_ts", "kind")
            .agg(lines.alias("_lines"))
            .select("receiver", "alertname", "component", "notify_ts", "kind",
                    F.col("alertname").alias("title"),
                    F.array_join(F.transform("_lines", lambda x: F.concat(x.getField("_desc"),
                                                                          F.lit("\n"))), "")
                    .alias("text")))
