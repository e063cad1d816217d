"""How fast producers publish: changes of their rate, and quantiles of the gaps between records."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.operators.liveness import IDLE_AFTER
from feedkeeper.operators.ordered import span_of

RATE_CHANGES = ("host string, load_day string, seq long, changed_at timestamp, rate_before double, rate_after double")


def equal_gap_runs(ages: DataFrame) -> DataFrame:
    """Consecutive records of a host with equal gaps as one row: ``records``, their ``seconds``, and where they start.

    Runs end at fixed spans of time, so that a busy host is spread over many tasks.
    """
    order = ["published_at", "seq"]
    spans = ages.withColumn("_span", span_of(F.col("published_at")))
    of = ["host", "load_day", "_span"]
    in_span = Window.partitionBy(*of).orderBy(*order)
    starts = ~F.col("gap_seconds").eqNullSafe(F.lag("gap_seconds").over(in_span))
    runs = spans.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(in_span))
    return runs.groupBy(*of, "_run").agg(
        F.count("*").alias("records"), F.sum("gap_seconds").alias("seconds"),
        F.min(F.struct(*order)).alias("_first")).select("host", "load_day", "_first.*", "records", "seconds")


def cheapest_cuts(records: np.ndarray, seconds: np.ndarray, per_cut: float) -> list[int]:
    """Where to cut a sequence so that all stretches and cuts together cost least.

    Of the places where the last stretch up to here may begin, one that is dearer
    than the best whole division up to here can never win again and is dropped.
    """
    rows, time = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (records, seconds))
    best, last = np.zeros(len(rows)), np.zeros(len(rows), int)
    best[0], begins = -per_cut, np.zeros(1, int)
    for end in range(1, len(rows)):
        m, s = rows[end] - rows[begins], time[end] - time[begins]
        costs = best[begins] - 2 * s * np.log(np.where(s > 0, s, m) / m)
        cheapest = costs.argmin()
        best[end], last[end] = costs[cheapest] + per_cut, begins[cheapest]
        begins = np.append(begins[costs <= best[end] + 1e-9 * abs(best[end])], end)
    cuts, place = [], last[-1]
    while place:
        cuts.append(int(place))
        place = last[place]
    return cuts[::-1]


def rate_changes(ages: DataFrame, idle_after: int = IDLE_AFTER) -> DataFrame:
    """Each moment at which a host's publish rate changed, with the rates before and after.

    ``ages`` has the seconds to each record's next one; gaps over ``idle_after``
    are stalls and left out. A stretch at one rate costs what its gaps are unlikely
    to be under that rate, and each change costs three times the logarithm of the
    host's records. The changes returned have the least total cost, found exactly.

    A cheapest cut never parts equal gaps that follow each other, so each host is
    worked on as runs of equal gaps. Since gaps are whole seconds, there are at most
    about two runs a second of the host's life, however many records it sends.
    """
    def cut(host: pd.DataFrame) -> pd.DataFrame:
        host = host.sort_values(["load_day", "published_at", "seq"], ignore_index=True)
        records, seconds = host["records"].to_numpy(), host["seconds"].to_numpy()
        cuts = cheapest_cuts(records, seconds, 3 * np.log(records.sum()))
        bounds = [0, *cuts]
        m, s = (np.add.reduceat(x, bounds).astype(float) for x in (records, seconds))
        rates = [a / b if b else None for a, b in zip(m, s)]
        changes = host.loc[cuts, ["host", "load_day", "seq", "published_at"]].rename(columns={"published_at": "changed_at"})
        return changes.assign(rate_before=pd.Series(rates[:-1], changes.index, float), rate_after=pd.Series(rates[1:], changes.index, float))

    runs = equal_gap_runs(ages.where(F.col("gap_seconds") <= idle_after))
    # Pandas has NaN for a missing rate.
    return runs.groupBy("host").applyInPandas(cut, RATE_CHANGES).replace(float("nan"), None, ["rate_before", "rate_after"])


def daily_gap_counts(ages: DataFrame) -> DataFrame:
    """One row per host and day: how often each gap occurred, as ``gaps`` of (seconds, times).

    A day's different gaps add up to no more than the time its records span, so
    there are only a few hundred of them, however many records there are.
    """
    counts = ages.where("gap_seconds is not null").groupBy("host", "load_day", "gap_seconds").agg(F.count("*").alias("times"))
    return counts.groupBy("host", "load_day").agg(F.collect_list(F.struct(F.col("gap_seconds").alias("seconds"), "times")).alias("gaps"))


def gap_quantiles(daily: DataFrame) -> DataFrame:
    """Number, median and 99th percentile of the gaps per host by day, week (from Monday) and month, from ``daily_gap_counts``.

    A quantile q is the smallest gap that at least a share q of all gaps doesn't exceed.
    """
    day = F.to_date("load_day", "yyyyMMdd")
    periods = F.array(*[F.struct(F.lit(period).alias("period"), F.trunc(day, period).alias("start") if period != "day" else day.alias("start"))
                        for period in ("day", "week", "month")])
    counts = (daily.select("host", F.explode(periods).alias("of"), "gaps").select("host", "of.*", F.inline("gaps"))
              .groupBy("host", "period", "start", "seconds").agg(F.sum("times").alias("times")))
    of = Window.partitionBy("host", "period", "start")
    upto = counts.withColumn("upto", F.sum("times").over(of.orderBy("seconds"))).withColumn("gaps", F.sum("times").over(of))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("gaps") * percent, F.col("seconds")))

    return upto.groupBy("host", "period", "start", "gaps").agg(quantile(50).alias("median"), quantile(99).alias("p99"))
