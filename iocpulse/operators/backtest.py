"""Alerts under many trend and cooldown settings, from one pass over the hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iocpulse.functions.trend import INCREASING, cooldown_fold, trend_state

SIZES, TOLERANCES, COOLDOWNS = (3, 5, 10), (1, 10, 50), (6, 24, 72)


def alert_backtest(counts: DataFrame, verdicts: DataFrame, sizes=SIZES, tolerances=TOLERANCES, cooldowns=COOLDOWNS) -> DataFrame:
    """Per setting: its alerts, and how many of their tokens are judged malicious or benign.

    `sizes` are trend windows in counts, `tolerances` percent and `cooldowns`
    hours.  Each count is labelled under every size and tolerance by windows
    that share one sort.  Each token's rising hours are then gathered once (at
    most one per hour of history) and every setting's cooldown runs over them,
    so the number of settings adds no shuffle.  Settings without an alert are
    listed with zeros.
    """
    rules = [(size, tolerance) for size in sorted(set(sizes)) for tolerance in sorted(set(tolerances))]
    settings = [(size, tolerance, hours, at) for at, (size, tolerance) in enumerate(rules) for hours in sorted(set(cooldowns))]
    order = Window.partitionBy("token").orderBy("window_end")

    def rises(size: int, tolerance: float):
        last = order.rowsBetween(1 - size, Window.currentRow)
        return trend_state(F.sum("cnt").over(last), F.count("*").over(last), F.col("cnt"), tolerance / 100) == INCREASING

    hours = counts.select("token", F.unix_seconds("window_end").alias("t"), F.array(*[rises(*rule) for rule in rules]).alias("rising"))
    tokens = (hours.where(F.exists("rising", lambda r: r)).groupBy("token")
              .agg(F.array_sort(F.collect_list(F.struct("t", "rising"))).alias("hours")))

    def alerts(setting):
        rising = F.filter("hours", lambda h: F.get(h["rising"], setting["rule"]))
        events = F.transform(rising, lambda h: F.struct(h["t"].alias("t"), F.lit(False).alias("prior")))
        passed = cooldown_fold(events, setting["cooldown_hours"].cast("bigint") * 3600)
        return F.struct(*[setting[c].alias(c) for c in ("size", "tolerance_pct", "cooldown_hours")],
                        F.size(passed).cast("bigint").alias("n"))

    listed = F.array(*[F.struct(*[F.lit(v).cast("int").alias(c) for v, c in zip(s, ("size", "tolerance_pct", "cooldown_hours", "rule"))])
                       for s in settings])
    found = tokens.select("token", F.inline(F.transform(listed, alerts)))
    judged = found.join(verdicts.select("token", "verdict"), "token", "left")
    keys = ["size", "tolerance_pct", "cooldown_hours"]
    of = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0)).alias(verdict)
    totals = judged.groupBy(*keys).agg(F.sum("n").alias("alerts"), of("malicious"), of("benign"))
    every = counts.sparkSession.createDataFrame([s[:3] for s in settings], "size int, tolerance_pct int, cooldown_hours int")
    return every.join(totals, keys, "left").fillna(0, ["alerts", "malicious", "benign"])
