"""The trend rule and the alert cooldown fold, as column expressions.

Trend rule, computed in 32-bit float with rounding after every step:

    entries = 1             -> INCREASING
    mean   = total / entries
    change = (last_cnt - mean) / mean
    |change| < tolerance    -> NO_CHANGE   (strict)
    change > 0              -> INCREASING
    otherwise               -> DECREASING

Spark widens float arithmetic to double, so each intermediate result is cast
back to float; rounding a double result of one float operation to float gives
the correctly rounded float result, so this equals true float32 arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INCREASING = "INCREASING"
DECREASING = "DECREASING"
NO_CHANGE = "NO_CHANGE"
STATES = (INCREASING, DECREASING, NO_CHANGE)


def _f32(c: Column) -> Column:
    return c.cast("float")


def trend_state(total: Column, entries: Column, last_cnt: Column, tolerance: float = 0.01) -> Column:
    mean = _f32(_f32(total) / _f32(entries))
    diff = _f32(_f32(last_cnt) - mean)
    change = _f32(diff / mean)
    tol = F.lit(tolerance).cast("float")
    return (
        F.when(entries == 1, F.lit(INCREASING))
        .when(F.abs(change) < tol, F.lit(NO_CHANGE))
        .when(change > 0, F.lit(INCREASING))
        .otherwise(F.lit(DECREASING))
    )


def cooldown_fold(events: Column, cooldown_seconds: int | Column | None) -> Column:
    """Greedy cooldown over one token's events, sorted by time.

    `events` is an array of structs ``(t bigint seconds, prior boolean)``
    sorted ascending.  A prior event (an alert already sent) always counts as
    an alert and restarts the cooldown.  Any other event is an alert when no
    alert came before, or when it is at least `cooldown_seconds` after the
    latest alert; suppressed events do not extend the cooldown.  With
    `cooldown_seconds` None only the first event can pass.  Returns the array
    of times of the new (non-prior) alerts.
    """
    init = F.struct(
        F.lit(None).cast("bigint").alias("last"),
        F.array().cast("array<bigint>").alias("alerts"),
    )

    def step(acc: Column, e: Column) -> Column:
        if cooldown_seconds is None:
            open_ = acc["last"].isNull()
        else:
            open_ = acc["last"].isNull() | (e["t"] >= acc["last"] + F.lit(cooldown_seconds))
        passes = ~e["prior"] & open_
        new_last = F.when(e["prior"] | passes, e["t"]).otherwise(acc["last"])
        new_alerts = F.when(passes, F.concat(acc["alerts"], F.array(e["t"]))).otherwise(acc["alerts"])
        return F.struct(new_last.alias("last"), new_alerts.alias("alerts"))

    return F.aggregate(events, init, step, lambda acc: acc["alerts"])
