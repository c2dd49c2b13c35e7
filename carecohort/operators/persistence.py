"""How long patients stay on treatment, with those still on it counted as long as they were seen.

A patient stops on the last day of a long enough run of days without supply.  Survival is the Kaplan-Meier share still on
treatment; the log-rank statistic tells whether groups differ.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_on_treatment(valid: DataFrame, as_of: dt.date, stop_after: int = 180) -> DataFrame:
    """Per patient covered before ``as_of``: days on treatment, and whether they stopped or were still on it.

    A fill covers ``Days_Supplied`` days from its own.  A patient stops on the ``stop_after``-th uncovered day in a row.  Nobody can
    stop between two fills fewer than ``stop_after`` days apart, so fills fold into one row per patient and stretch of so many days.
    """
    start = F.to_date("fill_time")
    spans = valid.select("Patient_ID", start.alias("start"), F.date_add(start, F.col("Days_Supplied").cast("int") - 1).alias("last"))
    # A condition inside the aggregates: as a filter, it would have every fill's date parsed once more.
    observed = F.col("start") < F.lit(as_of)
    stretches = spans.groupBy("Patient_ID", F.floor(F.unix_date("start") / stop_after).alias("stretch")).agg(
        F.min(F.when(observed, F.col("start"))).alias("start"), F.max(F.when(observed, F.col("last"))).alias("last")
    )
    own = Window.partitionBy("Patient_ID").orderBy("start")
    covered = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, 0))
    seen = stretches.where(F.col("start").isNotNull()).select(
        "Patient_ID", "start", F.date_add(covered, stop_after).alias("stop"), F.lead("start").over(own).alias("next")
    )
    # The run counts only if it ended before the next fill and before the end of observation.
    ended = (F.col("stop") < F.lit(as_of)) & (F.col("next").isNull() | (F.col("stop") < F.col("next")))
    lives = seen.groupBy("Patient_ID").agg(F.min("start").alias("first"), F.min(F.when(ended, F.col("stop"))).alias("stop"))
    return lives.select(
        "Patient_ID",
        F.date_diff(F.coalesce("stop", F.lit(as_of)), "first").cast("long").alias("days"),
        F.col("stop").isNotNull().alias("stopped"),
    )


def survival_curves(lives: DataFrame, group: str) -> DataFrame:
    """Per group and distinct number of days: patients at risk, stopped and censored, and the share still on treatment after them."""
    counts = lives.groupBy(group, "days").agg(F.count_if("stopped").alias("stopped"), F.count_if(~F.col("stopped")).alias("censored"))
    by_days = Window.partitionBy(group).orderBy("days")
    at_risk = F.sum(F.col("stopped") + F.col("censored")).over(by_days.rowsBetween(0, Window.unboundedFollowing))
    stays = 1 - F.col("stopped") / F.col("at_risk")
    survival = F.product(stays).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("at_risk", at_risk).select(group, "days", "at_risk", "stopped", "censored", survival.alias("survival"))


def logrank_chi2(curves: pd.DataFrame, group: str) -> float | None:
    """Log-rank statistic over all groups that still have patients when the first one stops.

    ``curves`` has one row per group and day, so its size follows the groups and the calendar, not the patients.
    """
    stopped = curves.pivot_table(index="days", columns=group, values="stopped", aggfunc="sum", fill_value=0)
    left = curves.pivot_table(index="days", columns=group, values="at_risk", aggfunc="sum").bfill().fillna(0)
    events = stopped.index[stopped.sum(axis=1) > 0]
    if not len(events):
        return None
    compared = left.columns[left.loc[events[0]] > 0]
    d, n = stopped.loc[events, compared].to_numpy(float), left.loc[events, compared].to_numpy(float)
    all_d, all_n = d.sum(axis=1), n.sum(axis=1)
    share = n / all_n[:, None]
    spread = all_d * (all_n - all_d) / np.maximum(all_n - 1, 1)
    surplus = (d - all_d[:, None] * share).sum(axis=0)
    variance = np.diag(spread @ share) - (share * spread[:, None]).T @ share
    if len(compared) < 2 or not np.trace(variance) > 1e-12:
        return None
    return float(surplus @ np.linalg.pinv(variance, hermitian=True) @ surplus)


def treatment_persistence(lives: DataFrame, group: str) -> DataFrame:
    """Survival curves of each group with the log-rank statistic on every row; ``lives`` has the group beside days and stopped."""
    curves = survival_curves(lives, group)
    chi2 = logrank_chi2(curves.select(group, "days", "at_risk", "stopped").toPandas(), group)
    return curves.withColumn("logrank_chi2", F.lit(chi2).cast("double"))
