"""Confidence intervals for adherence figures, by drawing each group's patients again and again.

Patients with equal values are drawn together: a group is a table of values and their counts.  Fill-derived MPR is a ratio of two
numbers of days, so that table is bounded by the calendar, however many patients there are.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.operators.fills import ADHERENT_MPR

STATISTICS = ["mean_mpr", "median_mpr", "adherence_rate"]
CELLS = 4_000_000


def _statistics(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mean, median and adherence rate of each row of ``counts``, which says how often each of the sorted values was drawn."""
    size = counts[0].sum()
    upto = counts.cumsum(axis=1)
    middle = [values[(upto > place).argmax(axis=1)] for place in ((size - 1) // 2, size // 2)]
    return np.stack([counts @ values / size, (middle[0] + middle[1]) / 2, 100 * (counts @ (values >= ADHERENT_MPR)) / size])


def adherence_intervals(
    patients: DataFrame, attributes: list[str], resamples: int = 2000, min_patients: int = 100, seed: int = 7
) -> DataFrame:
    """Each statistic of MPR with its 95 % interval, for all patients and for every value of each attribute.

    ``patients`` has one row per patient with MPR.  Groups under ``min_patients`` get no interval.  The draws follow from the seed
    and the group's name and values alone.
    """

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("mpr")
        values, counts = group.mpr.to_numpy(float), group.n.to_numpy(np.int64)
        attribute, value, size = group.attribute.iloc[0], group.value.iloc[0], int(counts.sum())
        out = pd.DataFrame({"attribute": attribute, "value": value, "statistic": STATISTICS, "patients": size})
        out["estimate"] = _statistics(counts[None], values)[:, 0]
        out["low"] = out["high"] = np.nan
        if size >= min_patients:
            rng = np.random.default_rng([seed, crc32(f"{attribute}={value}".encode())])
            step = max(1, CELLS // len(values))
            drawn = [
                _statistics(rng.multinomial(size, counts / size, min(step, resamples - k)), values) for k in range(0, resamples, step)
            ]
            out["low"], out["high"] = np.quantile(np.concatenate(drawn, axis=1), [0.025, 0.975], axis=1)
        return out

    groups = [F.struct(F.lit("all").alias("attribute"), F.lit("").alias("value"))]
    groups += [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]
    long = patients.select(F.col("MPR").alias("mpr"), F.explode(F.array(*groups)).alias("g")).where("g.value is not null")
    counts = long.groupBy("g.attribute", "g.value", "mpr").agg(F.count(F.lit(1)).alias("n"))
    schema = "attribute string, value string, statistic string, patients long, estimate double, low double, high double"
    found = counts.groupBy("attribute", "value").applyInPandas(draw, schema)
    return found.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("low", "high")})
