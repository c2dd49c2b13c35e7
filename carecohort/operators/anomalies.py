"""Score how unusual each patient's combination of measures is, with an isolation forest.

Random splits set an unusual patient apart after few steps.  Trees are grown on the driver from a bounded random sample; all
patients are then scored in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PATIENTS = 50_000


def _usual_path(m: np.ndarray) -> np.ndarray:
    """Mean number of splits that set one of m patients apart."""
    m = np.asarray(m, float)
    long = 2 * (np.log(np.maximum(m - 1, 1)) + 0.5772) - 2 * (m - 1) / np.maximum(m, 1)
    return np.where(m > 2, long, np.where(m == 2, 1.0, 0.0))


def grow_tree(points: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measure and threshold of every inner node, and the path length at every leaf; node k's children are 2k + 1 and 2k + 2.

    A node that can't be split passes everything to its left.
    """
    nodes = 2**depth - 1
    measure, threshold = np.zeros(nodes, np.int64), np.full(nodes, np.inf)
    members, steps = {0: points}, {0: 0}
    for node in range(nodes):
        own = members.pop(node)
        low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
        varying = np.flatnonzero(high > low)
        left = np.ones(len(own), bool)
        if len(varying):
            measure[node] = rng.choice(varying)
            threshold[node] = rng.uniform(low[measure[node]], high[measure[node]])
            left = own[:, measure[node]] < threshold[node]
        for child, part in ((2 * node + 1, own[left]), (2 * node + 2, own[~left])):
            members[child], steps[child] = part, steps[node] + bool(len(varying))
    leaves = range(nodes, 2 * nodes + 1)
    return measure, threshold, np.array([steps[k] for k in leaves]) + _usual_path([len(members[k]) for k in leaves])


def anomaly_scores(
    patients: DataFrame, measures: list[str], trees: int = 200, tree_patients: int = 256, depth: int = 8, seed: int = 11
) -> DataFrame:
    """Add ``anomaly_score``: 2 to the power of minus the mean path over the usual one; null for a lone patient.

    Nulls count as the measure's median, and a measure without values is left out.
    """
    found = patients.agg(F.count(F.lit(1)), *[F.median(F.col(m).cast("double")) for m in measures]).first()
    total, medians = found[0], {m: v for m, v in zip(measures, found[1:]) if v is not None}
    if total < 2 or not medians:
        return patients.withColumn("anomaly_score", F.lit(None if total < 2 else 0.5).cast("double"))
    filled = [F.coalesce(F.col(m).cast("double"), F.lit(v)).alias(m) for m, v in medians.items()]
    # Rows are drawn by a hash of the whole row, so the sample has one size whatever the table's.
    drawn = patients.where(F.abs(F.xxhash64(F.lit(seed), *patients.columns) % 1_000_000) < 1_000_000 * SAMPLE_PATIENTS / total)
    sample = drawn.select(filled).toPandas().to_numpy(float)
    rng = np.random.default_rng(seed)
    sample = sample[np.lexsort(sample.T)]
    size = min(tree_patients, len(sample))
    forest = [grow_tree(sample[rng.choice(len(sample), size, replace=False)], depth, rng) for _ in range(trees)]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch[list(medians)].to_numpy(float)
            rows, path = np.arange(len(points)), np.zeros(len(points))
            for measure, threshold, lengths in forest:
                node = np.zeros(len(points), np.int64)
                for _ in range(depth):
                    node = 2 * node + 2 - (points[rows, measure[node]] < threshold[node])
                path += lengths[node - len(measure)]
            yield batch[["row"]].assign(anomaly_score=2 ** (-path / trees / _usual_path(size)))

    # Patients alike in all measures are scored once.
    named = F.struct(*filled).alias("row")
    alike = patients.select(*filled).distinct().select("*", named)
    row_type = alike.schema["row"].dataType.simpleString()
    scored = alike.mapInPandas(score, f"row {row_type}, anomaly_score double")
    return patients.withColumn("row", F.struct(*filled)).join(scored, "row").select(*patients.columns, "anomaly_score")
