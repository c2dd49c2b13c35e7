"""Conditions that patients have together, as association rules."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_CONDITION = ["", "None", "None Listed"]


def patient_conditions(patients: DataFrame) -> DataFrame:
    """Each patient's conditions from their disease and comorbidities, without repeats."""
    pieces = F.split(F.concat_ws(";", "Disease_Type", "Comorbidities"), ";")
    conditions = F.array_distinct(F.transform(pieces, lambda x: F.btrim(x, F.lit(" "))))
    return patients.select(F.filter(conditions, lambda x: ~x.isin(NO_CONDITION)).alias("conditions"))


def comorbidity_patterns(patients: DataFrame, min_share: float = 0.001, min_patients: int = 10) -> DataFrame:
    """One row per set of conditions that enough patients share, and each of its conditions as the consequent of the others.

    Sets are found by FP-growth over the whole table: patients with equal conditions are counted together, and each task grows
    the sets that end in its own conditions.
    """
    conditions = patient_conditions(patients).persist()
    try:
        total = conditions.count()
        # Half a patient less than the bound, so that rounding can't shift it.
        least = max(math.ceil(min_share * total - 1e-9), min_patients, 1) - 0.5
        model = FPGrowth(itemsCol="conditions", minSupport=min(1.0, least / max(total, 1)), minConfidence=0.0).fit(conditions)
        rules = model.associationRules
    finally:
        conditions.unpersist()
    return rules.where(F.col("support") * total >= least).select(
        F.array_join(F.array_sort("antecedent"), "; ").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("patients"),
        "support",
        "confidence",
        "lift",
    )
