"""Which physicians are central to the network of shared patients: weighted PageRank over patients and physicians.

Patients link to physicians only, so a round goes from physicians to patients and back.  Pairs of physicians are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.session import new_output_dir
from carecohort.sources.tables import write_and_reload

DAMPING = 0.85
ROUNDS_A_WRITE = 4
# Scores of so many physicians (a few dozen bytes each) are sent to every executor, so that links stay where they are.
FEW_PHYSICIANS = 1_000_000


def _with_shares(links: DataFrame) -> DataFrame:
    """Add to each link which share of its patient's fills, and of its physician's, it stands for."""
    for side in ("Patient_ID", "Physician_ID"):
        totals = links.groupBy(side).agg(F.sum("fills").alias("_all"), F.count(F.lit(1)).alias(f"links_of_{side}"))
        links = links.join(totals, side).withColumn(f"share_of_{side}", F.col("fills") / F.col("_all")).drop("_all")
    return links


def provider_network(fills: DataFrame, error: float = 2e-4) -> DataFrame:
    """Per physician: patients, those shared with other physicians, fills, and the weighted PageRank among all nodes.

    ``fills`` has Patient_ID and Physician_ID.  Rounds go on until no score can be off by more than the relative ``error``.
    """
    spark = fills.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        return write_and_reload(spark, df, new_output_dir(spark, name))

    # Even a patient with very many fills has no more links than there are physicians.
    counted = fills.groupBy("Patient_ID", "Physician_ID").agg(F.count(F.lit(1)).alias("fills"))
    links = keep(_with_shares(keep(counted, "provider_fills")), "provider_links")
    shared = F.count_if(F.col("links_of_Patient_ID") > 1)
    figures = links.groupBy("Physician_ID").agg(F.count(F.lit(1)).alias("patients"), shared.alias("shared_patients"), F.sum("fills").alias("fills"))
    figures = keep(figures, "provider_figures")
    physicians, all_fills = figures.agg(F.count(F.lit(1)), F.sum("fills")).first()
    if not physicians:
        return figures.withColumn("score", F.lit(None).cast("double"))
    restart = (1 - DAMPING) / (physicians + links.select("Patient_ID").distinct().count())
    # Links stay parted and sorted by patient over all rounds; only physicians' scores move.
    parted = links.select("Patient_ID", "Physician_ID", "share_of_Patient_ID", "share_of_Physician_ID").repartition("Patient_ID")
    parted = parted.sortWithinPartitions("Patient_ID").persist()
    own = Window.partitionBy("Patient_ID")

    def surplus(scores: DataFrame) -> DataFrame:
        """Add what a round from physicians to patients and back would change in each score."""
        patient = restart + DAMPING * F.sum(F.col("score") * F.col("share_of_Physician_ID")).over(own)
        given = parted.join(F.broadcast(scores) if physicians <= FEW_PHYSICIANS else scores, "Physician_ID").withColumn("_patient", patient)
        back = restart + DAMPING * F.sum(F.col("_patient") * F.col("share_of_Patient_ID"))
        # Every link carries its physician's last values along, so a round refers to the one before it only once.
        rounds = given.groupBy("Physician_ID").agg(F.first("score").alias("score"), F.first("step").alias("step"), back.alias("_new"))
        return rounds.select("Physician_ID", "score", "step", (F.col("_new") - F.col("score")).alias("surplus"))

    # Without restarts, scores would be in proportion to fills: a start close to the solution.
    scores = figures.select("Physician_ID", (F.col("fills") / (2 * all_fills)).alias("score"), F.lit(0.0).alias("step"))
    # A round shrinks errors by 0 to DAMPING squared.  Chebyshev's steps for that range need a third of the rounds.
    shrink = DAMPING**2
    middle, half = 1 - shrink / 2, shrink / 2
    weight, off = None, 1.0
    try:
        while off > error * (1 - shrink):
            for _ in range(ROUNDS_A_WRITE):
                after = half / middle if weight is None else 1 / (2 * middle / half - weight)
                kept, new = (0.0, 1 / middle) if weight is None else (after * weight, 2 * after / half)
                step = kept * F.col("step") + new * F.col("surplus")
                scores = surplus(scores).select("Physician_ID", (F.col("score") + step).alias("score"), step.alias("step"))
                weight = after
            scores = keep(scores, "provider_scores")
            off = surplus(scores).agg(F.max(F.abs(F.col("surplus") / F.col("score")))).first()[0]
    finally:
        parted.unpersist()
    return figures.join(scores.drop("step"), "Physician_ID")
