"""Patient personas by k-means over age, MPR and demographic indicators.

Features are median-filled age and MPR plus one 0/1 indicator per category
of gender, insurance and region, each centred and scaled by its population
deviation.  MLlib's distributed k-means is fitted from several seeds and the
lowest-cost model is kept.  Clusters are renumbered by mean MPR, highest
first, so cluster 0 is always the best-adhering persona.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.stats import rounded_mean

# Names given to clusters 0 to 4 after renumbering by mean MPR; later clusters have none.
CLUSTER_NAMES = [
    "Low Risk Profile",
    "Moderate Risk Profile",
    "High Risk Profile",
    "Complex Care Profile",
    "Emerging Risk Profile",
]

CATEGORY_COLUMNS = ["Gender", "Insurance_Type", "Region"]


def persona_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add standardised feature columns; returns the frame and the feature names.

    The category lists are gathered to the driver: they are bounded by the
    number of categories, never by rows.
    """
    cats = [c for c in CATEGORY_COLUMNS if c in df.columns]
    lists = {}
    if cats:
        row = df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in cats]).first()
        nulls = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in cats]).first()
        for c in cats:
            lists[c] = (list(row[c]) if row[c] else []) + ([None] if nulls[c] else [])
    meds = df.agg(F.median(F.col("Age").cast("double")).alias("a"), F.median(F.col("MPR").cast("double")).alias("m")).first()
    raw = {
        "f_age": F.coalesce(F.col("Age").cast("double"), F.lit(meds["a"]).cast("double")),
        "f_mpr": F.coalesce(F.col("MPR").cast("double"), F.lit(meds["m"]).cast("double")),
    }
    for c in cats:
        for i, v in enumerate(lists[c]):
            cond = F.col(c).isNull() if v is None else (F.col(c).cast("string") == F.lit(v))
            raw[f"f_{c}_{i}"] = F.when(cond, 1.0).otherwise(0.0)
    staged = df.select("*", *[e.alias(n) for n, e in raw.items()])
    names = list(raw)
    stats = staged.agg(*[F.avg(n).alias(f"m_{n}") for n in names], *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    scaled = []
    for n in names:
        m, s = stats[f"m_{n}"], stats[f"s_{n}"]
        if m is None or not s:
            scaled.append(F.lit(0.0).alias(f"z_{n}"))
        else:
            scaled.append(((F.col(n) - F.lit(m)) / F.lit(s)).alias(f"z_{n}"))
    out = staged.select(*df.columns, *scaled)
    return out, [f"z_{n}" for n in names]


def fit_best_kmeans(data: DataFrame, k: int, seed: int = 42, n_init: int = 10, max_iter: int = 300, parallel: int = 8):
    """Fit k-means from ``n_init`` seeds and keep the model with the lowest training cost.

    The fits are independent Spark jobs over the same cached features, so
    they are submitted from a small thread pool and share the cluster.  Ties
    in cost keep the lowest seed.
    """

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(data)
        return model.summary.trainingCost, i, model

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, n_init))) as pool:
        results = list(pool.map(fit, range(n_init)))
    return min(results, key=lambda r: (r[0], r[1]))[2]


def persona_clusters(df: DataFrame, k: int = 3, seed: int = 42, n_init: int = 10, partition_rows: int = 50_000) -> DataFrame:
    """One row per input row: Patient_ID, Age, MPR (unimputed), Cluster and its description.

    A table without Age or MPR is grouped by its other features; the missing column is null in the result.
    """
    if not 2 <= k <= 8:
        raise ValueError("k must be between 2 and 8")
    for c in ("Age", "MPR"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    rows = df.count()
    if rows == 0:
        return df.sparkSession.createDataFrame(
            [], "Patient_ID string, Age double, MPR double, Cluster int, Cluster_Description string"
        )
    if rows < k:
        k = min(2, rows)
    feats, names = persona_features(df)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(feats)
    # Fix the partitioning and row order so a given seed gives the same clusters.
    ordered = assembled.repartition(max(8, rows // partition_rows), "Patient_ID").sortWithinPartitions(*df.columns)
    if k == 1:
        scored = assembled.withColumn("prediction", F.lit(0))
    else:
        points = ordered.select("features").persist()
        try:
            model = fit_best_kmeans(points, k, seed, n_init)
        finally:
            points.unpersist()
        # Scoring goes row by row, so it needs no order.
        scored = model.transform(assembled)
    means = scored.groupBy("prediction").agg(F.avg("MPR").alias("_m"))
    renumber = means.select(
        "prediction",
        (F.row_number().over(Window.partitionBy().orderBy(F.col("_m").desc_nulls_last(), F.col("prediction"))) - 1)
        .cast("int")
        .alias("Cluster"),
    )
    names_map = F.create_map(*[x for i, n in enumerate(CLUSTER_NAMES) for x in (F.lit(i), F.lit(n))])
    out = scored.join(F.broadcast(renumber), "prediction").select(
        "Patient_ID",
        F.col("Age").cast("double").alias("Age"),
        F.col("MPR").cast("double").alias("MPR"),
        "Cluster",
        names_map[F.col("Cluster")].alias("Cluster_Description"),
    )
    return out


def cluster_summary(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("Cluster").agg(
        F.count("Patient_ID").cast("bigint").alias("Patient_Count"),
        rounded_mean(F.col("Age"), 2).alias("Avg_Age"),
        rounded_mean(F.col("MPR"), 2).alias("Avg_MPR"),
    )


def cluster_examples(clusters: DataFrame, per_cluster: int = 10) -> DataFrame:
    """The first rows of each cluster by Patient_ID, Age, MPR, with the cluster size.

    ``row_number`` per cluster with a filter is planned as a per-partition
    group limit, so only the first rows of each cluster travel.
    """
    order = [F.col("Patient_ID").asc_nulls_first(), F.col("Age").asc_nulls_first(), F.col("MPR").asc_nulls_first()]
    ranked = clusters.withColumn("example_rank", F.row_number().over(Window.partitionBy("Cluster").orderBy(*order)))
    sizes = clusters.groupBy("Cluster").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return ranked.where(F.col("example_rank") <= per_cluster).join(sizes, "Cluster").select(
        F.col("Cluster").cast("int"), F.col("example_rank").cast("int"), "Patient_ID", "Age", "MPR", "cluster_size"
    )
