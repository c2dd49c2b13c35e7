"""Keep per-patient MPR and daily fill totals current from the fill feed as a stream.

The feed is read with Structured Streaming's file source.  Each micro-batch
is handled in ``foreachBatch``:

1. The batch's effect on the current fills is added to a durable ledger under
   the state folder: an entry of +1 for a fill that becomes current, -1 for
   the version it replaces, and 0 for an unusable fill.  Most fills arrive
   once, so only fill_ids are compared with the ledger; whole rows are
   compared for those that repeat.
2. Patients' totals are the last ones plus the batch's entries.  Where a fill
   left its patient or its date, the first and last dates are taken from the
   ledger again.  Days the batch touches are counted anew from the ledger,
   from the first batch that had a fill on any of them.
3. A new snapshot of each result is written for the batch id.

Everything written is in a folder named by the batch id, and a batch only
reads what earlier batches wrote.  So a replayed batch (after a stop or a lost
executor) overwrites its own output, and no delivery is counted twice.

Late deliveries are never dropped (there is no watermark), and a later
``received_at`` for a fill_id replaces the earlier version, so corrections
revise totals instead of adding to them.  The streaming checkpoint under the
state folder records progress; restarting resumes after the last committed
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carecohort.operators import fills as fill_ops
from carecohort.schema import FILL_SCHEMA

LEDGER = "ledger"
MPR_SNAPSHOTS = "patient_mpr"
DAILY_SNAPSHOTS = "daily_fills"
CHECKPOINT = "_checkpoint"

PATIENT_MPR_SCHEMA = (
    "Patient_ID string, Total_Days_Supplied bigint, First_Prescription timestamp_ntz, "
    "Last_Prescription timestamp_ntz, Prescription_Count bigint, Days_In_Period bigint, MPR double, Adherent boolean"
)
DAILY_SCHEMA = "fill_day date, fills bigint, patients bigint, days_supplied bigint"
# With the first batch that touched the day.  Days whose fills have all gone stay, with no fills, so that it isn't forgotten.
DAILY_STATE_SCHEMA = f"{DAILY_SCHEMA}, since bigint"
LEDGER_SCHEMA = (
    "fill_id bigint, received_at timestamp_ntz, Patient_ID string, fill_time timestamp_ntz, Days_Supplied bigint, "
    "change int, moved boolean"
)
VERSION = ["received_at", "Patient_ID", "fill_time", "Days_Supplied"]

# So many keys (a few dozen bytes each) are sent to every executor instead of shuffling the ledger.
FEW_KEYS = 2_000_000

# So many ledger rows go to one task where they are grouped by a key that few of them share.
ROWS_A_TASK = 400_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, base: str) -> list[int]:
    """Batch ids with a complete snapshot (a ``_SUCCESS`` marker) under ``base``."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, state_dir: str, name: str, schema: str, below: int | None = None) -> DataFrame:
    """The newest complete snapshot of a result (before batch ``below`` if given), or an empty frame."""
    base = f"{state_dir}/{name}"
    ids = [b for b in committed_batches(spark, base) if below is None or b < below]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/batch_id={ids[-1]}")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Apply one micro-batch of deliveries to the ledger and both result snapshots."""
    earlier = _ledger(spark, state_dir, batch_id - 1)
    repeated = _repeated_fills(batch, earlier).persist()
    try:
        entries = _entries(batch, earlier, _sized(repeated))
        entries.write.mode("overwrite").parquet(f"{state_dir}/{LEDGER}/batch_id={batch_id}")
    finally:
        repeated.unpersist()
    new = spark.read.schema(LEDGER_SCHEMA).parquet(f"{state_dir}/{LEDGER}/batch_id={batch_id}").where("change != 0")
    ledger = _ledger(spark, state_dir, batch_id).where("change != 0")
    _update_patient_mpr(spark, ledger, new, batch_id, state_dir)
    _update_daily(spark, new, batch_id, state_dir)


def _ledger(spark: SparkSession, state_dir: str, upto: int, since: int = 0) -> DataFrame:
    """Every entry made by batches from ``since`` up to ``upto``."""
    base = f"{state_dir}/{LEDGER}"
    paths = [f"{base}/batch_id={b}" for b in committed_batches(spark, base) if since <= b <= upto]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LEDGER_SCHEMA)


def _sized(keys: DataFrame) -> DataFrame:
    """The persisted keys, to be broadcast if they are few."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def _dealt(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """About ``count`` rows, dealt out to tasks by keys that few of them share.

    Grouping such rows before the shuffle, as Spark does otherwise, saves nothing, and its hash tables can outgrow a task's memory.
    """
    return rows.repartition(1 + count // ROWS_A_TASK, *keys)


def _repeated_fills(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The batch's fill_ids that have more than one delivery so far."""
    ids = batch.select("fill_id", F.lit(True).alias("new")).unionByName(earlier.select("fill_id", F.lit(False).alias("new")))
    ids = _dealt(ids, batch.count() + earlier.count(), "fill_id")
    return ids.groupBy("fill_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or("new").alias("new")).where("n > 1 and new").select("fill_id")


def _entries(batch: DataFrame, earlier: DataFrame, repeated: DataFrame) -> DataFrame:
    """What the batch changes in the current fills, as ledger entries."""

    def versions(deliveries: DataFrame) -> DataFrame:
        usable = F.col("reject_reason").isNull().cast("int").alias("change")
        return fill_ops.classify_fills(deliveries).select("fill_id", *VERSION, usable)

    once = versions(batch.join(repeated, "fill_id", "left_anti")).withColumn("moved", F.lit(False))
    known = earlier.where("change >= 0").join(repeated, "fill_id", "left_semi").select("fill_id", *VERSION, "change", F.lit(True).alias("known"))
    again = versions(batch.join(repeated, "fill_id", "left_semi")).withColumn("known", F.lit(False))
    version = F.struct(*VERSION, "change")
    latest = known.unionByName(again).groupBy("fill_id").agg(
        F.max(F.when(F.col("known"), version)).alias("old"), F.max(F.when(~F.col("known"), version)).alias("new")
    )
    replaced = latest.where("old is null or new.received_at > old.received_at")
    stays = F.expr("new.change = 1 and new.Patient_ID = old.Patient_ID and new.fill_time = old.fill_time")
    entry = [
        F.struct(*[F.col(f"new.{c}").alias(c) for c in VERSION], F.col("new.change").alias("change"), F.lit(False).alias("moved")),
        F.struct(*[F.col(f"old.{c}").alias(c) for c in VERSION], (-F.col("old.change")).alias("change"), (~stays).alias("moved")),
    ]
    both = F.when(F.col("old.change") == 1, F.array(*entry)).otherwise(F.array(entry[0]))
    return once.unionByName(replaced.select("fill_id", F.explode(both).alias("e")).select("fill_id", "e.*"))


def _update_patient_mpr(spark: SparkSession, ledger: DataFrame, new: DataFrame, batch_id: int, state_dir: str) -> None:
    figures = ["Patient_ID", "Total_Days_Supplied", "First_Prescription", "Last_Prescription", "Prescription_Count"]
    added = F.when(F.col("change") > 0, F.col("fill_time"))
    changes = new.select("Patient_ID", F.col("change") * F.col("Days_Supplied"), added, added, F.col("change").cast("bigint")).toDF(*figures)
    previous = latest_snapshot(spark, state_dir, MPR_SNAPSHOTS, PATIENT_MPR_SCHEMA, below=batch_id).select(*figures)
    totals = previous.unionByName(changes).groupBy("Patient_ID").agg(
        F.sum("Total_Days_Supplied").alias("Total_Days_Supplied"),
        F.min("First_Prescription").alias("First_Prescription"),
        F.max("Last_Prescription").alias("Last_Prescription"),
        F.sum("Prescription_Count").alias("Prescription_Count"),
    ).where("Prescription_Count > 0")
    moved = new.where("moved").select("Patient_ID").distinct().persist()
    try:
        if not moved.isEmpty():
            # A fill left these patients or its date, and it may have been their first or last.
            theirs = ledger.join(_sized(moved), "Patient_ID", "left_semi")
            times = theirs.groupBy("Patient_ID", "fill_time").agg(F.sum("change").alias("n")).where("n > 0")
            dates = times.groupBy("Patient_ID").agg(F.min("fill_time").alias("_first"), F.max("fill_time").alias("_last"))
            totals = totals.join(dates, "Patient_ID", "left").withColumns({
                "First_Prescription": F.coalesce("_first", "First_Prescription"),
                "Last_Prescription": F.coalesce("_last", "Last_Prescription"),
            })
        fill_ops.with_mpr(totals).write.mode("overwrite").parquet(f"{state_dir}/{MPR_SNAPSHOTS}/batch_id={batch_id}")
    finally:
        moved.unpersist()


def _count_days(ledger: DataFrame, days: DataFrame, rows: int | None = None) -> DataFrame:
    """Daily totals of the given days, from all their entries in the ledger, which are about ``rows`` if that is known."""
    entries = ledger.select(F.to_date("fill_time").alias("fill_day"), "Patient_ID", "change", (F.col("change") * F.col("Days_Supplied")).alias("days"))
    rows = ledger.count() if rows is None else rows
    touched = _dealt(entries.join(days, "fill_day", "left_semi"), rows, "fill_day", "Patient_ID")
    by_patient = touched.groupBy("fill_day", "Patient_ID").agg(F.sum("change").alias("n"), F.sum("days").alias("days"))
    return by_patient.groupBy("fill_day").agg(
        F.sum("n").alias("fills"), F.count_if(F.col("n") > 0).alias("patients"), F.sum("days").alias("days_supplied")
    )


def _update_daily(spark: SparkSession, new: DataFrame, batch_id: int, state_dir: str) -> None:
    previous = latest_snapshot(spark, state_dir, DAILY_SNAPSHOTS, DAILY_STATE_SCHEMA, below=batch_id)
    # A snapshot without first batches has days from any batch.
    known = previous.select("fill_day", F.col("fills").alias("before"), F.coalesce("since", F.lit(0)).alias("since"))
    touched = new.groupBy(F.to_date("fill_time").alias("fill_day")).agg(F.count(F.lit(1)).alias("added"))
    days = touched.join(known, "fill_day", "left").select(
        "fill_day", F.coalesce("since", F.lit(batch_id)).alias("since"), (F.col("added") + F.coalesce("before", F.lit(0))).alias("rows")
    ).repartition(1).persist()
    try:
        since, rows = days.agg(F.coalesce(F.min("since"), F.lit(batch_id)), F.coalesce(F.sum("rows"), F.lit(0))).first()
        ledger = _ledger(spark, state_dir, batch_id, since).where("change != 0")
        few = F.broadcast(days.select("fill_day", "since"))
        counted = _count_days(ledger, few, rows).join(few, "fill_day")
        snapshot = previous.join(few, "fill_day", "left_anti").unionByName(counted)
        snapshot.write.mode("overwrite").parquet(f"{state_dir}/{DAILY_SNAPSHOTS}/batch_id={batch_id}")
    finally:
        days.unpersist()


def daily_totals(valid: DataFrame) -> DataFrame:
    """Per calendar day of fill_time: fills, distinct patients and days supplied."""
    return valid.groupBy(F.to_date("fill_time").alias("fill_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("fills"),
        F.count_distinct("Patient_ID").cast("bigint").alias("patients"),
        F.sum("Days_Supplied").cast("bigint").alias("days_supplied"),
    )


def start(
    spark: SparkSession,
    feed_dir: str,
    state_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    max_file_age: str = "36500d",
) -> StreamingQuery:
    """Start the stream over Parquet files arriving in ``feed_dir``.

    Progress is checkpointed under ``state_dir``; starting again with the
    same folders resumes after the last committed batch.

    Files whose modification time lies more than ``max_file_age`` before the newest file's are never read.  The default
    reads them all; the driver then remembers the name of every file it has read, so a feed of very many files may want a shorter age.
    """
    stream = (
        spark.readStream.schema(FILL_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
        .parquet(feed_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, state_dir))
        .option("checkpointLocation", f"{state_dir}/{CHECKPOINT}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(spark: SparkSession, feed_dir: str, state_dir: str, max_files_per_trigger: int = 1) -> None:
    """Process every file now in the feed, then stop."""
    q = start(spark, feed_dir, state_dir, max_files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_patient_mpr(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_snapshot(spark, state_dir, MPR_SNAPSHOTS, PATIENT_MPR_SCHEMA)


def current_daily_fills(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_snapshot(spark, state_dir, DAILY_SNAPSHOTS, DAILY_SCHEMA).where("fills > 0")
