"""The streaming fill jobs end at the batch results, across batches, corrections and restarts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from carecohort.operators import fills as fill_ops
from carecohort.schema import FILL_SCHEMA
from carecohort.session import checkpoint_dir
from carecohort.sources import tables
from carecohort.streaming import fill_stream
from tests.conftest import data_root


def _scratch(spark, name):
    return f"{checkpoint_dir(spark)}/stream-test/{name}/{uuid.uuid4().hex}"


def _write_slices(spark, df, feed, start, count, slices):
    """Write slices [start, start+count) of the table (by received_at) as separate files, oldest first."""
    # A global order over a small test table, only to cut it into arrival slices.
    ranked = df.withColumn("_slice", F.ntile(slices).over(Window.orderBy("received_at", "fill_id")))
    for i in range(start, start + count):
        ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.mode("append").parquet(feed)


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_stream_matches_batch_across_a_restart(spark):
    data_dir = f"{data_root()}/sf0.001"
    feed_table = tables.prescription_fills(spark, data_dir)
    feed, state = _scratch(spark, "feed"), _scratch(spark, "state")
    _write_slices(spark, feed_table, feed, 0, 3, 6)
    fill_stream.run_to_end(spark, feed, state, max_files_per_trigger=1)
    # Stop, more deliveries arrive, restart from the saved progress.
    _write_slices(spark, feed_table, feed, 3, 3, 6)
    fill_stream.run_to_end(spark, feed, state, max_files_per_trigger=2)
    valid = fill_ops.valid_fills(fill_ops.classify_fills(fill_ops.latest_per_fill(feed_table)))
    assert _rows(fill_stream.current_patient_mpr(spark, state)) == _rows(fill_ops.patient_mpr(valid))
    assert _rows(fill_stream.current_daily_fills(spark, state)) == _rows(fill_stream.daily_totals(valid))


def test_corrections_replace_and_replays_do_not_double_count(spark):
    t0, t1 = dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 1)
    base = [(1, "a", "2024-01-01", 30, "M", 0, "RX1", "DR1", t0), (2, "a", "2024-01-31", 30, "M", 0, "RX1", "DR1", t0)]
    late = [(1, "a", "2024-01-01", 60, "M", 0, "RX1", "DR1", t1), (3, "b", "2023-12-01", 30, "M", 0, "RX1", "DR1", t1)]
    state = _scratch(spark, "state")
    b0 = spark.createDataFrame(base, FILL_SCHEMA)
    b1 = spark.createDataFrame(late, FILL_SCHEMA)
    fill_stream.process_batch(spark, b0, 0, state)
    fill_stream.process_batch(spark, b1, 1, state)
    fill_stream.process_batch(spark, b1, 1, state)  # the same batch replayed after a stop
    mpr = {r["Patient_ID"]: r for r in fill_stream.current_patient_mpr(spark, state).collect()}
    assert mpr["a"]["Total_Days_Supplied"] == 90 and mpr["a"]["Prescription_Count"] == 2
    assert mpr["b"]["Total_Days_Supplied"] == 30
    daily = {r["fill_day"]: r for r in fill_stream.current_daily_fills(spark, state).collect()}
    assert daily[dt.date(2024, 1, 1)]["days_supplied"] == 60 and daily[dt.date(2024, 1, 1)]["fills"] == 1
    assert daily[dt.date(2023, 12, 1)]["fills"] == 1


def _delivery(fill_id, patient, date, days, day):
    return (fill_id, patient, date, days, "M", 0, "RX1", "DR1", dt.datetime(2024, 6, day))


def test_fills_that_change_patient_date_or_validity_end_at_batch_results(spark):
    # Made-up deliveries: first and last fills move away, come back, turn invalid and are overtaken by late older versions.
    batches = [
        [_delivery(1, "a", "2024-01-01", 30, 2), _delivery(2, "a", "2024-02-01", 30, 2), _delivery(3, "a", "2024-03-01", 30, 2), _delivery(4, "b", "2024-01-05", 10, 2)],
        [_delivery(1, "b", "2024-01-01", 30, 4), _delivery(3, "a", "2024-02-15", 20, 4), _delivery(4, "b", "no date", 10, 4), _delivery(4, "b", "2024-01-07", 10, 3)],
        [_delivery(2, "a", "2024-02-01", 0, 5), _delivery(1, "a", "2023-01-01", 99, 3), _delivery(4, "c", "2024-01-09", 15, 6), _delivery(5, None, "2024-01-09", 15, 6)],
        [_delivery(3, "c", "2024-01-09", 20, 7), _delivery(3, "c", "2024-01-09", 20, 7)],
    ]
    state, seen = _scratch(spark, "state"), []
    for i, rows in enumerate(batches):
        seen += rows
        fill_stream.process_batch(spark, spark.createDataFrame(rows, FILL_SCHEMA), i, state)
        valid = fill_ops.valid_fills(fill_ops.classify_fills(fill_ops.latest_per_fill(spark.createDataFrame(seen, FILL_SCHEMA))))
        assert _rows(fill_stream.current_patient_mpr(spark, state)) == _rows(fill_ops.patient_mpr(valid))
        assert _rows(fill_stream.current_daily_fills(spark, state)) == _rows(fill_stream.daily_totals(valid))


def test_state_grows_by_changes_only(spark):
    first = [_delivery(i, "a", "2024-01-01", 30, 2) for i in range(50)]
    state = _scratch(spark, "state")
    fill_stream.process_batch(spark, spark.createDataFrame(first, FILL_SCHEMA), 0, state)
    # All are sent again; one has a new supply.
    fill_stream.process_batch(spark, spark.createDataFrame([*first, _delivery(7, "a", "2024-01-01", 60, 3)], FILL_SCHEMA), 1, state)
    kept = {p: spark.read.parquet(f"{state}/{p}/batch_id=1").count() for p in ("ledger", "patient_mpr", "daily_fills")}
    assert kept == {"ledger": 2, "patient_mpr": 1, "daily_fills": 1}


def test_days_are_counted_from_the_first_batch_that_touched_them(spark, monkeypatch):
    count, read = fill_stream._count_days, []

    def noted(ledger, *rest):
        read.append({int(f.split("batch_id=")[1].split("/")[0]) for f in ledger.inputFiles()})
        return count(ledger, *rest)

    monkeypatch.setattr(fill_stream, "_count_days", noted)
    # Made-up deliveries: the only fill of a day moves away, and the day gets another one after that.
    batches = [
        [_delivery(1, "a", "2024-01-01", 30, 2)],
        [_delivery(2, "a", "2024-02-01", 30, 3), _delivery(3, "b", "2024-02-02", 30, 3)],
        [_delivery(2, "a", "2024-03-01", 30, 4)],
        [_delivery(4, "c", "2024-03-01", 30, 5)],
        [_delivery(5, "c", "2024-02-01", 30, 6), _delivery(6, None, "2024-02-01", 30, 6)],
        [_delivery(7, None, "2024-01-01", 30, 7)],
    ]
    state, seen = _scratch(spark, "state"), []
    for i, rows in enumerate(batches):
        seen += rows
        fill_stream.process_batch(spark, spark.createDataFrame(rows, FILL_SCHEMA), i, state)
        valid = fill_ops.valid_fills(fill_ops.classify_fills(fill_ops.latest_per_fill(spark.createDataFrame(seen, FILL_SCHEMA))))
        assert _rows(fill_stream.current_daily_fills(spark, state)) == _rows(fill_stream.daily_totals(valid))
    assert read == [{0}, {1}, {1, 2}, {2, 3}, {1, 2, 3, 4}, {5}]


def test_rows_with_distinct_keys_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(fill_stream, "ROWS_A_TASK", 10)
    state = _scratch(spark, "state")
    rows = [_delivery(i, f"p{i}", "2024-01-01", 30, 2) for i in range(50)]
    batch = spark.createDataFrame(rows, FILL_SCHEMA)
    fill_stream.process_batch(spark, batch, 0, state)
    ledger = spark.read.parquet(f"{state}/ledger/batch_id=0")
    days = ledger.select(F.to_date("fill_time").alias("fill_day")).distinct()
    repeated, counted = fill_stream._repeated_fills(batch, ledger), fill_stream._count_days(ledger, F.broadcast(days))
    assert (repeated.count(), counted.first()["patients"]) == (50, 50)
    for grouped, keys in ((repeated, "keys=[fill_id#"), (counted, "Patient_ID#")):
        plan = grouped._jdf.queryExecution().executedPlan().toString().splitlines()
        first = next(i for i, line in enumerate(plan) if "functions=[partial_" in line and keys in line.split("functions=")[0])
        assert "REPARTITION_BY_NUM" in plan[first + 1]
