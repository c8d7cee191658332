"""Streaming ingest: earliest publication wins, replays and restarts change nothing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from gridmart.session import list_files, new_work_dir
from gridmart.sources.tables import ARCHIVE_OBJECTS_SCHEMA, CELL_VALUES_SCHEMA
from gridmart.streaming.ingest import (
    append_first_writes,
    daily_means,
    first_writes,
    start_daily_box_means,
    start_first_write_ingest,
    start_marker_trigger,
    triggered_months,
)

T0 = datetime(2024, 1, 1, 0)
P1, P2 = datetime(2024, 2, 5), datetime(2024, 4, 2)


def _publication(spark, published_at, value, extra=()):
    # made-up decoded cells for the test: one in-box key, a repeat, an out-of-box key, another variable
    rows = [
        ("2024/1/data/snow_density.nc", "snow_density", T0, -10.0, 110.0, value, published_at),
        ("2024/1/data/snow_density.nc", "snow_density", T0, -10.0, 110.0, value, published_at),
        ("2024/1/data/snow_density.nc", "snow_density", T0, 80.0, 110.0, value, published_at),
        ("2024/1/data/sst.nc", "sea_surface_temperature", T0, -10.0, 110.0, value, published_at),
    ] + list(extra)
    return spark.createDataFrame(rows, CELL_VALUES_SCHEMA)


def test_first_write_keeps_earliest_and_replays_are_harmless(spark):
    sink = new_work_dir(spark, "t-fw") + "/sink"
    early = _publication(spark, P1, 1.0)
    later = _publication(
        spark, P2, 2.0, [("2024/1/data/snow_density.nc", "snow_density", T0, -20.0, 120.0, float("nan"), P2)]
    )
    for batch in (early, later, early, later):
        kept = batch.where(F.col("variable") == "snow_density").where(F.col("lat") <= 10)
        append_first_writes(kept, sink)
    got = {(r["lat"], r["lon"]): (r["value"], r["published_at"]) for r in first_writes(spark, sink).collect()}
    assert got[(-10.0, 110.0)] == (1.0, P1)
    assert got[(-20.0, 120.0)][1] == P2 and got[(-20.0, 120.0)][0] != got[(-20.0, 120.0)][0]
    assert len(got) == 2


def test_batches_leave_few_files(spark):
    sink = new_work_dir(spark, "t-files") + "/sink"
    # Made-up cells for the test: every batch brings a new day and repeats the one before.
    cells = spark.range(4000).selectExpr(
        "'snow_density' AS variable", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(id div 1000) AS time0",
        "-(id % 50) * 1D AS lat", "100D + id % 1000 div 50 AS lon", "CAST(id AS float) AS value",
        "timestamp_ntz'2024-02-05 00:00:00' AS published_at",
    )
    for day in range(1, 5):
        append_first_writes(cells.where(F.dayofmonth("time0").between(day - 1, day)), sink)
        assert len(list_files(spark, sink)) == day
    stored = first_writes(spark, sink)
    assert stored.count() == 4000 and stored.exceptAll(cells.select(stored.columns)).count() == 0


def test_stream_restart_from_checkpoint(spark):
    work = new_work_dir(spark, "t-stream")
    landing = f"{work}/landing"
    _publication(spark, P1, 1.0).coalesce(1).write.parquet(f"{landing}/a")
    stream = spark.readStream.schema(CELL_VALUES_SCHEMA).parquet(f"{landing}/*")
    start_first_write_ingest(stream, f"{work}/sink", f"{work}/ckpt").awaitTermination()
    first = sorted(map(tuple, first_writes(spark, f"{work}/sink").collect()))
    # a second publication arrives; the restarted query resumes from its checkpoint
    _publication(spark, P2, 2.0).coalesce(1).write.parquet(f"{landing}/b")
    stream = spark.readStream.schema(CELL_VALUES_SCHEMA).parquet(f"{landing}/*")
    start_first_write_ingest(stream, f"{work}/sink", f"{work}/ckpt").awaitTermination()
    assert sorted(map(tuple, first_writes(spark, f"{work}/sink").collect())) == first
    start_daily_box_means(spark, f"{work}/sink", f"{work}/daily", f"{work}/daily-ckpt").awaitTermination()
    daily = spark.read.parquet(f"{work}/daily").collect()
    assert [(r["variable"], r["rows"], r["valid_cells"], r["mean_value"]) for r in daily] == [("snow_density", 1, 1, 1.0)]
    batch = daily_means(first_writes(spark, f"{work}/sink")).collect()
    assert batch[0]["rows"] == 1


def test_marker_triggers_each_month_once(spark):
    work = new_work_dir(spark, "t-mark")
    t = datetime(2024, 2, 6)
    listing = [
        ("2024/1/main.nc", 0, t, "e"), ("2024/01/main.nc", 5, datetime(2024, 2, 5), "e"),
        ("2024/1/data/snow_density.nc", 5, t, "e"), ("2024/2/data/snow_density.nc", 5, t, "e"),
    ]
    spark.createDataFrame(listing[:1] + listing[2:], ARCHIVE_OBJECTS_SCHEMA).coalesce(1).write.parquet(f"{work}/in/a")
    started = []
    stream = spark.readStream.schema(ARCHIVE_OBJECTS_SCHEMA).parquet(f"{work}/in/*")
    start_marker_trigger(stream, f"{work}/state", f"{work}/ckpt", started.extend).awaitTermination()
    spark.createDataFrame(listing[1:2], ARCHIVE_OBJECTS_SCHEMA).coalesce(1).write.parquet(f"{work}/in/b")
    stream = spark.readStream.schema(ARCHIVE_OBJECTS_SCHEMA).parquet(f"{work}/in/*")
    start_marker_trigger(stream, f"{work}/state", f"{work}/ckpt", started.extend).awaitTermination()
    assert started == [(2024, 1)]
    got = [tuple(r) for r in triggered_months(spark, f"{work}/state").collect()]
    assert got == [(2024, 1, "2024/01/main.nc", datetime(2024, 2, 5))]
