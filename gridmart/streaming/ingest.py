"""Structured Streaming jobs: first-write cell ingest, daily box means, month triggers.

State that must outlive the stream lives in tables, not in operator state:
the first-write ingest keeps "keys already stored" in its partitioned sink,
and each micro-batch anti-joins against the touched partitions only. That
keeps memory flat however many keys have ever arrived, and makes a replayed
micro-batch (after a crash between the sink write and the checkpoint commit)
add nothing, so the result is exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridmart.functions.columns import in_box, is_valid, ntz
from gridmart.session import path_exists
from gridmart.settings import DEFAULT_BOX, FACT_VARIABLES, Box
from gridmart.sources.archive import markers

CELL = ("variable", "time0", "lat", "lon")

# New rows that go to one file of the sink, on average.
ROWS_A_FILE = 500_000

FIRST_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("time0", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("value", T.FloatType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("variable", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def _month_tag(ts):
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def first_rows(batch: DataFrame) -> DataFrame:
    """One row per cell key: the value of its earliest publication in the batch."""
    return (
        batch.groupBy(*CELL)
        .agg(F.min_by("value", "published_at").alias("value"), F.min("published_at").alias("published_at"))
        .withColumn("month", _month_tag(F.col("time0")))
    )


def read_first_writes(spark: SparkSession, sink: str) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], FIRST_WRITE_SCHEMA)
    return spark.read.schema(FIRST_WRITE_SCHEMA).parquet(sink)


def append_first_writes(batch: DataFrame, sink: str) -> None:
    """Append the batch's keys that the sink does not hold yet.

    Only stored rows from the batch's span of time are read again, and the new rows go to
    few files, which later batches and readers have to open.
    """
    spark = batch.sparkSession
    rows = first_rows(batch).persist()
    try:
        touched = (
            rows.groupBy("variable", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("time0").alias("first"), F.max("time0").alias("last"))
            .collect()
        )
        if not touched:
            return
        if path_exists(spark, sink):
            parts = F.struct("variable", "month").isin([F.struct(F.lit(r["variable"]), F.lit(r["month"])) for r in touched])
            span = F.col("time0").between(ntz(min(r["first"] for r in touched)), ntz(max(r["last"] for r in touched)))
            stored = read_first_writes(spark, sink).where(parts & span).select(*CELL)
            new = rows.join(stored, list(CELL), "left_anti")
        else:
            new = rows
        new = new.select("time0", "lat", "lon", "value", "published_at", "variable", "month")
        tasks = 1 + sum(r["rows"] for r in touched) // ROWS_A_FILE
        new.repartition(tasks, *CELL).write.mode("append").partitionBy("variable", "month").parquet(sink)
    finally:
        rows.unpersist()


def start_first_write_ingest(
    cells_stream: DataFrame,
    sink: str,
    checkpoint: str,
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each in-box fact-variable cell's first published value, once.

    ``cells_stream`` delivers decoded cells in publication order; a
    publication may be split across micro-batches.
    """
    kept = cells_stream.where(F.col("variable").isin(list(variables)) & in_box(box)).select(
        *CELL, "value", "published_at"
    )
    writer = (
        kept.writeStream.foreachBatch(lambda batch, _epoch: append_first_writes(batch, sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def first_writes(spark: SparkSession, sink: str) -> DataFrame:
    return read_first_writes(spark, sink).select(*CELL, "value", "published_at")


def daily_means(kept: DataFrame) -> DataFrame:
    """Rows, valid cells and mean value per variable and calendar day."""
    v = F.when(is_valid("value"), F.col("value").cast("double"))
    return kept.groupBy("variable", F.to_date("time0").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("valid_cells"),
        F.avg(v).alias("mean_value"),
    )


def start_daily_box_means(
    spark: SparkSession, sink: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """A checkpointed streaming aggregate over the first-write sink's new files.

    Each key reaches the sink once, so later publications never change a day's
    result. The state is one row per variable and day. Every trigger rewrites
    the small result table in full (complete mode).
    """
    kept = spark.readStream.schema(FIRST_WRITE_SCHEMA).parquet(sink)
    writer = (
        daily_means(kept)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _epoch: batch.write.mode("overwrite").parquet(out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


TRIGGER_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def trigger_new_months(
    batch: DataFrame,
    epoch: int,
    state: str,
    on_months: Callable[[list[tuple[int, int]]], None] | None = None,
    first: tuple[int, int] | None = None,
) -> list[tuple[int, int]]:
    """Record this batch's markers and start each month not triggered before.

    ``on_months`` gets all new months of the batch at once. It runs before they are recorded
    as triggered, so a crash in between runs it again on replay; it should be idempotent
    (``load_when_triggered`` is: the load log tells it what has been done). Months before
    ``first`` are ignored.
    """
    spark = batch.sparkSession
    seen = markers(batch)
    if first is not None:
        seen = seen.where(F.col("year") * 12 + F.col("month") >= first[0] * 12 + first[1])
    seen = seen.persist()
    try:
        seen.write.mode("append").parquet(f"{state}/markers")
        months = seen.select("year", "month").distinct()
        done_path = f"{state}/triggered"
        if path_exists(spark, done_path):
            months = months.join(spark.read.schema(TRIGGER_SCHEMA).parquet(done_path), ["year", "month"], "left_anti")
        new = sorted((r["year"], r["month"]) for r in months.collect())
        if new and on_months is not None:
            on_months(new)
        if new:
            spark.createDataFrame([(y, m, epoch) for y, m in new], TRIGGER_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(done_path)
        return new
    finally:
        seen.unpersist()


def start_marker_trigger(
    listing_stream: DataFrame,
    state: str,
    checkpoint: str,
    on_months: Callable[[list[tuple[int, int]]], None] | None = None,
    first: tuple[int, int] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch an archive listing stream and start each newly published month once."""
    writer = (
        listing_stream.writeStream.foreachBatch(
            lambda batch, epoch: trigger_new_months(batch, epoch, state, on_months, first)
        ).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def triggered_months(spark: SparkSession, state: str) -> DataFrame:
    """One row per triggered month: smallest marker key and earliest listing time seen."""
    done = spark.read.schema(TRIGGER_SCHEMA).parquet(f"{state}/triggered").select("year", "month")
    seen = spark.read.parquet(f"{state}/markers")
    return (
        seen.join(done, ["year", "month"], "left_semi")
        .groupBy("year", "month")
        .agg(F.min("marker_key").alias("marker_key"), F.min("last_modified").alias("first_seen"))
    )
