"""The fact table on Parquet: era/year/month partitions, key-ordered files.

Time predicates do not prune derived partition columns by themselves, so the
readers here translate a ``ts`` range into era, year and month predicates
(partition pruning) and keep the ``ts``/``lat``/``lon`` predicates for the
Parquet reader (row-group skipping on sorted files).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.functions.columns import era_of, era_or_fail, in_box, month_start, next_month, ntz
from gridmart.session import create_file, list_folder, path_exists
from gridmart.settings import DEFAULT_ERAS, FACT_COLUMNS, FACT_KEY, PARTITION_COLUMNS, Box, Era
from gridmart.sources.tables import FACT_SCHEMA, conform

PARTITIONED_FACT_SCHEMA = T.StructType(
    FACT_SCHEMA.fields
    + [
        T.StructField("era", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


# Bytes of input per task when the table is rewritten in key order.
TARGET_TASK_BYTES = 256 * 1024 * 1024


def target_partitions(df: DataFrame, target_bytes: int = TARGET_TASK_BYTES, floor: int = 1) -> int:
    """Tasks for a key-ordered rewrite: the optimizer's size estimate over ``target_bytes``.

    Files then come out near ``target_bytes`` whatever the table size: a small
    table is not split into many tiny files, and a large one gets as many tasks
    as its volume needs.
    """
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        # No JVM plan to ask (a Connect session): fall back to the session setting.
        return max(floor, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if size >= 2**62:
        # Spark reports Long.MaxValue when it cannot estimate the size.
        return max(floor, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return max(floor, -(-size // target_bytes))


def route(df: DataFrame, eras: Sequence[Era] = DEFAULT_ERAS, strict: bool = True) -> DataFrame:
    """Add ``era, year, month`` from ``ts``; strict routing fails outside every era."""
    era = era_or_fail("ts", eras) if strict else era_of("ts", eras)
    return df.withColumn("era", era).withColumn("year", F.year("ts")).withColumn(
        "month", F.month("ts")
    )


def count_outside_eras(df: DataFrame, eras: Sequence[Era] = DEFAULT_ERAS) -> int:
    """Rows whose ``ts`` is in no era (a NULL ts counts), from a ``ts``-only scan."""
    return df.select("ts").where(era_of("ts", eras).isNull()).count()


def ensure_in_eras(df: DataFrame, eras: Sequence[Era] = DEFAULT_ERAS) -> None:
    bad = count_outside_eras(df, eras)
    if bad:
        raise ValueError(f"{bad} row(s) have a timestamp outside every era; nothing was written")


def months_between(start: datetime, end: datetime) -> list[tuple[int, int]]:
    """Calendar months overlapping the half-open range [start, end)."""
    out = []
    y, m = start.year, start.month
    while datetime(y, m, 1) < end:
        out.append((y, m))
        y, m = next_month(y, m)
    return out


def partition_filter(months: Iterable[tuple[int, int]], eras: Sequence[str] | None = None):
    """A predicate on partition columns only, so the scan prunes folders."""
    months = sorted(set(months))
    if not months:
        return F.lit(False)
    ym = F.col("year") * F.lit(100) + F.col("month")
    cond = ym.isin([y * 100 + m for y, m in months])
    if eras is not None:
        cond = cond & F.col("era").isin(list(eras))
    return cond


def eras_overlapping(start: datetime, end: datetime, eras: Sequence[Era] = DEFAULT_ERAS) -> list[str]:
    return [e.name for e in eras if e.start < end and start < e.end]


STATS_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("ts_rows", T.LongType()),
        T.StructField("min_lat", T.DoubleType()),
        T.StructField("max_lat", T.DoubleType()),
        T.StructField("min_lon", T.DoubleType()),
        T.StructField("max_lon", T.DoubleType()),
        T.StructField("era", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def partition_stats(routed: DataFrame) -> DataFrame:
    """Row counts and coordinate extent per era/year/month of routed rows (combinable)."""
    return routed.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ts").alias("ts_rows"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )


class FactTable:
    """A partitioned Parquet fact table at ``path``.

    Beside the data, ``_stats`` keeps combinable statistics per partition
    (counts, coordinate extent), written by every append and partition
    rewrite, so whole-table checks read a few rows per month instead of
    scanning the table. Spark's file listing skips the ``_stats`` folder.

    ``base`` holds facts that lie elsewhere, such as a table that has not been laid out
    by era. They count as stored rows, but are read in place and never copied or changed;
    a table with a base keeps no statistics.

    A reorganized table lies in a new folder beside the old one. The last file name in
    ``{path}.versions`` says which folder is the current one, so a reader sees either the
    whole old layout or the whole new one.
    """

    def __init__(
        self, spark: SparkSession, path: str, eras: Sequence[Era] = DEFAULT_ERAS, base: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.eras = tuple(eras)
        self.base = base

    @property
    def versions(self) -> list[str]:
        """Folders of the reorganized layouts, oldest first."""
        names = sorted(file.rpartition("/")[2] for file, _ in list_folder(self.spark, f"{self.path}.versions"))
        return [f"{self.path}.{name}" for name in names]

    @property
    def data_path(self) -> str:
        """The folder that holds the current layout."""
        return [self.path, *self.versions][-1]

    def exists(self) -> bool:
        return path_exists(self.spark, self.data_path)

    @property
    def stats_path(self) -> str:
        return f"{self.data_path}/_stats"

    def stats(self) -> DataFrame | None:
        """Per-partition statistics, or None when the table has none recorded."""
        if self.base is not None or not path_exists(self.spark, self.stats_path):
            return None
        return self.spark.read.schema(STATS_SCHEMA).parquet(self.stats_path)

    def _keeps_stats(self) -> bool:
        return self.base is None and (self.stats() is not None or not self.exists())

    def refresh_stats(self, months: Iterable[tuple[int, int]]) -> None:
        """Recompute the statistics of the given months from their data.

        A run that stopped between appending rows and recording their
        statistics leaves them short; this makes them exact again. Tables
        without statistics are left without them.
        """
        months = list(months)
        if not months or self.stats() is None:
            return
        rows = self.read_months(months)
        self._write_stats(rows, "overwrite")

    def _write_stats(self, routed: DataFrame, mode: str, target: str | None = None) -> None:
        writer = partition_stats(routed).coalesce(1).write.mode(mode)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*PARTITION_COLUMNS).parquet(target or self.stats_path)

    def read(self) -> DataFrame:
        """All rows with ``era, year, month``; an empty frame before the first write."""
        own = None
        if self.exists():
            own = self.spark.read.schema(PARTITIONED_FACT_SCHEMA).parquet(self.data_path)
        if self.base is None:
            return self.spark.createDataFrame([], PARTITIONED_FACT_SCHEMA) if own is None else own
        base = route(self.base.select(*FACT_COLUMNS), self.eras, strict=False)
        return base if own is None else own.unionByName(base)

    def facts(self) -> DataFrame:
        return self.read().select(*FACT_COLUMNS)

    def read_months(self, months: Iterable[tuple[int, int]]) -> DataFrame:
        """Only the partitions of the given (year, month) pairs are listed and read.

        Of a base, the time range lets Parquet skip what lies before and after them.
        """
        months = sorted(set(months))
        rows = self.read().where(partition_filter(months))
        if self.base is None or not months:
            return rows
        begin, end = month_start(*months[0]), month_start(*next_month(*months[-1]))
        return rows.where((F.col("ts") >= ntz(begin)) & (F.col("ts") < ntz(end)))

    def read_range(self, start: datetime, end: datetime, box: Box | None = None) -> DataFrame:
        """Rows with ``start <= ts < end`` (and inside ``box``), pruning partitions."""
        df = self.read().where(
            partition_filter(months_between(start, end), eras_overlapping(start, end, self.eras))
        )
        df = df.where(
            (F.col("ts") >= ntz(start))
            & (F.col("ts") < ntz(end))
        )
        if box is not None:
            df = df.where(in_box(box))
        return df.select(*FACT_COLUMNS)

    def _ordered(self, routed: DataFrame, floor: int = 1) -> DataFrame:
        """Range-partition on partition columns then key, sort within tasks.

        Range partitioning splits a large month across many tasks (no hot
        task), and each written file holds a contiguous key range. The task
        count follows the plan's size estimate (about ``TARGET_TASK_BYTES`` per
        task).
        """
        n = target_partitions(routed, floor=floor)
        order = list(PARTITION_COLUMNS) + list(FACT_KEY)
        return routed.repartitionByRange(n, *order).sortWithinPartitions(*order)

    def append(self, rows: DataFrame) -> None:
        """Append fact rows, in key order, into their era/year/month folders (routing is strict)."""
        had_stats = self._keeps_stats()
        routed = route(conform(rows, FACT_SCHEMA), self.eras)
        self._ordered(routed).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(self.data_path)
        if had_stats:
            self._write_stats(routed, "append")

    def overwrite_partitions(self, rows: DataFrame, floor: int = 1) -> None:
        """Replace only the partitions present in ``rows`` (dynamic overwrite)."""
        had_stats = self._keeps_stats()
        routed = route(conform(rows, FACT_SCHEMA), self.eras)
        (
            self._ordered(routed, floor)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.data_path)
        )
        if had_stats:
            self._write_stats(routed, "overwrite")

    def ensure_own(self, months: Iterable[tuple[int, int]]) -> None:
        """Raise if the base holds facts of these months, which a rewrite would store twice."""
        months = sorted(set(months))
        if self.base is None or not months:
            return
        months_of_base = FactTable(self.spark, f"{self.path}.none", self.eras, self.base).read_months(months)
        if months_of_base.limit(1).count():
            raise ValueError("the table's base holds facts of these months; reorganize the table first")

    def compact(self, months: Iterable[tuple[int, int]], work_path: str) -> int:
        """Rewrite the given months' partitions as key-ordered files; returns their row count.

        Monthly appends leave several small files per partition. The months'
        rows are copied once to ``work_path`` and then swapped in with a
        dynamic partition overwrite, so other partitions are not touched and
        no row is lost if the job stops before the swap.
        """
        months = list(months)
        if not months:
            return 0
        self.ensure_own(months)
        self.read_months(months).select(*FACT_COLUMNS).write.mode("overwrite").parquet(work_path)
        copy = self.spark.read.schema(FACT_SCHEMA).parquet(work_path)
        self.overwrite_partitions(copy)
        return copy.count()

    def write_new(self, rows: DataFrame, path: str | None = None) -> str:
        """Write ``rows`` as a complete key-ordered layout at ``path`` (default: the table)."""
        target = path or self.data_path
        ensure_in_eras(rows, self.eras)
        routed = route(conform(rows, FACT_SCHEMA), self.eras)
        self._ordered(routed).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(
            target
        )
        written = self.spark.read.schema(PARTITIONED_FACT_SCHEMA).parquet(target)
        self._write_stats(written, "errorifexists", f"{target}/_stats")
        return target

    def reorganize(self, source: DataFrame | None = None) -> str | None:
        """Rewrite the table in key order, and switch to the new copy once it is complete.

        ``source`` are the rows to hold from now on, by default the table's own and its
        base's. The new layout is written beside the current one and its row count is
        checked against the source. Then one new file name makes it the current one.
        Readers that began before go on with the previous layout, whose path is returned
        for the caller to drop when no reader needs it.
        """
        source = self.facts() if source is None else source.select(*FACT_COLUMNS)
        previous = self.data_path if self.exists() else None
        version = f"{len(self.versions) + 1:08d}-{uuid.uuid4().hex[:12]}"
        fresh = f"{self.path}.{version}"
        self.write_new(source, fresh)
        written = self.spark.read.schema(PARTITIONED_FACT_SCHEMA).parquet(fresh).count()
        expected = source.count()
        if written != expected:
            raise RuntimeError(f"reorganized copy has {written} rows, expected {expected}")
        create_file(self.spark, f"{self.path}.versions/{version}")
        self.base = None
        return previous


def partition_summary(facts: DataFrame, eras: Sequence[Era] = DEFAULT_ERAS) -> DataFrame:
    """Rows, distinct cells and time range per era/year/month (NULL era outside)."""
    return (
        route(facts, eras, strict=False)
        .groupBy("era", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("lat", "lon").alias("cells"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _era_case_sql(eras: Sequence[Era] = DEFAULT_ERAS) -> str:
    whens = " ".join(
        f"WHEN ts >= TIMESTAMP '{e.start:%Y-%m-%d %H:%M:%S}' AND ts < TIMESTAMP '{e.end:%Y-%m-%d %H:%M:%S}' THEN '{e.name}'"
        for e in eras
    )
    return f"CASE {whens} END"


# Rows, distinct cells and time range per era (NULL outside every era), year and month.
FACT_PARTITION_SUMMARY_SQL = f"""
SELECT {_era_case_sql()} AS era, year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS rows,
  count(DISTINCT (lat, lon)) AS cells, min(ts) AS first_ts, max(ts) AS last_ts
FROM weather_facts GROUP BY ALL
"""

# The fact rows inside the default time range and sub-box of the range read.
FACT_RANGE_READ_SQL = """
SELECT * FROM weather_facts
WHERE ts >= TIMESTAMP '2023-12-10 00:00:00' AND ts < TIMESTAMP '2023-12-12 00:00:00'
  AND lat BETWEEN -50 AND -20 AND lon BETWEEN 100 AND 130
"""

# Routing of every fact row to its era, year and month.
ERA_PARTITIONED_WRITE_SQL = f"""
SELECT ts, lat, lon, {_era_case_sql()} AS era, year(ts)::INT AS year, month(ts)::INT AS month FROM weather_facts
"""

# The reorganized table holds exactly the fact rows.
FACT_REORGANIZE_SQL = "SELECT * FROM weather_facts"
