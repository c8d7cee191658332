"""Typed readers for the tables a load works with.

Schemas are given explicitly, so a scan never infers or merges footers and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.settings import FACT_MEASURES, WIND_COLUMNS

_F = T.FloatType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_S = T.StringType()
_L = T.LongType()

CELL_VALUES_SCHEMA = T.StructType(
    [
        T.StructField("object_key", _S),
        T.StructField("variable", _S),
        T.StructField("time0", _TS),
        T.StructField("lat", _D),
        T.StructField("lon", _D),
        T.StructField("value", _F),
        T.StructField("published_at", _TS),
    ]
)

GRID_FRAMES_SCHEMA = T.StructType(
    [
        T.StructField("object_key", _S),
        T.StructField("variable", _S),
        T.StructField("time0", _TS),
        T.StructField("lats", T.ArrayType(_D)),
        T.StructField("lons", T.ArrayType(_D)),
        T.StructField("cells", T.ArrayType(T.ArrayType(_F))),
    ]
)

FACT_SCHEMA = T.StructType(
    [T.StructField("ts", _TS), T.StructField("lat", _D), T.StructField("lon", _D)]
    + [T.StructField(m, _F) for m in FACT_MEASURES + WIND_COLUMNS]
)

TEMPERATURE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("ts", _TS),
        T.StructField("lat", _D),
        T.StructField("lon", _D),
        T.StructField("air_temperature_at_2_metres", _F),
    ]
)

ARCHIVE_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("object_key", _S),
        T.StructField("size_bytes", _L),
        T.StructField("last_modified", _TS),
        T.StructField("etag", _S),
    ]
)

LOAD_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("run_date", _TS),
        T.StructField("run_kind", _S),
        T.StructField("state", _S),
        T.StructField("started_at", _TS),
        T.StructField("finished_at", _TS),
        T.StructField("rows_inserted", _L),
    ]
)

SCHEMAS = {
    "cell_values": CELL_VALUES_SCHEMA,
    "grid_frames": GRID_FRAMES_SCHEMA,
    "weather_facts": FACT_SCHEMA,
    "temperature_history": TEMPERATURE_HISTORY_SCHEMA,
    "archive_objects": ARCHIVE_OBJECTS_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, each cast to its declared type.

    Keys become TIMESTAMP_NTZ and DOUBLE and measures are narrowed to FLOAT,
    whatever the source produced; a missing column fails with its name.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_values")


def grid_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_frames")


def weather_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_facts")


def temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperature_history")


def archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_objects")


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")
