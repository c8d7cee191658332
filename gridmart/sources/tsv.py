"""Headerless tab-separated text: export of staging tables and typed bulk load.

The export writes fields in the order ``lat, lon, time0, value``, numbers as
shortest round-trip decimal text, times as ``yyyy-MM-dd HH:mm:ss`` with a
six-digit fraction only when the microseconds are not zero, and NaN or NULL
as an empty field.

The bulk load binds fields by position and is all-or-nothing: every field is
parsed inside the write job, and a bad field raises in its task, so the job
aborts before its commit and the target gets no files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.functions.columns import is_number, timestamp_text

STAGING_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("time0", T.TimestampNTZType()),
        T.StructField("value", T.FloatType()),
    ]
)


# A decimal number, with an exponent if need be, or one of the names of what is not a finite one.
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"


def export_tsv(staging: DataFrame, path: str, value_column: str) -> None:
    """Write ``lat, lon, time0, value`` as headerless TSV files under ``path``."""
    v = F.col(value_column)
    text = staging.select(
        F.col("lat").cast("string").alias("lat"),
        F.col("lon").cast("string").alias("lon"),
        timestamp_text("time0").alias("time0"),
        F.when(is_number(v), v.cast("string")).alias("value"),
    )
    (
        text.write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", "false")
        .option("nullValue", "")
        .option("quote", "")
        .csv(path)
    )


def read_tsv(spark: SparkSession, path: str, schema: T.StructType = STAGING_TEXT_SCHEMA) -> DataFrame:
    """Read exported TSV back by position with a typed schema; empty fields are NULL."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


class BulkLoadError(ValueError):
    """A field did not parse or was empty; nothing was loaded."""


def _parse(raw, dtype: T.DataType, name: str, empty_as_null: bool):
    """Parse one text field; raise in the task on a bad (or, by default, empty) field."""
    empty = raw.isNull() | (raw == "")
    if isinstance(dtype, T.TimestampNTZType):
        parsed = F.when(~empty, F.to_timestamp_ntz(raw, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Spark would also take letters after a number, such as 3.5f.
        parsed = F.when(~empty & raw.rlike(NUMBER), raw.try_cast(dtype))
    else:
        parsed = F.when(~empty, raw.try_cast(dtype))
    bad = ~empty & parsed.isNull()
    out = F.when(
        bad,
        F.raise_error(F.concat(F.lit(f"field {name} does not parse as {dtype.simpleString()}: "), raw)),
    )
    if empty_as_null:
        out = out.when(empty, F.lit(None).cast(dtype))
    else:
        out = out.when(
            empty, F.raise_error(F.lit(f"empty field {name}; pass empty_as_null to store NULL"))
        )
    return out.otherwise(parsed).cast(dtype).alias(name)


def bulk_load_tsv(
    spark: SparkSession,
    source: str,
    target: str,
    schema: T.StructType = STAGING_TEXT_SCHEMA,
    empty_as_null: bool = False,
) -> DataFrame:
    """Append headerless TSV files to a typed Parquet table, all or nothing.

    Every line must have one field for each column, a blank one too. Each field is parsed
    to its declared type in the same job that writes, and the appended table is returned.
    """
    fields = F.split("value", "\t", -1)
    count = F.size(fields)
    wrong = F.raise_error(F.concat(F.lit(f"{len(schema)} fields expected, found "), count.cast("string")))
    lines = spark.read.text(source).select(F.when(count == len(schema), fields).otherwise(wrong).alias("fields"))
    raw = lines.select(*[F.col("fields")[i].alias(f.name) for i, f in enumerate(schema.fields)])
    typed = raw.select(
        *[_parse(F.col(f.name), f.dataType, f.name, empty_as_null) for f in schema.fields]
    )
    try:
        typed.write.mode("append").parquet(target)
    except Exception as exc:
        raise BulkLoadError(f"bulk load of {source} failed; nothing was appended: {exc}") from exc
    return spark.read.schema(schema).parquet(target)


# January 2024 air-temperature staging rows as read back from text: NaN and NULL become NULL.
TSV_EXPORT_SQL = """
WITH latest AS (
  SELECT object_key, max(published_at) AS p FROM cell_values
  WHERE variable = 'air_temperature_at_2_metres'
    AND time0 >= TIMESTAMP '2024-01-01 00:00:00' AND time0 < TIMESTAMP '2024-02-01 00:00:00'
  GROUP BY object_key)
SELECT lat, lon, time0, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM (
  SELECT DISTINCT c.lat, c.lon, c.time0, c.value
  FROM cell_values c JOIN latest l ON c.object_key = l.object_key AND c.published_at = l.p
  WHERE c.variable = 'air_temperature_at_2_metres'
    AND c.time0 >= TIMESTAMP '2024-01-01 00:00:00' AND c.time0 < TIMESTAMP '2024-02-01 00:00:00'
    AND c.lat BETWEEN -50 AND 10 AND c.lon BETWEEN 100 AND 150)
"""
