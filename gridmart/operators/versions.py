"""File versions: pick each decoded object's current publication, remove repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.columns import ntz
from gridmart.session import stored


def latest_publications(cells: DataFrame) -> DataFrame:
    """One row per object_key with its greatest published_at.

    The result has one row per archive file.
    """
    return cells.groupBy("object_key").agg(F.max("published_at").alias("published_at"))


def current_version(cells: DataFrame, as_of=None, latest: DataFrame | None = None) -> DataFrame:
    """Rows of each object's latest publication (optionally as known at ``as_of``).

    The per-object maxima are a partial aggregate, stored as one row per file. While
    that table is small, Spark broadcasts it and the cell rows are never shuffled here. A caller that already holds the
    ``latest`` table (``object_key, published_at``) passes it to save the scan.
    """
    if as_of is not None:
        cells = cells.where(F.col("published_at") <= ntz(as_of))
    if latest is None:
        latest = stored(latest_publications(cells))
    return cells.join(latest, ["object_key", "published_at"], "left_semi")


def distinct_rows(df: DataFrame, keep_sign: Sequence[str] = ("value",)) -> DataFrame:
    """Exact ``distinct`` that keeps the stored bits of float columns.

    Grouping normalises -0.0 to 0.0 (and all NaNs to one NaN); the columns in
    ``keep_sign`` are grouped under an alias and re-emitted through ``min``,
    which returns one of the stored values unchanged.
    """
    group = [F.col(c).alias(f"__g_{c}") if c in keep_sign else F.col(c) for c in df.columns]
    aggs = [F.min(c).alias(c) for c in df.columns if c in keep_sign]
    return df.groupBy(*group).agg(*aggs).select(*df.columns)
