"""Allow and block lists for URLs, matched through hashed host and path expressions.

Every URL is expanded into the expressions a rule could be written as: each
suffix of its host, joined to each prefix of its path that some rule is long
enough to name. The expressions meet the rules in an equi-join on the first
bytes of their SHA-256 digest; the full digest then confirms the match, and the
longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH_PREFIX_HEX = 8
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and its parent domains: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.", -1)
    starts = F.sequence(F.lit(1), F.size(labels))
    return F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = DEFAULT_VERDICT,
    hash_prefix_hex: int = HASH_PREFIX_HEX,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns ``rule`` (a host, then a path that begins with
    ``/``, such as ``example.org/news/``) and ``verdict``. A rule fits its host
    and all subdomains when the URL's path starts with the rule's path. The
    longest fitting rule wins; of two equally long ones, the one with the longer
    host. Without a fitting rule, ``rule`` is null and ``verdict`` is ``default``.

    A null URL or one without ``://`` has an empty host and path and fits no
    rule. Repeated rows stay repeated. Columns of ``pages`` that bear the name of
    an added column are replaced. Rules that are null or have no ``/`` are left
    out; of rules given twice, the alphabetically last verdict holds.

    Each distinct host and path is looked up once, so a URL that fills a third of
    the table costs one lookup.
    """
    added = ("host", "path", "rule", "verdict")
    kept = pages.select(*[c for c in pages.columns if c not in added])
    split = kept.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})

    digest = F.sha2(F.col("rule"), 256)
    known = (
        rules.where(F.instr("rule", "/") > 0)
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            "rule",
            "verdict",
            (F.instr("rule", "/") - 1).alias("host_length"),
            digest.alias("digest"),
            F.substring(digest, 1, hash_prefix_hex).alias("short"),
        )
    )
    # One number for each length that a rule's path has: bounded by the longest rule.
    lengths = [
        r[0]
        for r in known.select((F.length("rule") - F.col("host_length")).alias("n")).distinct().collect()
    ]
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)])

    addresses = split.select("host", "path").where("host != ''").distinct()
    expressions = (
        addresses.select("host", "path", F.explode(host_suffixes(F.col("host"))).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.array_compact(prefixes)).alias("prefix"))
        .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("full"))
        .withColumn("short", F.substring("full", 1, hash_prefix_hex))
    ) if lengths else addresses.select("host", "path", F.lit("").alias("full"), F.lit("").alias("short"))
    longest = F.struct(F.length("rule"), "host_length", "rule", "verdict")
    decided = (
        expressions.join(known, "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(longest).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return split.join(decided, ["host", "path"], "left").select(
        *kept.columns,
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
