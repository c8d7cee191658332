"""Document fingerprints from closed syncmers.

A text is read as a sequence of hashed words; where it has no blanks, as in Chinese or Thai,
characters take the place of words. Of all runs of ``k`` units, the closed syncmers are
those whose smallest unit hash lies at an edge of the run. Whether a run is chosen depends
on nothing outside it, so an edit disturbs only the anchors that it touches.

A fingerprint keeps every anchor with its distance from the one before. Two texts are alike
as far as they have the same anchors at the same distances, wherever a passage stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
RUN_WORDS = 5
# A longer run without blanks is read by characters.
LONGEST_WORD = 32
LONG_WORD = rf"(?<!\S)\S{{{LONGEST_WORD + 1}}}"
WORD_OR_CHARACTER = rf"(?<!\S)\S{{1,{LONGEST_WORD}}}(?!\S)|\S"


def _units(text: Column) -> Column:
    """The words of a text, with the characters of overlong ones in their place."""
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    return F.when(text.rlike(LONG_WORD), F.regexp_extract_all(text, F.lit(WORD_OR_CHARACTER), F.lit(0))).otherwise(words)


def _anchor_starts(hashes: Column, k: int) -> Column:
    """Positions (from 0) of the closed syncmers in an array of at least ``k`` hashes, and of its first and last run.

    Two neighbouring anchors start less than ``k`` units apart, so every unit is part of one.
    """
    last = F.size(hashes) - k

    def chosen(i: Column) -> Column:
        inner = [F.get(hashes, i + j) for j in range(1, k - 1)]
        return (F.least(F.get(hashes, i), F.get(hashes, i + k - 1)) <= F.least(*inner)) | (i == 0) | (i == last)

    return F.filter(F.sequence(F.lit(0), last), chosen)


def with_anchors(rows: DataFrame, text: str, anchors: str, k: int = RUN_WORDS) -> DataFrame:
    """Add ``anchors``, an array of (position, hash) of the text's closed syncmers.

    Positions count words from 0, or characters inside a run of more than ``LONGEST_WORD``
    without blanks. A text of fewer than ``k`` units is one anchor as a whole; a null or
    blank one has none. Texts of any length are read whole. A column called ``anchors`` is
    replaced, as are ``{anchors}_words`` and ``{anchors}_starts``.
    """
    words, starts = f"{anchors}_words", f"{anchors}_starts"
    n = F.size(words)
    hashed = F.transform(_units(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))
    run = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)])
    anchor = lambda i, h: F.struct(i.alias("position"), h.alias("hash"))
    nothing = F.expr("CAST(array() AS ARRAY<STRUCT<position: INT, hash: BIGINT>>)")
    return (
        rows.withColumn(words, hashed)
        .withColumn(starts, F.when(n >= k, _anchor_starts(F.col(words), k)))
        .withColumn(
            anchors,
            F.when(n >= k, F.transform(starts, lambda i: anchor(i, run(i))))
            .when(n > 0, F.array(anchor(F.lit(0), F.xxhash64(words))))
            .otherwise(nothing),
        )
        .drop(words, starts)
    )


def sketch(anchors: Column) -> Column:
    """An integer for every anchor, from its hash and its distance from the anchor before."""
    before = lambda i: F.coalesce(F.get(anchors, i - 1)["position"], F.lit(0))
    return F.transform(anchors, lambda a, i: F.hash(a["hash"], a["position"] - before(i)))


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: 8 hexadecimal digits for each anchor, in the order of the text."""
    digits = lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.array_join(F.transform(sketched, digits), "")


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two texts' anchors, positions included.

    Two empty sketches are alike (1), an empty one and any other are not (0).
    """
    together = F.size(F.array_union(left, right))
    return F.when(together == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / together)


def with_sketches(rows: DataFrame, texts: dict[str, str], k: int = RUN_WORDS) -> DataFrame:
    """Add a sketch of all anchors for every ``{text column: name of its sketch}``.

    Null texts are read as empty. Equal texts have equal sketches, and a changed word or
    character changes the sketch. An empty table stays empty; repeated rows are kept. Of
    the other columns, only those named like a sketch or its ``_anchors`` are replaced.
    """
    for text, name in texts.items():
        rows = with_anchors(rows, text, f"{name}_anchors", k)
        rows = rows.withColumn(name, sketch(F.col(f"{name}_anchors"))).drop(f"{name}_anchors")
    return rows
