"""Stretches of text that repeat a sequence of words again and again.

Periods are searched one octave at a time, from ``P`` up to ``2P`` words. A document is cut
into tiles that overlap by four times the octave's longest period, so every tile can be
searched alone and still shows enough of each run. Inside a tile, boundaries lie ``P``
words apart. A run crosses a boundary from which ``2P`` words come again one period later,
and from there it is followed to both sides. Pieces of a run that lies in several tiles
meet again by document and period, where they are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridmart.session import stored

# A run repeats its period this often at least, and has this many words at least.
LEAST_REPEATS = 4
LEAST_WORDS = 6

# Words of a tile, unless its octave needs more; an octave's tiles have 32 times its shortest period.
TILE_WORDS = 1 << 18
TILE_PERIODS = 32

TILES = "id {id}, digest long, first long, from_octave int, to_octave int, words binary"
PIECES = "id {id}, digest long, period long, start long, stop long"


def word_list(text: str | None) -> list[bytes]:
    """Words between blanks and the control characters from tab to carriage return."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_numbers(words: list[bytes]) -> np.ndarray:
    """The same number for the same word."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words))


def tiles_of(length: int, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """First word, end, first octave and end of the octaves of every tile of a document.

    Octaves whose periods are short against ``tile_words`` share their tiles.
    """
    octaves = max(0, (length // LEAST_REPEATS).bit_length())
    shared = min(octaves, max(1, (tile_words // TILE_PERIODS).bit_length()))
    for begin, end in [(0, shared), *((o, o + 1) for o in range(shared, octaves))]:
        if begin < end:
            shortest = 1 << (end - 1)
            width, overlap = max(tile_words, TILE_PERIODS * shortest), 2 * LEAST_REPEATS * shortest
            for first in range(0, max(1, length - overlap), width - overlap):
                yield first, min(length, first + width), begin, end


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    h = (a ^ (b >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def is_repetition(period: np.ndarray, following: np.ndarray) -> bool:
    """Whether a period consists of a shorter one several times; ``following`` goes on after it."""
    size = len(period)
    whole = np.concatenate((period, following))
    return any(
        size % parts == 0 and np.array_equal(period, whole[size // parts : size // parts + size])
        for parts in prime_factors(size)
    )


def prime_factors(number: int) -> set[int]:
    found, factor = set(), 2
    while factor * factor <= number:
        while number % factor == 0:
            found.add(factor)
            number //= factor
        factor += 1
    return found | ({number} if number > 1 else set())


def solve(words: np.ndarray, from_octave: int, to_octave: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of every run in a tile whose period lies in the given octaves."""
    n = len(words)
    blocks = mixed(words.astype(np.uint64) + np.uint64(1), np.uint64(0x165667B19E3779F9) * np.ones(n, np.uint64))
    for octave in range(to_octave):
        shortest = 1 << octave
        if n < LEAST_REPEATS * shortest:
            return
        # Hashes of the 2P words from each place on.
        blocks = mixed(blocks[:-shortest], blocks[shortest:])
        if octave < from_octave:
            continue
        boundaries = n // shortest - 2
        ahead = np.zeros(boundaries * shortest, np.uint64)
        later = blocks[shortest : shortest + len(ahead)]
        ahead[: len(later)] = later
        again = ahead.reshape(boundaries, shortest) == blocks[: boundaries * shortest : shortest, None][:boundaries]
        crossed = np.flatnonzero(again.any(axis=1))
        periods = shortest + again[crossed].argmax(axis=1)
        for period in np.unique(periods):
            same = np.zeros(n - period + 2, np.int8)
            same[1:-1] = words[:-period] == words[period:]
            edges = np.flatnonzero(np.diff(same))
            # The stretch around each boundary in which every word agrees with the one a period later.
            around = np.searchsorted(edges, crossed[periods == period] * shortest, "right") - 1
            for place in np.unique(around[(around >= 0) & (around % 2 == 0)]):
                start, stop = edges[place], edges[place + 1]
                if stop - start < (LEAST_REPEATS - 1) * period:
                    continue
                if not is_repetition(words[start : start + period], words[start + period : start + 2 * period]):
                    yield int(period), int(start), int(stop + period)


def pieces(batch: pa.RecordBatch, tiles: Iterator[tuple[int, int, int, int, np.ndarray]]) -> pa.RecordBatch:
    """The runs of tiles, each with the number of its row in ``batch`` and its place in the document."""
    found = [
        (row, period, first + start, first + stop)
        for row, first, from_octave, to_octave, words in tiles
        for period, start, stop in solve(words, from_octave, to_octave)
    ]
    rows, *columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
    whose = [batch.column(name).take(pa.array(rows)) for name in ("id", "digest")]
    return pa.RecordBatch.from_arrays(whose + [pa.array(c) for c in columns], ["id", "digest", "period", "start", "stop"])


def document_tiles(batch: pa.RecordBatch, tile_words: int) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    for row, text in enumerate(batch.column("text")):
        words = word_numbers(word_list(text.as_py()))
        for first, end, from_octave, to_octave in tiles_of(len(words), tile_words):
            yield row, first, from_octave, to_octave, words[first:end]


def search_documents(tile_words: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pieces(batch, document_tiles(batch, tile_words))

    return search


def cut_documents(tile_words: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, from_octave, to_octave, words in document_tiles(batch, tile_words):
                whose = [batch.column(name).slice(row, 1) for name in ("id", "digest")]
                octaves = [pa.array([o], pa.int32()) for o in (from_octave, to_octave)]
                columns = [*whose, pa.array([first]), *octaves, pa.array([words.tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "first", "from_octave", "to_octave", "words"])

    return cut


def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = zip(*[batch.column(name).to_pylist() for name in ("first", "from_octave", "to_octave")], strict=True)
        yield pieces(
            batch,
            ((row, *place, np.frombuffer(batch.column("words")[row].as_buffer(), np.int32)) for row, place in enumerate(places)),
        )


def joined(found: DataFrame) -> DataFrame:
    """Whole runs from their pieces. Pieces of one run share a period at least; different runs share less."""
    in_order = Window.partitionBy("id", "digest", "period").orderBy("start", "stop")
    reach = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reach - F.col("period"), F.lit(True)).cast("int")
    return (
        found.withColumn("begins", begins)
        .withColumn("number", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "digest", "period", "number")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
        .where(F.col("length") >= LEAST_WORDS)
        .drop("number")
    )


@F.pandas_udf(StringType())
def without(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
    """Words of each text outside the given stretches, joined by one blank."""

    def left(text: str | None, first: np.ndarray | None, last: np.ndarray | None) -> str:
        words = word_list(text)
        if first is not None and len(first):
            kept = np.ones(len(words), bool)
            for begin, end in zip(first, last, strict=True):
                kept[begin:end] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        return b" ".join(words).decode("utf-8", "surrogatepass")

    return pd.Series([left(*row) for row in zip(texts, begins, ends, strict=True)], dtype=object)


def collapse_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", tile_words: int = TILE_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document.

    ``runs`` lists ``start`` (a word's number, from 0), ``period`` and ``length`` of every
    stretch of at least ``LEAST_WORDS`` words that repeats its shortest period
    ``LEAST_REPEATS`` times or more and can't be extended, by start and period. ``collapsed``
    has the text's words, joined by one blank, less those that lie in a run after its first
    period. A text that is null or has no words has no runs and collapses to nothing.

    Repeated rows stay repeated, and ids may be null or shared by different texts. Columns
    of ``documents`` that bear the name of an added column are replaced.

    A document that doesn't fit into one tile is cut up first, and its tiles are dealt to
    all tasks. The list of runs grows with the documents, so it is never broadcast: it meets
    the texts in a shuffle.
    """
    rows = documents.select(
        F.struct(*[F.col(c) for c in documents.columns if c not in ("runs", "collapsed")]).alias("document"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("digest"),
        F.col(text).alias("text"),
    )
    texts = rows.select("id", "digest", "text")
    id_type = rows.schema["id"].dataType.simpleString()
    # A word and the blank after it take two bytes at least.
    long = F.octet_length("text") > 2 * tile_words
    tiles = texts.where(long).mapInArrow(cut_documents(tile_words), TILES.format(id=id_type))
    found = texts.where(~long).mapInArrow(search_documents(tile_words), PIECES.format(id=id_type)).union(
        tiles.repartition("id", "digest", "first", "from_octave").mapInArrow(search_tiles, PIECES.format(id=id_type))
    )
    listed = F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    runs = stored(joined(found).groupBy(F.col("id").alias("of"), F.col("digest").alias("same")).agg(listed), "runs")
    begins = F.transform("runs", lambda r: r["start"] + r["period"])
    ends = F.transform("runs", lambda r: r["start"] + r["length"])
    none = F.array().cast(runs.schema["runs"].dataType)
    return rows.join(runs.hint("merge"), F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left").select(
        "document.*", F.coalesce("runs", none).alias("runs"), without("text", begins, ends).alias("collapsed")
    )
