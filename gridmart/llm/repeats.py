"""Exact removal of byte strings that occur earlier in the corpus.

Sorting every suffix of the corpus would settle which strings repeat, but takes many
times the corpus in shuffled data. As in the difference-cover algorithm, only a
sample of positions is sorted and named, and the sample is a cover: wherever two
strings of ``length`` bytes are equal, both have a sampled position at the same place.
Here the content picks it, as the place of the smallest hash among the string's short
grams, so one position in about 30 suffices.

Sampled positions whose gram is found in one document only are done with. The others
are named by the whole stretch of text around them that their strings span. A name
that a smaller document has settles all strings of the stretch at once. Where one gram
has several names, and only there, the remaining strings are merged in one by one:
equal strings meet, and all but the earliest are repeats.

Grams, names and strings travel as packed hashes, sorted and compared with their
neighbours in buckets. Each lot of documents first settles what it can by itself, so
a passage that very many documents share reaches its bucket once for each lot.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.shingles import lots, mixed, tables
from gridmart.session import new_work_dir

LENGTH = 100
GRAM = 40
BYTES_PER_BUCKET = 32 * 1024 * 1024
LEAST_BUCKETS = 64
KEYS_PER_LOT = 2_000_000
CODES = np.random.default_rng(89).integers(1, 2**64, size=256, dtype=np.uint64)


@dataclass(frozen=True)
class Stretches:
    """The sampled positions of one text, each with the strings that picked it.

    ``first`` and ``last`` are the starts of the first and last such string, ``gram``
    and ``name`` hashes of the gram at the position and of the stretch they span.
    """

    sums: np.ndarray
    down: np.ndarray
    length: int
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray
    name: np.ndarray

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the strings of the chosen stretches."""
        counts = (self.last - self.first + 1)[chosen]
        skip = np.repeat(self.first[chosen] - (np.cumsum(counts) - counts), counts)
        starts = np.arange(counts.sum()) + skip
        return starts, mixed((self.sums[starts + self.length] - self.sums[starts]) * self.down[starts])


def stretches(texts: Iterable[str | None], length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[bytes, Stretches | None]]:
    """Each text's UTF-8 bytes and sampled positions; None for texts shorter than ``length``."""
    for lot in lots(texts):
        size = sum(map(len, lot))
        if size < length:
            yield from ((data, None) for data in lot)
            continue
        up, down = tables(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(CODES[np.frombuffer(b"".join(lot), dtype=np.uint8)] * up[:size], out=sums[1:])
        grams = mixed((sums[gram:] - sums[:-gram]) * down[: size - gram + 1])
        # The place replaces the low bits, so of equal grams the first counts as the smallest.
        bits = np.uint64(max(1, int(size).bit_length()))
        lowest = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
        span, reach = length - gram + 1, 1
        while 2 * reach <= span:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        if span > reach:
            lowest = np.minimum(lowest[: reach - span], lowest[span - reach :])
        places = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        begin = 0
        for data in lot:
            n = len(data) - length + 1
            if n < 1:
                yield data, None
            else:
                own = places[begin : begin + n]
                first = np.flatnonzero(np.diff(own, prepend=-1))
                last = np.append(first[1:], n) - 1
                here = begin + first
                spanned = (sums[begin + last + length] - sums[here]) * down[here]
                name = mixed(mixed(spanned) + (own[first] - here).astype(np.uint64))
                text = slice(begin, begin + len(data) + 1)
                yield data, Stretches(sums[text], down[text], length, first, last, grams[own[first]], name)
            begin += len(data)


@dataclass(frozen=True)
class Held:
    """Keys that documents hold, each with a value.

    If ``late``, the value is the document, and the question is whether a smaller one
    holds the key too. If not, it is whether the key has several values.
    """

    late: bool
    keys: np.ndarray
    values: np.ndarray
    docs: np.ndarray

    def settle(self) -> tuple[Held, np.ndarray, np.ndarray]:
        """All rows in order of their keys, which of them get a yes, and which speak for their key elsewhere."""
        order = np.lexsort((self.docs, self.values, self.keys))
        rows = Held(self.late, self.keys[order], self.values[order], self.docs[order])
        first = np.flatnonzero(np.diff(rows.keys, prepend=~rows.keys[:1]))
        last = np.append(first, len(order))[1:] - 1
        lowest, highest = (np.repeat(rows.values[at], last - first + 1) for at in (first, last))
        speaks = np.zeros(len(order), dtype=bool)
        speaks[first] = True
        if not self.late:
            speaks[last[rows.values[first] != rows.values[last]]] = True
        return rows, lowest < (rows.values if self.late else highest), speaks

    def packs(self, buckets: int) -> pd.DataFrame:
        """Settle what this lot can, and pack that and the open questions by bucket."""
        rows, yes, speaks = self.settle()
        found = []
        # What is settled may go anywhere, so it is dealt by document.
        for settled, chosen, dealt in ((True, yes, rows.docs), (False, speaks, rows.keys)):
            bucket = (dealt[chosen].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, begin = np.unique(bucket[order], return_index=True)
            columns = [c[chosen][order] for c in (rows.keys, rows.values, rows.docs)]
            for number, i, j in zip(numbers.tolist(), begin, np.append(begin, len(order))[1:], strict=True):
                found.append((number, self.late, settled, *[c[i:j].tobytes() for c in columns]))
        return pd.DataFrame(found, columns=["bucket", "late", "settled", "keys", "values", "docs"])


PACKS = "bucket bigint, late boolean, settled boolean, keys binary, values binary, docs binary"


def _in_lots(held: Iterable[tuple[bool, int, np.ndarray, np.ndarray | None]], buckets: int) -> Iterator[pd.DataFrame]:
    """Packs of ``(late, document, keys, values)``; without values, the document is the value."""
    waiting: dict[bool, list[tuple[np.ndarray, ...]]] = {}
    size = 0

    def packed() -> Iterator[pd.DataFrame]:
        for late, rows in waiting.items():
            yield Held(late, *map(np.concatenate, zip(*rows, strict=True))).packs(buckets)
        waiting.clear()

    for late, doc_id, keys, values in held:
        if len(keys):
            docs = np.full(len(keys), doc_id, dtype=np.int64)
            waiting.setdefault(late, []).append((keys, docs if values is None else values, docs))
            size += len(keys)
        if size >= KEYS_PER_LOT:
            yield from packed()
            size = 0
    yield from packed()


def _answers(group: pd.DataFrame) -> pd.DataFrame:
    """The documents and keys of one bucket that get a yes."""
    late = bool(group["late"].iloc[0])
    column = lambda rows, name: np.frombuffer(b"".join(rows[name]), dtype=np.int64)
    read = lambda rows: Held(late, column(rows, "keys"), column(rows, "values"), column(rows, "docs"))
    settled, (rows, yes, _) = read(group[group["settled"]]), read(group[~group["settled"]]).settle()
    keys, docs = np.append(settled.keys, rows.keys[yes]), np.append(settled.docs, rows.docs[yes])
    return pd.DataFrame({"late": late, "doc_id": docs, "key": keys})


def _answered(packs: DataFrame) -> DataFrame:
    """One row for each document that got a yes, with its keys by question."""
    rows = packs.groupBy("bucket", "late").applyInPandas(_answers, "late boolean, doc_id bigint, key bigint")
    return rows.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("late"), F.col("key"))).alias("late"),
        F.collect_set(F.when(~F.col("late"), F.col("key"))).alias("several"),
    )


def _longs(values: np.ndarray) -> np.ndarray:
    return np.unique(values).view(np.int64)


def _isin(values: np.ndarray, some) -> np.ndarray:
    return np.isin(values, np.asarray([] if some is None else some, dtype=np.int64).view(np.uint64))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Drop every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier is in a document with a smaller ``doc_id``, or before in the same text.
    Strings are judged on the texts as given, as UTF-8, and never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` of what is left, and ``kept``, the text that is left where bytes
    were removed (a character cut in two is dropped whole), else null.

    Null texts count as empty. Texts of fewer than ``length`` bytes lose nothing.
    Rows that share a ``doc_id`` lose nothing to each other, and rows without one are
    returned as they are. The result is exact but for collisions of 64-bit hashes.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "repeats")
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id IS NOT NULL")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, n_bytes // BYTES_PER_BUCKET)

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def held():
            for batch in batches:
                for (_, found), doc_id in zip(stretches(batch["text"], length), batch["doc_id"], strict=True):
                    if found:
                        grams = _longs(found.gram)
                        yield False, doc_id, grams, None
                        if len(grams) < len(found.gram):
                            # Two values for a key of its own keep a text that may repeat itself.
                            yield False, doc_id, np.full(2, doc_id), np.arange(2)

        yield from _in_lots(held(), buckets)

    shared = _answered(known.mapInPandas(sampled, PACKS)).select("doc_id", F.col("several").alias("grams"))
    # Stored by document, so that the texts are shuffled once and not for every join.
    name = f"repeats_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = known.join(shared, "doc_id").repartition(parts, "doc_id")
    chosen.write.bucketBy(parts, "doc_id").option("path", f"{folder}/texts").saveAsTable(name)
    texts = spark.table(name)

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def held():
            for batch in batches:
                every = zip(stretches(batch["text"], length), batch["doc_id"], batch["grams"], strict=True)
                for (_, found), doc_id, some in every:
                    if found:
                        chosen = _isin(found.gram, some)
                        names, at = np.unique(found.name[chosen], return_index=True)
                        yield True, doc_id, names.view(np.int64), None
                        yield False, doc_id, found.gram[chosen][at].view(np.int64), names.view(np.int64)

        yield from _in_lots(held(), buckets)

    _answered(texts.mapInPandas(named, PACKS)).write.parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names").withColumnRenamed("late", "repeated")

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def held():
            for batch in batches:
                every = zip(
                    stretches(batch["text"], length), batch["doc_id"], batch["repeated"], batch["several"], strict=True
                )
                for (_, found), doc_id, repeated, several in every:
                    if found:
                        opened = _isin(found.gram, several) & ~_isin(found.name, repeated)
                        yield True, doc_id, _longs(found.strings(opened)[1]), None

        yield from _in_lots(held(), buckets)

    opened = texts.select("doc_id", "text").join(names.where("size(several) > 0"), "doc_id")
    late = _answered(opened.mapInPandas(merged, PACKS)).select("doc_id", F.col("late").alias("strings"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for (data, found), some, strings in zip(
                stretches(batch["text"], length), batch["repeated"], batch["strings"], strict=True
            ):
                removed = removed_bytes(data, found, some, strings)
                left = np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()
                rows.append(
                    (
                        hashlib.sha256(data).hexdigest(),
                        int(removed.sum()),
                        int(np.count_nonzero(np.diff(removed, prepend=False) & removed)),
                        hashlib.sha256(left).hexdigest(),
                        left.decode("utf-8", "ignore"),
                    )
                )
            columns = ["sha256", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pd.DataFrame(rows, columns=columns).assign(doc_id=batch["doc_id"].array)

    marked = (
        texts.select("doc_id", "text")
        .join(names.select("doc_id", "repeated"), "doc_id", "left")
        .join(late, "doc_id", "left")
    )
    kind = "sha256 string, n_removed bigint, n_spans bigint, kept_sha256 string, kept string, doc_id bigint"
    changed = marked.mapInPandas(cut, kind).where("n_removed > 0").dropDuplicates(["doc_id", "sha256"])
    every = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    return every.join(changed, ["doc_id", "sha256"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        "kept",
        "sha256",
    )


def removed_bytes(data: bytes, found: Stretches | None, names, strings) -> np.ndarray:
    """Which bytes lie in a string that starts earlier.

    ``names`` are the stretches and ``strings`` the single strings that an earlier
    document has; those that the text itself has before are found here.
    """
    if not found:
        return np.zeros(len(data), dtype=bool)
    whole = _isin(found.name, names)
    begins, ends = [found.first[whole]], [found.last[whole] + found.length]
    if strings is not None and len(strings):
        starts, hashes = found.strings(~whole)
        late = starts[_isin(hashes, strings)]
        begins, ends = [*begins, late], [*ends, late + found.length]
    grams, times = np.unique(found.gram, return_counts=True)
    if len(grams) < len(found.gram):
        starts, hashes = found.strings(np.isin(found.gram, grams[times > 1]))
        late = np.delete(starts, np.unique(hashes, return_index=True)[1])
        begins, ends = [*begins, late], [*ends, late + found.length]
    size = len(data) + 1
    depth = np.bincount(np.concatenate(begins), minlength=size) - np.bincount(np.concatenate(ends), minlength=size)
    return np.cumsum(depth)[:-1] > 0
