"""Exact Jaccard join of documents on their word runs, in the metric space of set distance.

The Jaccard distance obeys the triangle inequality, so two documents whose distances
to a pivot differ by more than the join's radius can't be linked. Pivots help only
where distances differ, though, and unrelated documents all lie at distance 1 from
each other. The join therefore first separates what has nothing in common: linked
sets differ in so few elements that, cut into more parts than that, they agree in
several whole parts. Documents connected through equal parts form a region, and inside
a region pivots and their windows decide which documents need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.shingles import mixed, shingle_set, word_hashes
from gridmart.operators.components import connected_components
from gridmart.session import new_work_dir

SHINGLE_WORDS = 3
PERCENT = 90
CLASS_RATIO = 1.6
# Linked sets agree in one part more for every so many elements in which they may differ.
AGREE_SHARE = 4
# Documents of a region that one task compares; larger regions are split around a pivot.
REGION_ROWS = 512


def size_class(size: int) -> int:
    """Number of the class of set sizes; a class spans a factor of ``CLASS_RATIO``."""
    return int(np.log(size) / np.log(CLASS_RATIO) + 1e-9)


def class_parts(group: int, percent: int) -> tuple[int, int]:
    """Parts that the sets of a size class are cut into, and in how many of them linked sets agree."""
    largest = int(np.ceil(CLASS_RATIO ** (group + 1))) + 1
    differ = largest * (100 - percent) // percent
    agree = 3 + differ // AGREE_SHARE
    return differ + agree, agree


def part_hashes(elements: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Hashes of the parts of a set, for each size class in which it can have a partner.

    If two sets are linked and the smaller has n elements, they differ in at most
    ``(1 - t) / t * n`` elements. Every set is cut into more parts than that by its
    elements' hashes, so linked sets agree in all the parts above that number. A set
    takes part in its own size class and, if a smaller partner may be in the class
    below, in that. Classes so small that no sets but equal ones are linked are left out.
    """
    size, found = len(elements), []
    if not size:
        return found
    for group in sorted({size_class(size), size_class(max(1, -(-size * percent // 100)))}):
        parts, agree = class_parts(group, percent)
        if parts == agree:
            continue
        place = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begin = np.flatnonzero(np.diff(place, prepend=parts))
        sums = np.zeros(parts, dtype=np.uint64)
        sums[place[begin]] = np.add.reduceat(mixed(elements), begin)
        tags = np.arange(parts, dtype=np.uint64) + np.uint64(group << 32)
        found.append((group, mixed(sums + mixed(tags))))
    return found


def shared_counts(pivot: np.ndarray, elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many elements of ``pivot`` each of ``n`` sets has; ``owner`` says whose each element is."""
    place = np.minimum(np.searchsorted(pivot, elements), len(pivot) - 1)
    return np.bincount(owner[pivot[place] == elements], minlength=n)


def linked(shared: np.ndarray, left, right, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (left + right - shared)


def region_links(sets: list[np.ndarray], percent: int, asking: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``sets``, not all links there are.

    Members of the smallest group become pivots one after another, and each is
    compared with the members within the window around it: those whose distance to
    the first pivot differs by no more than the radius. A group whose members have
    all been pivots is complete. The largest group's members need no comparison with
    each other. With ``asking``, only these members become pivots.
    """
    n = len(sets)
    sizes = np.array(list(map(len, sets)))
    elements, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(n), sizes)
    group = np.arange(n)
    links: list[tuple[int, int]] = []

    def compare(pivot: int, some: np.ndarray | None) -> np.ndarray:
        if some is None:
            shared = shared_counts(sets[pivot], elements, owner, n)
            hits = np.flatnonzero(linked(shared, sizes[pivot], sizes, percent))
        else:
            own = np.concatenate([elements[starts[i] : starts[i + 1]] for i in some])
            shared = shared_counts(sets[pivot], own, np.repeat(np.arange(len(some)), sizes[some]), len(some))
            hits = some[linked(shared, sizes[pivot], sizes[some], percent)]
        for other in np.unique(group[hits]):
            if other != group[pivot]:
                links.append((pivot, int(hits[group[hits] == other][0])))
                group[group == other] = group[pivot]
        return shared

    waiting = np.ones(n, dtype=bool) if asking is None else asking.copy()
    first = int(np.flatnonzero(waiting)[0]) if waiting.any() else 0
    shared = compare(first, None)
    distance = 1 - shared / (sizes + sizes[first] - shared)
    waiting[first] = False
    radius = (100 - percent) / 100 + 1e-9
    while waiting.any():
        counts = np.bincount(group, minlength=n)
        if counts.max() == n or (asking is None and waiting.sum() and len(np.unique(group[waiting])) == 1 and counts[group[waiting][0]] == counts.max()):
            break
        places = np.flatnonzero(waiting)
        pivot = int(places[np.argmin(counts[group[places]])])
        waiting[pivot] = False
        near = (np.abs(distance - distance[pivot]) <= radius) & (group != group[pivot])
        if near.any():
            compare(pivot, np.flatnonzero(near))
    return links


def link_documents(
    documents: DataFrame,
    percent: int = PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    region_rows: int = REGION_ROWS,
) -> DataFrame:
    """Component of every document under links of at least ``percent`` % Jaccard similarity.

    A document's set has the runs of ``shingle_words`` words of its whole text, or
    the whole text if it has fewer words. Returns ``doc_id``, ``n_shingles`` (the size
    of the set) and ``component_id``, the smallest ``doc_id`` that links lead to. The
    result is exact but for collisions of 64-bit hashes.

    Null, empty and blank texts have an empty set and are linked with nothing.
    Documents with equal sets are compared once, whatever their number. Repeated rows
    stay repeated; a null ``doc_id`` stands for no component of its own.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "similar")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A set that a task has already cut needs no further parts.
        cut: set[int] = set()
        for batch in batches:
            rows = []
            for words in word_hashes(batch["text"]):
                elements = shingle_set(words, shingle_words)
                key = mixed(np.array([mixed(elements).sum()]))[0] if len(elements) else np.uint64(0)
                known = int(key) in cut
                cut.add(int(key))
                parts = [
                    {"class": group, "hashes": hashes.view(np.int64)}
                    for group, hashes in ([] if known else part_hashes(elements, percent))
                ]
                rows.append((len(elements), key.astype(np.int64), parts))
            yield pd.DataFrame(rows, columns=["n_shingles", "set", "parts"]).assign(doc_id=batch["doc_id"].array)

    kind = "array<struct<class: int, hashes: array<bigint>>>"
    documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        measured, f"n_shingles bigint, set bigint, parts {kind}, doc_id bigint"
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # The parts are dealt out once: what is counted and what is looked up come from the same shuffle.
    parts = (
        sets.select("set", F.explode("parts").alias("cut"))
        .select("set", "cut.class", F.explode("cut.hashes").alias("part"))
        .repartition("part")
    )
    ends = [end(F.struct("set", "class")).alias(name) for end, name in ((F.min, "one"), (F.max, "other"))]
    common = parts.groupBy("part").agg(*ends, F.count("*").alias("times")).where("one < other").select("part", "times")
    shared = parts.join(common.hint("merge"), "part").distinct()
    most = size_class(2**31)
    agree = F.array(*[F.lit(class_parts(group, percent)[1]) for group in range(most + 1)])
    shared = shared.withColumn("agree", F.get(agree, F.col("class")))
    # Linked sets agree in so many parts that one of them is among the rarest of each set's shared parts.
    own = Window.partitionBy("set", "class")
    rarest = (
        shared.withColumn("place", F.row_number().over(own.orderBy("times", "part")))
        .withColumn("number", F.count("*").over(own))
        .where("place <= number - agree + 1")
        .select("set", "part")
    )
    rarest.write.parquet(f"{folder}/parts")
    rarest = spark.read.parquet(f"{folder}/parts")
    # Of the sets that share a part, all hang on the smallest.
    hubs = rarest.groupBy("part").agg(F.min("set").alias("hub"))
    near = rarest.join(hubs, "part").where("set > hub").select("set", "hub").distinct()
    regions = connected_components(near, "set", "hub").toDF("set", "region")
    firsts = sets.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("first_id"))
    regions.join(firsts, "set").where("first_id IS NOT NULL").select("first_id", "region").write.parquet(f"{folder}/regions")
    members = spark.read.parquet(f"{folder}/regions")

    @F.pandas_udf("binary")
    def elements_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(w, shingle_words).tobytes() for w in word_hashes(texts)], dtype=object)

    # The regions grow with the documents, so they are never broadcast.
    # A repeated id names several texts: each is a member, and the id links them.
    documents.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(members.hint("merge"), "first_id").select(
        "region", "first_id", elements_of("text").alias("elements")
    ).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members").where("length(elements) > 0")
    found = region_join(members, percent, region_rows)
    found.write.parquet(f"{folder}/links")
    joined = connected_components(spark.read.parquet(f"{folder}/links")).toDF("first_id", "component")
    by_set = firsts.join(joined, "first_id", "left").select("set", F.coalesce("component", "first_id").alias("component"))
    return sets.join(by_set, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def region_join(members: DataFrame, percent: int, region_rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the members of each region.

    A region of more than ``region_rows`` members is first compared with one pivot.
    What is linked to it is one component. The others, and what lies within the
    window around them, are dealt out in blocks of bounded size.
    """
    sized = members.groupBy("region").agg(F.count("*").alias("n"), F.min("first_id").alias("pivot"))
    small, large = sized.where(F.col("n") <= region_rows), sized.where(F.col("n") > region_rows)

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first_id")
        ids = rows["first_id"].to_numpy()
        links = region_links([np.frombuffer(x, dtype=np.uint64) for x in rows["elements"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"])

    near = members.join(small.select("region"), "region").groupBy("region").applyInPandas(within, "a bigint, b bigint")

    pivots = members.join(large, "region").where("first_id = pivot").groupBy("region", "pivot", "n").agg(F.min("elements").alias("centre"))

    @F.pandas_udf("distance double, linked boolean")
    def compared(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            union = len(a) + len(b) - shared
            # Links have whole numbers to decide them, so that no rounding does.
            out.append((1 - shared / union, 100 * shared >= percent * union))
        return pd.DataFrame(out, columns=["distance", "linked"])

    measured = members.join(pivots, "region").withColumn("to_pivot", compared("elements", "centre"))
    measured = measured.select(*members.columns, "pivot", "n", "to_pivot.*")
    path = new_work_dir(members.sparkSession, "large-regions")
    measured.write.parquet(path)
    to_pivot = members.sparkSession.read.parquet(path).where("linked AND first_id <> pivot")
    to_pivot = to_pivot.select(F.col("first_id").alias("a"), F.col("pivot").alias("b"))

    # Rings as wide as the radius: a link never leads past the next ring. What is linked to the pivot
    # at the full radius is in ring 1, so that its own links into ring 2 are found.
    ring = F.floor(F.col("distance") * 100 / (100 - percent) + 1e-9)
    block_count = F.ceil(F.col("n") / region_rows)

    def ringed() -> DataFrame:
        rows = members.sparkSession.read.parquet(path)
        return rows.withColumn("ring", ring.cast("int")).withColumn("block", F.pmod(F.xxhash64("first_id"), block_count))

    asked = ringed().where("NOT linked").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), block_count - 1)))
    asking = ringed().where("NOT linked").select("region", "ring", "block").distinct()
    reached = F.array(F.col("ring") - 1, F.col("ring"), F.col("ring") + 1)
    given = ringed().select("region", F.explode(reached).alias("ring"), F.col("block").alias("other"), "first_id", "elements")
    given = given.join(asking, ["region", "ring"])

    def across(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []})
        rows = pd.concat([left, right])
        ids = rows["first_id"].to_numpy()
        asking = np.arange(len(rows)) < len(left)
        links = region_links([np.frombuffer(x, dtype=np.uint64) for x in rows["elements"]], percent, asking)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links if ids[i] != ids[j]], columns=["a", "b"])

    keys = ["region", "ring", "block", "other"]
    far = (
        asked.select(*keys, "first_id", "elements")
        .groupBy(*keys)
        .cogroup(given.select(*keys, "first_id", "elements").groupBy(*keys))
        .applyInPandas(across, "a bigint, b bigint")
    )
    return near.union(to_pivot).union(far)
