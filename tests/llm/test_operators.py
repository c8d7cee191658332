"""Operators for training data against plain versions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash

from gridmart.llm import extraction, language, mixing, neighbours, pieces, quality, repeats, similar, syncmers, url_filter
from gridmart.operators.components import connected_components

from . import brute

ODD_TEXTS = [(900, None), (901, ""), (902, " \t\n"), (903, "a"), (904, "A b"), (905, "a B"), (906, "x" * 3000), (None, "a b c")]
DOCUMENTS = "doc_id long, text string, source string, n_chars long"


def near_copies(seed: int, groups: int = 5, copies: int = 40) -> list[tuple[int, str]]:
    """Families of made-up texts, each copied again and again with a few words changed."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(2000)]
    rows: list[tuple[int, str]] = []
    for group in range(groups):
        base = [rng.choice(words) for _ in range(50 + 40 * group)]
        current = list(base)
        for copy in range(copies):
            if copy % 7 == 0:
                current = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                current[rng.randrange(len(current))] = rng.choice(words)
            rows.append((len(rows) + 1, " ".join(current)))
    return rows


@pytest.mark.parametrize(("percent", "words", "region_rows"), [(90, 3, 512), (90, 3, 6), (80, 5, 6)])
def test_components_match_all_pairs(spark, percent, words, region_rows):
    rows = near_copies(3) + [r for r in ODD_TEXTS if r[0]]
    found = similar.link_documents(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4), percent, words, region_rows
    ).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == brute.components(rows, percent, words)


def test_links_at_the_threshold_cross_rings(spark):
    # Made-up texts: the first and the last share 90 of 100 word runs with the middle one, but 80 with each other.
    words = [f"w{i}" for i in range(102)]
    rows = [(1, " ".join(words[10:])), (2, " ".join(words)), (3, " ".join(words[:-10]))]
    members = [("r", i, similar.shingle_set(w, 3).tobytes()) for (i, _), w in zip(rows, similar.word_hashes([t for _, t in rows]))]
    table = spark.createDataFrame(members, "region string, first_id long, elements binary")
    links = {frozenset(link) for link in similar.region_join(table, 90, 2).collect()}
    assert links == {frozenset((1, 2)), frozenset((2, 3))}


def test_connected_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(100, 130)] + [(7, 7), (None, 8)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(10, 41)}, 5: 5, **{i: 5 for i in range(100, 130)}}


def test_removed_repeats_match_every_string(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choice("abcé ") for _ in range(n)) for n in (90, 99, 100, 101, 150, 400) for _ in range(4)]
    rows = [
        (i, "".join(rng.choice(passages)[rng.choice([0, 0, 7]) :] if rng.random() < 0.6 else str(rng.random()) for _ in range(i % 6)))
        for i in range(150)
    ] + [r for r in ODD_TEXTS if r[0]] + [(950, "ab" * 300)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r[0]: tuple(r[1:5]) for r in found} == brute.repeats(rows)


def test_water_filling_caps_sources_and_meets_targets(spark):
    rows = [(i, "w " * (i % 90), "abc"[i % 3] if i % 10 else None, 0) for i in range(600)] + [(7, None, "d", 0)]
    found = mixing.mix(spark.createDataFrame(rows, DOCUMENTS)).toPandas()
    assert abs(found["taken"].sum() - 1.5 * found["size"].sum()) <= 4
    assert (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "source_size": "first", "size": "sum"}
    )
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert (by_source["target"] <= 2 * by_source["source_size"] + 1e-6).all()


def test_mixed_documents_are_whole(spark):
    # Made-up texts; one source is a single long document.
    rows = [(i, f"{i} " * (1 + i % 90), "abc"[i % 3], 0) for i in range(600)] + [(700, "long " * 5000, "d", 0), (701, None, "a", 0)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    mixed = mixing.mixed_documents(table).toPandas()
    given = {row[0]: row for row in rows}
    assert all(given[row[0]] == tuple(row) for row in mixed.itertuples(index=False))
    assert mixed.groupby("doc_id").size().max() <= 2
    targets = mixing.mix(table).select("source", "target").distinct().toPandas().set_index("source")["target"]
    sums = mixed["text"].str.split().str.len().groupby(mixed["source"]).sum()
    assert (abs(sums.reindex(targets.index).fillna(0) - targets)[["a", "b", "c"]] <= 90).all()
    assert abs(sums.get("d", 0) - targets["d"]) <= 5000


def test_search_finds_nine_in_ten_and_ranks_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:140] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), shard_rows=1000).toPandas()
    assert found["vec_id"].max() < 3000
    assert set(found["query_id"]) == set(range(0, 3000, 20))
    exact = vectors.astype(np.float64)
    hits = 0
    for query, group in found.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:20]
        hits += len(set(best) & set(group["vec_id"]))
        assert len(group) == 20 and np.allclose(group["score"], scores[group["vec_id"]])
    assert hits >= 0.9 * 20 * 150


def test_many_shards_lose_no_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16))
    vectors[7] *= 50
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), shard_rows=100, query_rows=80).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.argsort(-scores)[:20]
        hits += len(set(best) & set(group["vec_id"]))
        assert len(group) == 20 and (7 in best) == (7 in set(group["vec_id"]))
    assert hits >= 0.9 * 20 * 150


def test_longest_rule_decides(spark):
    urls = ["http://a.x.org/es/1?q", "HTTP://X.org", "https://EXAMPLE.org/es/", "http://notexample.org/es/", "nothing", None, "s://b.com/de"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/es/", "block"), (None, "block")], "rule string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, rules).collect()}
    assert found == {
        0: ("a.x.org", "/es/1", "org/", "allow"),
        1: ("x.org", "", None, "allow"),
        2: ("example.org", "/es/", "example.org/es/", "block"),
        3: ("notexample.org", "/es/", "org/", "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("b.com", "/de", None, "allow"),
    }


def test_fingerprints_agree_on_equal_texts_only(spark):
    one, two = (" ".join(f"{name}{i * i % 97}{i}" for i in range(300)) for name in "ab")
    rows = [(one, one), (one, two), (one, one[: len(one) // 2] + two[len(two) // 2 :]), (None, ""), ("a b", "a b"), ("a b", "a c")]
    table = spark.createDataFrame(rows, "left string, right string")
    near = syncmers.likeness(syncmers.F.col("l"), syncmers.F.col("r"))
    found = [r[0] for r in syncmers.with_sketches(table, {"left": "l", "right": "r"}).select(near).collect()]
    assert found[0] == found[3] == found[4] == 1 and found[1] == found[5] == 0 and 0.15 < found[2] < 0.55


def plain_anchors(text: str | None, k: int) -> list[tuple[int, int]]:
    """Positions of the closed syncmers, of the first and of the last run, and what the runs say."""
    units = []
    for word in re.findall(r"[^\x20\x09-\x0D]+", text or ""):
        units += [word] if len(word) <= syncmers.LONGEST_WORD else list(word)
    if len(units) < k:
        return [(0, tuple(units))] if units else []
    order = {u: xxhash.xxh64_intdigest(u.encode(), 42) for u in units}
    rank = [v - 2**64 if v >= 2**63 else v for v in (order[u] for u in units)]
    runs = range(len(units) - k + 1)
    edge = lambda i: min(rank[i], rank[i + k - 1]) <= min(rank[i + 1 : i + k - 1])
    return [(i, tuple(units[i : i + k])) for i in runs if edge(i) or i in (0, runs[-1])]


def test_anchors_match_a_plain_version(spark):
    rng = random.Random(8)
    # Made-up texts, with overlong words among short ones.
    texts = [" ".join(rng.choice(["a", "bc", "é", "x" * 32, "y" * 33, "词语" * 20]) for _ in range(n)) for n in (1, 4, 5, 6, 40, 200)]
    texts += [None, "", " \t\n", "漢字" * 50, "\x0b a\rb c\fd  e "]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in syncmers.with_anchors(table, "text", "found").collect():
        plain = plain_anchors(row["text"], syncmers.RUN_WORDS)
        assert [a["position"] for a in row["found"]] == [p for p, _ in plain]
        assert len({a["hash"] for a in row["found"]}) == len({run for _, run in plain})
    assert syncmers.with_sketches(table.limit(0), {"text": "s"}).count() == 0


def test_fingerprints_see_small_changes_and_texts_without_blanks(spark):
    rng = random.Random(9)
    chinese = ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(800)) for _ in range(2)]
    words = [f"w{rng.randrange(5000)}" for _ in range(20_000)]
    rows = [(chinese[0], chinese[0][:400] + chinese[1][400:]), (chinese[0], chinese[1])]
    rows += [(" ".join(words), " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in (0, 1, 777, 19_998, 19_999)]
    rows += [(" ".join(words), "one more " + " ".join(words))]
    table = spark.createDataFrame(rows, "left string, right string")
    own, other = syncmers.F.col("l"), syncmers.F.col("r")
    found = syncmers.with_sketches(table, {"left": "l", "right": "r"}).select(
        syncmers.likeness(own, other), syncmers.fingerprint(own) == syncmers.fingerprint(other)
    ).collect()
    near = [r[0] for r in found]
    assert 0.25 < near[0] < 0.4 and near[1] == 0 and all(0.99 < n < 1 for n in near[2:])
    assert not any(r[1] for r in found)


def test_article_without_its_surroundings():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><nav><a href=x>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head</h1><p>First &amp; <b>best</b>\n line " + "x " * 60 +
        "</p><aside>See also</aside><p>Last<br>words " + "y " * 60 + "</article><div id=comments><p>Nice!</p></div><footer>(c)</footer>"
    )
    assert extraction.main_text(page).split("\n") == ["Head", "First & best line" + " x" * 60, "Last words" + " y" * 60]
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<p></p>") == ""
    assert extraction.main_text("plain") == "plain"


def test_short_lines_and_links_of_an_article_are_kept():
    long, advert = "x " * 60, "<div class=ad>Buy</div>"
    page = f"<div><p>{long}</p>{advert}<p>Short.</p>{advert}<p>{long}</p>{advert}<p>End.</p><p><a href=x>Read on</a></p></div>"
    assert extraction.main_text(page).split("\n") == [long.strip(), "Short.", long.strip(), "End.", "Read on"]
    links = "".join(f"<li><a href={i}>Link {i}</a></li>" for i in range(5))
    page = f"<ul>{links}</ul><article><p><a name=top>{long}</p><p>Middle</p><ul>{links}</ul></article><ul>{links}</ul>"
    assert extraction.main_text(page).split("\n") == [long.strip(), "Middle", *(f"Link {i}" for i in range(5))]


@pytest.mark.parametrize(
    "page",
    [
        "<html><body class='right-sidebar'><p>Text</p></body></html>",
        "<article><header><h1>Text</h1></header></article>",
        "<div class='content no-comments'><p>Text</p></div>",
        "<article class='ad-free'><p>Text</p></article>",
        "<form id=page class=widget><div class=menu>Menu</div><main><p>Text</p></main></form>",
    ],
)
def test_names_do_not_hide_the_article(page):
    assert extraction.main_text(page) == "Text"


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(2)
    evidence, moves = rng.random((7, 3)) + 0.1, rng.random((3, 3)) + 0.1
    starts = np.array([True, False, False, False, True, False, False])
    expected = np.zeros((7, 3))
    for first, last in ((0, 4), (4, 7)):
        for path in itertools.product(range(3), repeat=last - first):
            weight = np.prod([evidence[first + i, s] for i, s in enumerate(path)]) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            for i, s in enumerate(path):
                expected[first + i, s] += weight
    expected /= expected.sum(1, keepdims=True)
    assert np.allclose(language.forward_backward(evidence, starts, moves), expected)


def test_pieces_are_the_models_own_and_decode_exactly(spark, sf001):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, vocabulary = sentencepiece.SentencePieceProcessor(model_file=file), pieces.load_pieces(file)
    encoder, rng = pieces.Encoder(vocabulary), random.Random(5)
    texts = [r["text"] or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").collect()]
    texts += ["", "a", "  two  blanks ", "▁ itself", "日本語😀\n\n\t x", "x" * 2000, "word " * 300, "ab" * 900]
    texts += ["".join(rng.choice("theandir sé") for _ in range(rng.randrange(1, 400))) for _ in range(300)]
    compared = 0
    for text in texts:
        ids = encoder.encode(text)
        assert pieces.decode(ids, vocabulary) == text
        expected = model.encode(text)
        # The model changes some texts before it encodes them, and then decodes to another one.
        if model.decode(expected) == text:
            compared += 1
            assert ids.tolist() == expected
    assert compared > 1000


def test_held_out_language_and_quality(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = syncmers.F.expr("doc_id % 4 = 0")
    found = language.detect_language(documents.where(held_out), language.train_language(documents, ~held_out))
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    model = quality.train_quality(documents, labels, ~held_out)
    scored = quality.score_quality(documents, model).join(labels, "doc_id").where(held_out)
    assert scored.where("(score >= 0.3) = (quality = 1)").count() >= 0.95 * scored.count()


def test_pieces_stay_the_same_when_a_worker_forgets(monkeypatch):
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "whether another weather, " * 3 + "ab" * 200 + " \U0001f600 end"
    expected = pieces.Encoder(vocabulary).encode(text).tolist()
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 3)
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 2)
    vocabulary.apart.clear()
    vocabulary.n_apart = 0
    encoder = pieces.Encoder(vocabulary)
    assert encoder.encode(text).tolist() == expected
    assert sum(map(len, vocabulary.apart.values())) <= 3 and len(encoder.memory) <= 2


def test_quality_shuffles_features_instead_of_texts(spark):
    documents = spark.createDataFrame([(1, "Good text."), (2, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, quality int")
    found = quality.labelled_features(documents, labels)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("Exchange") < plan.index("ArrowEvalPython")
    rows = {r["quality"]: r["features"] for r in found.collect()}
    assert rows == {1: quality.features("Good text.").tobytes(), 0: quality.features(None).tobytes()}


def test_quality_learns_from_all_labels(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality(documents, labels, syncmers.F.lit(True), 40)
    scored = quality.score_quality(documents.join(labels, "doc_id"), model)
    bad = labels.where("quality = 0").count()
    # Copies of one text may lie at the cut-off.
    assert bad <= scored.where("score < 0.3").count() <= bad + 3
    assert scored.where("(score >= 0.3) = (quality = 1)").count() >= 0.95 * scored.count()


def test_odd_and_empty_tables(spark):
    for rows in ([(i, t, None, None) for i, t in ODD_TEXTS * 2], []):
        table = spark.createDataFrame(rows, DOCUMENTS)
        assert similar.link_documents(table).count() == repeats.remove_repeats(table).count() == len(rows)
        assert mixing.mix(table).count() == len(rows)
        assert quality.score_quality(table, quality.fit_pairs(np.zeros((0, 1)), np.zeros((0, 1)), 0.0)).count() == len(rows)
        assert language.detect_language(table, language.fit_chain([], [])).where("lang_pred <> 'und'").count() == 0
        vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
        assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
