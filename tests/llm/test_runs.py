"""Periodic runs against a plain search of all periods, on made-up texts."""

from __future__ import annotations

import random

import pytest

from gridmart.llm import runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, period and length of every run, by trying each period everywhere."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            stop = start
            while stop < n - period and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(6, 4 * period):
                # A shorter period of the same stretch came first.
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((s, p, length) for (s, length), p in found.items())


def plain_collapse(words: list, found: list) -> str:
    gone = {i for s, p, length in found for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng: random.Random, kind: int) -> list[str]:
    words = [str(rng.randrange([2, 3, 500][kind % 3])) for _ in range(rng.choice([0, 3, 40, 200, 700]))]
    for _ in range(kind % 4):
        period = [rng.choice("ab") if kind % 2 else str(rng.random()) for _ in range(rng.choice([1, 2, 3, 7, 8, 31, 64, 100]))]
        length = int(len(period) * rng.choice([3.9, 4, 4.5, 9]))
        place = rng.randrange(len(words) + 1)
        words[place:place] = (period * 10)[:length]
    return words


@pytest.mark.parametrize("tile_words", [runs.TILE_WORDS, 64, 256])
def test_runs_match_every_period(spark, tile_words):
    rng = random.Random(tile_words)
    texts = [made_up(rng, kind) for kind in range(120)] + [["a"] * n for n in (5, 6, 1000)]
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [list(fibonacci[-1]), list(fibonacci[-1][:300] * 5)]
    rows = [(i, "\t\n".join(words), 5, "x", 1) for i, words in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int, id string, digest int")
    result = runs.collapse_runs(table.repartition(6), tile_words=tile_words)
    assert result.columns == ["doc_id", "text", "id", "digest", "runs", "collapsed"]
    for row in result.collect():
        words = texts[row["doc_id"]]
        expected = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == expected, row["doc_id"]
        assert row["collapsed"] == plain_collapse(words, expected)


def test_tiles_show_four_periods_of_every_run():
    for length in (1, 100, 5000, 70_000):
        tiles = list(runs.tiles_of(length, 512))
        for octave in range((length // 4).bit_length()):
            own = [(first, end) for first, end, begin, stop in tiles if begin <= octave < stop]
            assert own[0][0] == 0 and own[-1][1] == length
            assert all(end - first >= 8 << octave for (_, end), (first, _) in zip(own, own[1:]))


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert runs.collapse_runs(spark.createDataFrame([], schema)).count() == 0
    # U+00A0 and U+2003 are letters of a word here, not blanks between words.
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, "b " * 6), (None, "c " * 7), (4, "a\u00a0a\u2003a " * 2), (5, "b " * 6), (5, "b " * 6)]
    found = [(r["doc_id"], len(r["runs"]), r["collapsed"]) for r in runs.collapse_runs(spark.createDataFrame(rows, schema)).collect()]
    expected = [(1, 0, ""), (2, 0, ""), (3, 0, ""), (None, 1, "b"), (None, 1, "c"), (4, 0, "a\u00a0a\u2003a a\u00a0a\u2003a"), (5, 1, "b"), (5, 1, "b")]
    assert sorted(found, key=str) == sorted(expected, key=str)
