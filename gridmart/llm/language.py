"""Language of words and documents by a linear-chain conditional random field.

Every word gets a language, also in text that switches between languages. A word
speaks for a language through its affixes, its letter n-grams and the word itself;
learned transitions say how likely the next word stays in the language. The
forward-backward algorithm combines both into a probability for each word, and a
document's language is the one with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
MAX_DOCUMENTS_PER_LANGUAGE = 250
FEATURE_BITS = 17
MIXER = np.uint64(0x9E3779B97F4A7C15)  # an odd number with well mixed bits
SPAN_WORDS = (4, 40)
SEQUENCE_WORDS = 64
EPOCHS = 3
LEARNING_RATE = 0.15
SEED = 11
# Bounds on a worker's memory: words scored at once, characters split at once, words remembered.
BLOCK_STEPS = 128
CHARS_AT_ONCE = 4_000_000
REMEMBERED_WORDS = 400_000


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of many words, and the place in ``words`` of the word each belongs to.

    A word is marked as ``<word>``; its features are all runs of two to four
    characters (those with a mark are its affixes) and the word itself. Characters
    that are no letters are left out first; a word without letters has no features.
    """
    letters = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words]
    codes = np.frombuffer("".join(f"<{w}>" for w in letters).encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = codes.astype(np.uint64)
    sizes = np.fromiter(map(len, letters), np.int64, len(letters)) + 2
    owner = np.repeat(np.arange(len(letters)), sizes)
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))  # characters from here to the word's end
    left[np.repeat(sizes == 2, sizes)] = 0
    shift = np.uint64(64 - FEATURE_BITS)
    features, owners, run = [], [], codes
    for n in range(2, 5):
        run = run[:-1] * MIXER + codes[n - 1 :]
        inside = left[: len(run)] >= n
        features.append((run[inside] * MIXER) >> shift)
        owners.append(owner[: len(run)][inside])
    some = np.flatnonzero(sizes > 2)
    if len(some):
        place = (np.arange(len(codes)) - np.repeat(starts, sizes)).astype(np.uint64)
        whole = np.add.reduceat((codes + MIXER) * (place * MIXER + np.uint64(1)) * MIXER, starts)[some]
        features.append(((whole ^ (whole >> np.uint64(31))) * MIXER) >> shift)
        owners.append(some)
    return np.concatenate(features).astype(np.int64), np.concatenate(owners)


def summed(features: np.ndarray, owners: np.ndarray, n_words: int, weights: np.ndarray) -> np.ndarray:
    """Feature weights summed for each word and language, over the root of their number."""
    counts = np.bincount(owners, minlength=n_words)
    sums = [np.bincount(owners, weights[features, s], n_words) for s in range(weights.shape[1])]
    return np.stack(sums, 1) / np.sqrt(np.maximum(counts, 1))[:, None]


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language; zeros for words without letters."""
    if not words or not weights.shape[1]:
        return np.zeros((len(words), weights.shape[1]), dtype=np.float32)
    return summed(*word_features(words), len(words), weights).astype(np.float32)


def forward_backward(evidence: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each state at each step of many sequences laid end to end.

    ``evidence`` (steps x states) and ``moves`` (states x states) are positive
    factors; ``starts`` marks the first step of each sequence. The steps are cut
    into blocks. The product of each block's factors carries the messages from
    block to block, and then all blocks are filled in side by side. This keeps the
    number of Python steps small however long a sequence is.
    """
    steps, states = evidence.shape
    if not steps:
        return evidence.copy()
    blocks = -(-steps // BLOCK_STEPS)
    filled = np.ones((blocks * BLOCK_STEPS, states))
    filled[:steps] = evidence / evidence.max(1, keepdims=True)
    first = np.ones(blocks * BLOCK_STEPS, dtype=bool)
    first[:steps] = starts
    filled, first = filled.reshape(blocks, BLOCK_STEPS, states), first.reshape(blocks, BLOCK_STEPS)

    # The first step of a sequence forgets what came before it.
    forget = np.full((states, states), 1.0 / states)
    product = np.broadcast_to(np.eye(states), (blocks, states, states)).copy()
    for t in range(BLOCK_STEPS):
        onward = (product.reshape(-1, states) @ moves).reshape(product.shape)
        anew = (product.reshape(-1, states) @ forget).reshape(product.shape)
        product = np.where(first[:, t, None, None], anew, onward) * filled[:, t, None, :]
        product /= product.max((1, 2), keepdims=True)

    enter, leave = np.empty((blocks, states)), np.empty((blocks, states))
    message = np.full(states, 1.0 / states)
    for b in range(blocks):
        enter[b] = message
        message = message @ product[b]
        message /= message.sum()
    message = np.full(states, 1.0 / states)
    for b in range(blocks - 1, -1, -1):
        leave[b] = message
        message = product[b] @ message
        message /= message.sum()

    ahead, behind = np.empty_like(filled), leave
    message = enter
    for t in range(BLOCK_STEPS):
        message = np.where(first[:, t, None], message @ forget, message @ moves) * filled[:, t]
        message = message / message.sum(1, keepdims=True)
        ahead[:, t] = message
    for t in range(BLOCK_STEPS - 1, -1, -1):
        ahead[:, t] *= behind
        behind = behind * filled[:, t]
        behind = np.where(first[:, t, None], behind @ forget.T, behind @ moves.T)
        behind = behind / behind.sum(1, keepdims=True)
    ahead /= ahead.sum(2, keepdims=True)
    return ahead.reshape(-1, states)[:steps]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, feature weights (features x languages) and transition scores."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def fit_chain(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit weights and transitions to sequences that switch between the given texts.

    The texts are cut into spans of 4 to 40 words, which are shuffled and laid end
    to end, so that the words' languages and the places of the switches are known.
    Each step follows the gradient of the log likelihood of a part of the sequences.
    """
    known = sorted(set(languages))
    states = len(known)
    rng = np.random.default_rng(SEED)
    spans: list[tuple[int, list[str]]] = []
    for text, language in zip(texts, languages, strict=True):
        words, at = text.lower().split(), 0
        while at < len(words):
            size = int(rng.integers(*SPAN_WORDS))
            spans.append((known.index(language), words[at : at + size]))
            at += size
    spans = [spans[i] for i in rng.permutation(len(spans))]
    labels = np.array([k for k, words in spans for _ in words], dtype=np.int64)
    vocabulary: dict[str, int] = {}
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for _, words in spans for w in words], dtype=np.int64)
    vocabulary_words = np.array(list(vocabulary), dtype=object)

    weights = np.zeros((1 << FEATURE_BITS, states), dtype=np.float32)
    transitions = np.zeros((states, states))
    seen, seen_moves = np.full(weights.shape, 1e-6, dtype=np.float32), np.full(transitions.shape, 1e-6)
    per_step = SEQUENCE_WORDS * 128
    for _ in range(EPOCHS if states > 1 else 0):
        for at in rng.permutation(np.arange(0, len(ids), per_step)):
            part, truth = ids[at : at + per_step], labels[at : at + per_step]
            words, where = np.unique(part, return_inverse=True)
            flat, owner = word_features(list(vocabulary_words[words]))
            share = (1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(words)), 1)))[owner]
            scores = summed(flat, owner, len(words), weights)
            evidence = np.exp(scores - scores.max(1, keepdims=True))[where]
            starts = np.arange(len(part)) % SEQUENCE_WORDS == 0
            moves = np.exp(transitions - transitions.max())
            chance = forward_backward(evidence, starts, moves)

            wrong = chance.copy()
            wrong[np.arange(len(part)), truth] -= 1
            by_word = np.stack([np.bincount(where, wrong[:, s], len(words)) for s in range(states)], 1)
            used, slot = np.unique(flat, return_inverse=True)
            slope = np.stack([np.bincount(slot, by_word[owner, s] * share, len(used)) for s in range(states)], 1)
            seen[used] += slope**2
            weights[used] -= LEARNING_RATE * slope / np.sqrt(seen[used])

            # Expected moves, from the states' probabilities of neighbouring words.
            inner = np.flatnonzero(~starts)
            pair = chance[inner - 1][:, :, None] * moves * evidence[inner][:, None, :]
            pair *= (chance[inner] / np.maximum(pair.sum(1), 1e-300))[:, None, :]
            made = np.zeros((states, states))
            np.add.at(made, (truth[inner - 1], truth[inner]), 1)
            slope_moves = pair.sum(0) - made
            seen_moves += slope_moves**2
            transitions -= LEARNING_RATE * slope_moves / np.sqrt(seen_moves)
    return LanguageModel(known, weights, transitions)


def train_language(
    documents: DataFrame, learn_from: Column, max_documents: int = MAX_DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from documents with a text and a ``lang`` for which ``learn_from`` holds.

    At most ``max_documents`` documents of each language are read, the first in an
    order by hash. Every ``lang`` value is a state of the chain, so the column should
    hold a closed set of languages.
    """
    usable = documents.where(learn_from).where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= max_documents)
        .select("doc_id", "lang")
        .distinct()
    )
    # max_documents rows of an id for each language.
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
    found = sorted((r["lang"], r["text"]) for r in rows.collect())
    return fit_chain([text for _, text in found], [language for language, _ in found])


class _Scores(dict):
    """Row numbers of the words seen so far in a table of their scores."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights
        self.table = np.zeros((0, weights.shape[1]), dtype=np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self))
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            self.table, new = self.table[:0], list(set(words))
        self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
        self.table = np.concatenate([self.table, word_scores(new, self.weights)])
        return self.table[np.fromiter(map(self.__getitem__, words), np.int64, len(words))]


def label_words(texts: list[str | None], model: LanguageModel, memory: _Scores | None = None) -> list[np.ndarray]:
    """For each text, the probabilities of its words (words x languages), in order."""
    memory = _Scores(model.weights) if memory is None else memory
    split = [(t or "").lower().split() for t in texts]
    lengths = np.array([len(w) for w in split], dtype=np.int64)
    words = [w for ws in split for w in ws]
    scores = memory.of(words)
    starts = np.zeros(len(words), dtype=bool)
    ends = np.cumsum(lengths)
    starts[(ends - lengths)[lengths > 0]] = True
    evidence = np.exp(np.clip(scores - scores.max(1, keepdims=True, initial=-1e9), -60, 0))
    moves = np.exp(np.clip(model.transitions - model.transitions.max(), -60, 0))
    return np.split(forward_backward(evidence, starts, moves), ends[:-1]) if len(texts) else []


def detect_language(
    documents: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add each row's language and its mean probability over the words of the text.

    Only the text is read, all of it. A null text or one without a letter is
    ``und`` with a score of 0, and so is every text if the model knows no language.
    Columns that bear the names of the added ones are replaced.
    """

    @F.pandas_udf("lang string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = _Scores(model.weights)
        for batch in batches:
            if not model.languages:
                yield pd.DataFrame({"lang": [UNDETERMINED] * len(batch), "score": 0.0})
                continue
            texts = [t if isinstance(t, str) and any(map(str.isalpha, t)) else None for t in batch]
            found: list[tuple[str, float]] = []
            size = np.cumsum([len(t or "") for t in texts])
            cuts = np.flatnonzero(np.diff(size // CHARS_AT_ONCE)) + 1
            for lot in np.split(np.arange(len(texts)), cuts):
                some = [texts[i] for i in lot]
                for t, chances in zip(some, label_words(some, model, memory), strict=True):
                    if t is None:
                        found.append((UNDETERMINED, 0.0))
                    else:
                        mean = chances.mean(0)
                        best = int(mean.argmax())
                        found.append((model.languages[best], float(min(1.0, mean[best]))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return (
        documents.withColumn("_judged", judged(F.col(text)))
        .withColumns({language: F.col("_judged.lang"), score: F.col("_judged.score")})
        .drop("_judged")
    )
