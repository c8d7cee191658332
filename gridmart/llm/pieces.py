"""SentencePiece encoding and decoding by streaming search.

The model merges neighbouring pieces by rank. Which pieces that gives is found from left
to right: the best path to a position ends with the one piece that the model keeps apart
from the piece before it. The search keeps as many positions as the longest piece has
characters. Once the best paths to all of them run through one boundary, nothing that
follows can change the pieces before it, and their ids are final.
"""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank inside pieces
LITERAL = "\U0010fffd"  # a private-use stand-in for the character SPACE in the text itself
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Bounds on a worker's memory: words remembered, and the longest of them.
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARS = 40
REMEMBERED_PAIRS = 500_000
NO_PIECE = (-1, -math.inf)
ROWS_AT_ONCE = 256  # rows whose ids a worker holds before it hands them on


@dataclass
class Pieces:
    """A vocabulary: ``scores`` of (id, score) by piece, and the 256 ids of single bytes."""

    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    longest: int = 0
    units: re.Pattern | None = None
    spelled: dict[int, bytes] = field(default_factory=dict)
    tree: dict[str, tuple[dict, str | None]] = field(default_factory=dict)
    apart: dict[str, dict[str, bool]] = field(default_factory=dict)
    n_apart: int = 0
    joined: set[str] = field(default_factory=set)

    def __post_init__(self):
        self.longest = max(map(len, self.scores), default=1)
        # Where no piece has a blank after another character, every word is a search of its own.
        inner_blank = any(SPACE in p.lstrip(SPACE) for p in self.scores)
        line_break = any("\n" in p for p in self.scores)
        if not inner_blank:
            rest = f"[^{SPACE}]" if line_break else f"[^{SPACE}\n]"
            self.units = re.compile(f"{SPACE}*{rest}+|{SPACE}+" + ("" if line_break else "|\n"))
        self.spelled = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.scores.items()}
        self.spelled |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        # Two characters that no piece has side by side always part there.
        self.joined = {p[i : i + 2] for p in self.scores for i in range(len(p) - 1)}
        # By first character: what may follow it, and the piece that ends there, if one does.
        for piece in sorted(self.scores, key=len):
            branch = self.tree
            for i, character in enumerate(piece, 1):
                if character not in branch:
                    branch[character] = ({}, piece if i == len(piece) else None)
                elif i == len(piece):
                    branch[character] = (branch[character][0], piece)
                branch = branch[character][0]

    def stay_apart(self, before: str, piece: str) -> bool:
        """Whether the model keeps two pieces apart when they are merged on their own; the answer is remembered."""
        if self.n_apart >= REMEMBERED_PAIRS:
            for known in self.apart.values():
                known.clear()
            self.n_apart = 0
        self.n_apart += 1
        found = self.apart[before][piece] = not before or merged(before + piece, self) == [before, piece]
        return found

    def spell(self, character: str) -> list[int]:
        """Ids of the bytes of a character that no piece has."""
        character = {SPACE: " ", LITERAL: SPACE}.get(character, character)
        return [self.byte_ids[b] for b in character.encode("utf-8", "replace")]


def load_pieces(path: str) -> Pieces:
    """Read the pieces, scores and byte pieces of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores, byte_ids = {}, [-1] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(BYTE_PIECE.fullmatch(piece)[1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            scores[piece] = (i, model.get_score(i))
    if -1 in byte_ids:
        raise ValueError("the model has no byte pieces, so some texts could not be decoded again")
    return Pieces(scores, byte_ids)


def merged(text: str, pieces: Pieces) -> list[str]:
    """The pieces of a short text after all merges: the best-ranked neighbours first, then the leftmost."""
    parts, scores = list(text), pieces.scores
    while True:
        ranks = [scores.get(a + b, NO_PIECE)[1] for a, b in zip(parts, parts[1:])]
        best = max(ranks, default=-math.inf)
        if best == -math.inf:
            return parts
        at = ranks.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def best_pieces(text: str, pieces: Pieces) -> list[int]:
    """Ids of the pieces that the model's merges make of ``text`` (blanks written as ``SPACE``).

    The best path to a position ends with a piece that stays apart from the piece before
    it when the two are merged on their own; there is one such piece for each position.
    A character that no piece has is spelled in bytes.
    """
    tree, longest, n, apart = pieces.tree, pieces.longest, len(text), pieces.apart
    ids: list[int] = []
    # From position ``settled`` on: start and text of the piece that the best path there ends with.
    settled, reached, window = 0, 0, 4 * longest
    start, piece = [0], [""]
    while settled + reached < n:
        stop = min(window, n - settled)
        more = stop + longest + 1 - len(piece)
        start += [0] * more
        piece += [None] * more
        for here in range(reached, stop):
            before = piece[here]
            known = apart.get(before)
            if known is None:
                known = apart[before] = {}
            branch, to = tree, here
            for character in text[settled + here : settled + here + longest]:
                found = branch.get(character)
                if found is None:
                    break  # no piece begins like this
                branch, part = found
                to += 1
                if part is None or piece[to] is not None:
                    continue
                fits = known.get(part)
                if fits is None:
                    fits = pieces.stay_apart(before, part)
                if fits:
                    start[to], piece[to] = here, part
            if piece[here + 1] is None:
                start[here + 1], piece[here + 1] = here, ""
        reached = stop
        # Paths go on from the next position, or from a start of a piece that spans it.
        going_on = {reached}
        if settled + reached < n:
            going_on |= {start[q] for q in range(reached + 1, reached + longest) if piece[q] is not None}
        while len(going_on) > 1:
            last = max(going_on)
            going_on.remove(last)
            going_on.add(start[last])
        meet = q = going_on.pop()
        final = []
        while q:
            if piece[q]:
                final.append(pieces.scores[piece[q]][0])
            else:
                final += reversed(pieces.spell(text[settled + start[q] : settled + q]))
            q = start[q]
        ids += reversed(final)
        if settled + meet == n:
            break
        settled, reached = settled + meet, reached - meet
        start, piece = [max(0, x - meet) for x in start[meet:]], piece[meet:]
        window = max(4 * longest, 2 * reached)
    return ids


class Encoder:
    """Encodes texts; remembers the ids of short words, which return often."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.memory: dict[str, bytes] = {}

    def _unit(self, unit: str) -> bytes:
        joined, get = self.pieces.joined, self.memory.get
        cuts = []
        if not joined.issuperset(map(add, unit, unit[1:])):
            cuts = [i for i in range(1, len(unit)) if unit[i - 1 : i + 1] not in joined]
        ids = b""
        for start, end in zip([0, *cuts], [*cuts, len(unit)], strict=True):
            part = unit[start:end]
            found = get(part)
            if found is None:
                found = array("i", best_pieces(part, self.pieces)).tobytes()
                self._remember(part, found)
            ids += found
        if cuts:
            self._remember(unit, ids)
        return ids

    def _remember(self, part: str, ids: bytes) -> None:
        if len(part) <= REMEMBERED_CHARS:
            if len(self.memory) >= REMEMBERED_WORDS:
                self.memory.clear()
            self.memory[part] = ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text after one blank that is added in front, as the models expect."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        marked = SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)
        units = self.pieces.units.findall(marked) if self.pieces.units else [marked]
        get = self.memory.get
        return np.frombuffer(b"".join([get(u) or self._unit(u) for u in units]), dtype=np.int32)


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that was encoded; ids that stand for no text are passed over."""
    spelled = pieces.spelled
    text = b"".join(map(spelled.get, ids.tolist(), repeat(b""))).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def encode_texts(documents: DataFrame, pieces: Pieces, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of every row's whole text as an array.

    A null text gives null, an empty one an empty array. A column that bears the
    name of ``ids`` is replaced.
    """

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(pieces)
        for texts in _in_lots(batches):
            yield pd.Series([encoder.encode(t) if isinstance(t, str) else None for t in texts], dtype=object)

    return documents.withColumn(ids, encoded(F.col(text)))


def check_encoding(documents: DataFrame, pieces: Pieces, text: str = "text", checked: str = "encoded") -> DataFrame:
    """Add a struct of every row's ``ids``, ``decoded_sha256`` of the text they decode to, and ``exact``.

    ``exact`` is true where the decoded text is the text itself. Encoding and decoding
    share one pass, and the decoded texts stay in the worker. For a null text all
    three fields are null but ``exact``, which is true.
    """

    @F.pandas_udf("ids array<int>, decoded_sha256 string, exact boolean")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(pieces)
        for texts in _in_lots(batches):
            rows = []
            for original in texts:
                if not isinstance(original, str):
                    rows.append((None, None, True))
                    continue
                ids = encoder.encode(original)
                again = decode(ids, pieces)
                rows.append((ids, hashlib.sha256(again.encode()).hexdigest(), again == original))
            yield pd.DataFrame(rows, columns=["ids", "decoded_sha256", "exact"])

    return documents.withColumn(checked, round_trip(F.col(text)))


def _in_lots(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[start : start + ROWS_AT_ONCE]


_ENCODERS: list[Encoder] = []


def _encoder(pieces: Pieces) -> Encoder:
    """The worker's encoder for a vocabulary, kept from batch to batch."""
    if not _ENCODERS or _ENCODERS[0].pieces.scores != pieces.scores:
        _ENCODERS[:] = [Encoder(pieces)]
    return _ENCODERS[0]


def decode_ids(documents: DataFrame, pieces: Pieces, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text of every row's ids; null gives null."""

    @F.pandas_udf("string")
    def decoded(batches: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else decode(np.asarray(x), pieces) for x in batches], dtype=object)

    return documents.withColumn(text, decoded(F.col(ids)))
