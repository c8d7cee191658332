"""Plain versions of the operators, for small inputs."""

from __future__ import annotations

import hashlib
import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(rows, percent: int, words: int) -> dict:
    """Size of each document's set of word runs, and the smallest id that links lead to."""
    sets = []
    for _, text in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    group = list(range(len(rows)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if left and 100 * len(left & right) >= percent * len(left | right) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return {rows[i][0]: (len(sets[i]), smallest[group[i]]) for i in range(len(rows))}


def repeats(rows, length: int = 100) -> dict:
    """Bytes, removed bytes, runs of them and the hash of the rest, text by text in id order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removed[i : i + length] = True
            seen.add(data[i : i + length])
        left = bytes(b for b, gone in zip(data, removed, strict=True) if not gone)
        runs = int((np.diff(removed, prepend=False) & removed).sum())
        out[doc_id] = (len(data), int(removed.sum()), runs, hashlib.sha256(left).hexdigest())
    return out
