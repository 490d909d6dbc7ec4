"""A minimal acyclic transducer from words to numbers.

Words are byte strings.  States with the same endings are shared, so the
automaton stays small, and each transition carries how many words sort before
those behind it: summed along a path, that is the word's position in the sorted
lexicon.  The tables are plain arrays, kept in one file that every worker of a
machine maps into memory.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(words: list[bytes], ids: list[bytes]) -> np.ndarray:
    """The lexicon of distinct `words` with their token ids, as one array.

    Layout: four sizes; then for each transition its key (state * 256 + byte), its
    target and the words before it; then which states end a word; then where each
    word's ids begin; then the ids.
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    register: dict[tuple, int] = {}
    keys, targets, before, final, below = [], [], [], [], []

    def freeze(ends: bool, arcs: list[tuple[int, int]]) -> int:
        shape = (ends, *arcs)
        if shape not in register:
            state = register[shape] = len(final)
            passed = int(ends)
            for byte, target in arcs:
                keys.append(state << 8 | byte)
                targets.append(target)
                before.append(passed)
                passed += below[target]
            final.append(ends)
            below.append(passed)
        return register[shape]

    path: list[list] = [[False, []]]  # unfinished states of the word before
    last = b""
    for word in [*(words[k] for k in order), None]:
        shared = 0
        while word and shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) - 1 > shared:
            ends, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(ends, arcs)))
        if word is not None:
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
    root = freeze(*path[0])  # the last state
    outputs = [np.frombuffer(ids[k], dtype="<u4") for k in order]
    begins = np.cumsum([0, *map(len, outputs)])
    parts = [np.array([len(keys), root + 1, len(words), begins[-1]]), keys, targets, before, final, begins, *outputs]
    return np.concatenate([np.asarray(p, dtype=np.int64) for p in parts])


class Lexicon:
    """Look-ups of many words at once in a compiled, memory-mapped lexicon."""

    def __init__(self, table: np.ndarray):
        arcs, states, words, ids = table[:4].tolist()
        self.keys, self.targets, self.before, self.final, self.begins, self.ids = np.split(
            table[4:], np.cumsum([arcs, arcs, arcs, states, words + 1])
        )

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian unsigned 32-bit integers, or None."""
        if not words or not len(self.keys):
            return [None] * len(words)
        sizes = np.array([len(w) for w in words])
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum(sizes) - sizes
        state = np.full(len(words), len(self.final) - 1)
        place = np.zeros(len(words), dtype=np.int64)
        live = np.flatnonzero(sizes > 0)
        step = 0
        while len(live):
            key = state[live] << 8 | text[starts[live] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[arc] == key
            state[live[~there]] = -1
            live, arc = live[there], arc[there]
            place[live] += self.before[arc]
            state[live] = self.targets[arc]
            step += 1
            live = live[sizes[live] > step]
        known = (state >= 0) & (self.final[state] > 0)
        return [
            self.ids[self.begins[p] : self.begins[p + 1]].astype("<u4").tobytes() if k else None
            for k, p in zip(known.tolist(), place.tolist())
        ]
