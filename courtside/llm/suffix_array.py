"""Suffix order of a byte array by induced sorting, in numpy.

The order is exact for the first `depth` bytes of every suffix, which is all
that a search for repeats of that length needs.
"""

from __future__ import annotations

import numpy as np

from courtside.llm.tokens import prefix_hashes, span_hashes


def _by_letter(positions: np.ndarray, letters: np.ndarray, lists: list[list[np.ndarray]]) -> None:
    """Append positions to the lists of their letters, keeping their order."""
    if len(positions):
        order = np.argsort(letters, kind="stable")
        letters, positions = letters[order], positions[order]
        heads = np.flatnonzero(np.append(True, letters[1:] != letters[:-1]))
        for a, b in zip(heads, np.append(heads[1:], len(letters)), strict=True):
            lists[letters[a]].append(positions[a:b])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, from the order of those that are smaller than both neighbours.

    A suffix that is larger than the next one is placed once that one is, going
    up the letters; the rest going down. Whole letters are placed at once, with
    a further step only for repeats of one letter.
    """
    up: list[list[np.ndarray]] = [[] for _ in range(256)]
    down: list[list[np.ndarray]] = [[] for _ in range(256)]
    start: list[list[np.ndarray]] = [[] for _ in range(256)]
    _by_letter(seeds, text[seeds], start)

    def spread(now: np.ndarray, letter: int, kind: bool, lists: list[list[np.ndarray]]) -> np.ndarray:
        before = now[now > 0] - 1
        before = before[smaller[before] == kind]
        letters = text[before]
        same = letters == letter
        _by_letter(before[~same], letters[~same], lists)
        return before[same]

    # The last suffix is larger than the empty one behind the text, which places it first.
    if not smaller[-1]:
        up[text[-1]].append(np.array([len(text) - 1]))
    for c in range(256):
        wave = np.concatenate(up[c]) if up[c] else np.zeros(0, np.int64)
        up[c] = []
        while len(wave):
            up[c].append(wave)
            wave = spread(wave, c, False, up)
        for some in start[c]:
            spread(some, c, False, up)
    out = []
    for c in reversed(range(256)):
        wave = np.concatenate(down[c]) if down[c] else np.zeros(0, np.int64)
        down[c] = []
        while len(wave):
            down[c].append(wave)
            wave = spread(wave, c, True, down)
        larger = np.concatenate(up[c])[::-1] if up[c] else np.zeros(0, np.int64)
        more = spread(larger, c, True, down)
        while len(more):
            down[c].append(more)
            more = spread(more, c, True, down)
        out += [*down[c], larger]
    return np.concatenate(out)[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a uint8 array in order of their first `depth` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(np.append(-1, change)))
    least = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(least):
        # Order the pieces between these places, then name each by its rank.
        order = _induce(text, smaller, least)
        place = np.full(n, -1)
        place[least] = np.arange(len(least))
        order = place[order]
        order = order[order >= 0]
        ends = np.minimum(np.append(least[1:] + 1, n), n)
        pieces = span_hashes(prefix_hashes(text), least, ends)
        names = np.empty(len(least), np.int64)
        names[order] = np.cumsum(np.append(0, pieces[order][1:] != pieces[order][:-1])) + 1
        # The same question for the row of names: rank pairs of runs twice as long each time.
        span = 1
        while span * 2 <= depth + 2 and names.max() < len(names):
            pair = names * (len(names) + 1) + np.append(names[span:], np.zeros(min(span, len(names)), np.int64))
            names = np.unique(pair, return_inverse=True)[1] + 1
            span *= 2
        least = least[np.argsort(names, kind="stable")]
    return _induce(text, smaller, least)


def repeats_before(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in `order`, whether it shares `length` bytes with the one before it.

    Works through the text from left to right, as neighbours of neighbouring
    places tend to lie together; eight bytes are compared at once.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    alike = np.zeros(len(text), bool)
    room = np.minimum(len(text) - at, len(text) - before[at]) >= length
    at = at[room]
    for k in [*range(0, length - 8, 8), length - 8]:
        same = (words[at + k].view(np.uint64) == words[before[at] + k].view(np.uint64)).ravel()
        at = at[same]
    alike[at] = True
    return alike[order]
