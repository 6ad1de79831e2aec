"""Vectorised words and hashes of whole texts, for tasks on Arrow batches.

A text column arrives as one run of UTF-8 bytes with offsets. The functions
here find words and hash them with numpy over many texts at once, so a task
never loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; arrays of eight bytes for each are made of them.
CHUNK_BYTES = 2 << 20
#: Bytes hashed at once, few enough to stay in a processor's cache.
HASHED_BYTES = 1 << 17

_BYTES = np.arange(256)
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that end at white space.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words of lower-case letters, digits and anything beyond ASCII.
LETTERS = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which span_hashes gets the hash of any byte span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes hash alike wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def block_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """As span_hashes of spans in order that don't overlap, with sums over a few of them at a time."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = int(starts[at])
        to = int(np.searchsorted(ends, low + HASHED_BYTES, "right"))
        if to > at:
            out[at:to] = span_hashes(prefix_hashes(data[low : ends[to - 1]]), starts[at:to] - low, ends[at:to] - low)
        else:
            # One word longer than a block: each block's sum is moved to its place in the word.
            total, to = int(ends[at]) - low, at + 1
            for k in range(low, int(ends[at]), HASHED_BYTES):
                block = data[k : min(k + HASHED_BYTES, int(ends[at]))]
                total += int(prefix_hashes(block)[-1]) * pow(_BASE, k - low, 1 << 64)
            out[at] = mix(np.array([total % (1 << 64)], np.uint64))[0]
        at = to
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole texts of about CHUNK_BYTES; longer texts stand alone."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(text))
        at, n = 0, batch.num_rows
        while at < n:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
            end = min(end, n)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def pieces(batches: Iterator[pa.RecordBatch], cuts: np.ndarray, text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, bool]]:
    """As chunks, but a longer text comes in pieces that end behind bytes of `cuts`; the last value tells its last one."""
    for rows, data, offsets in chunks(batches, text):
        at = 0
        while len(data) - at > CHUNK_BYTES and len(offsets) == 2:
            # The last cut within reach, else the next one behind it.
            back = np.flatnonzero(cuts[data[at : at + CHUNK_BYTES]])
            end = at + int(back[-1]) + 1 if len(back) else next((k + int(np.argmax(hit)) + 1 for k in range(at + CHUNK_BYTES, len(data), CHUNK_BYTES) if (hit := cuts[data[k : k + CHUNK_BYTES]]).any()), len(data))
            if end == len(data):
                break
            yield rows, data[at:end], np.array([0, end - at]), False
            at = end
        yield rows, data[at:], (offsets - at).clip(0), True


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word."""
    inside = kind[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    ends[first[first > 0] - 1] = inside[first[first > 0] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z lower-cased, and the index of each text's first word."""
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, kind)
    return block_hashes(data, starts, ends), firsts


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions have none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : len(words) - n + 1 + k]
    return mix(total)


def inside_texts(firsts: np.ndarray, n: int) -> np.ndarray:
    """Positions from which n words lie in one text, as a mask over ngram_hashes."""
    total = int(firsts[-1])
    ok = np.ones(max(0, total - n + 1), bool)
    if n > 1:
        for k in range(1, n):
            cut = firsts[1:-1] - k
            ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return ok


def text_of(firsts: np.ndarray) -> np.ndarray:
    """Index of the text that each word belongs to."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
