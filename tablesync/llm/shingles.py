"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space between words: space and the bytes 9 to 13.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: A random value per byte, and the same where A-Z share those of a-z.
EXACT = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]
_BASE = 0x9E3779B97F4A7C15
#: Hashing takes some 30 bytes for each byte of text, so it goes through long texts in pieces.
_PIECE = 1 << 22
_STEP = np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of an odd base modulo 2**64, as many as any text needed so far."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(n, self.base)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


_up, _down = _Powers(_BASE), _Powers(pow(_BASE, -1, 2**64))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``limit`` bytes together,
    so that memory doesn't depend on the batch; one longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0)).astype(np.int64)
    part = (np.cumsum(sizes) - 1).clip(0) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_edges(data: np.ndarray, ends: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Per byte, whether a word begins there and whether one ends with it.
    Words lie between the bytes marked in ``between``, ASCII white space by default."""
    space = np.ones(len(data) + 2, bool)  # with one place before and one behind
    space[1:-1] = between[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[ends] = True
    return ~space[1:-1] & (space[:-2] | edge[:-1]), ~space[1:-1] & (space[2:] | edge[1:])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, alike wherever the span stands. Spans
    are in order and don't overlap."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        a = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, a + _PIECE, "right")))
        if end[i] - a > _PIECE:
            out[i] = _long_hash(data[a : int(end[i])], values)
        else:
            part = data[a : int(end[j - 1])]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * _up.upto(len(part)), out=total[1:])
            out[i:j] = (total[end[i:j] - a] - total[start[i:j] - a]) * _down.upto(len(part))[start[i:j] - a]
        i = j
    return out


def _long_hash(span: np.ndarray, values: np.ndarray) -> int:
    """The hash of one span that is longer than a piece."""
    total = 0
    for at in range(0, len(span), _PIECE):
        part = span[at : at + _PIECE]
        total += int((values[part] * _up.upto(len(part))).sum()) * pow(_BASE, at, 2**64)
    return total % 2**64


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and where each text's words begin and end.
    A-Z count as lower case."""
    data, ends = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), ends
    first, last = map(np.flatnonzero, word_edges(data, ends, between))
    return span_hashes(data, first, last + 1, FOLDED), np.searchsorted(first, ends)


def word_runs(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, in order and with repeats, and
    where each text's hashes begin and end.

    A text with fewer words has one run of all its words; one without words,
    or null, has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    runs = np.zeros(len(words), np.uint64)
    for j in range(width):
        runs *= _STEP
        runs[: len(words) - j] += words[j:]
    keep = np.ones(len(words), bool)
    for j in range(1, width):
        keep[(bounds[1:] - j)[counts >= j]] = False
    for n in range(1, width):  # texts that are shorter than one run
        first = bounds[:-1][counts == n]
        value = np.full(len(first), n, np.uint64)
        for j in range(n):
            value = value * _STEP + words[first + j]
        runs[first], keep[first] = value, True
    ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))])
    return mix(runs[keep]), ends


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct run hashes of each text in ascending order, and where each
    text's hashes begin and end."""
    runs, ends = word_runs(texts, width)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[ends[:-1][np.diff(ends) > 0]] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[ends]
