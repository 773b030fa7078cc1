"""Token ids of many texts at once.

A byte-pair tokenizer spends most of its time on words it has seen before.
The vocabularies in use split a text at white space, and between a letter and a
comma, before they merge anything, so a chunk between two such places has the
same ids wherever it stands. Each process encodes a chunk once and looks it up
by a 64-bit hash of its bytes afterwards.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablesync.llm.shingles import EXACT, FOLDED, mix, span_hashes, text_bytes, word_edges

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: Chunks that a process remembers before it starts over.
REMEMBERED = 1_200_000


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with the tokenizer in a file; special tokens' strings in a
    text count as ordinary text, and none are added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            #: A tokenizer that folds case also drops white space; for others it belongs to the word behind it.
            self.folds = json.load(f).get("normalizer") is not None
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.open_ended = np.empty(0, bool)

    def _chunks(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = word_edges(data, ends)
        mark = ((data == 44) | (data == 46)) & last  # a comma or full stop that ends a word
        mark[1:] &= _LETTER[data[:-1]]
        mark &= ~first
        until = np.zeros(len(data) + 1, bool)
        until[1:] = last
        until[:-1] |= mark
        if self.folds:
            return np.flatnonzero(first | mark), np.flatnonzero(until)
        until[ends[1:]] = True
        until[0] = False
        end = np.flatnonzero(until)
        return np.concatenate([[0], end[:-1]]), end

    def _learn(self, keys: list[int], chunks: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        self.slots.update(zip(keys, range(len(self.slots), len(self.slots) + len(keys))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        odd = np.fromiter((c[-1].isspace() and c[-1] not in " \t\n\r\v\f" for c in chunks), bool, len(chunks))
        self.open_ended = np.concatenate([self.open_ended, odd])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, each text followed by ``end_id``, and
        where each text begins and ends. Null counts as empty."""
        if len(self.slots) > REMEMBERED:
            self.forget()
        data, bounds = text_bytes(texts)
        start, end = self._chunks(data, bounds) if len(data) else (np.empty(0, np.int64),) * 2
        hashes = mix(span_hashes(data, start, end, FOLDED if self.folds else EXACT)) if len(start) else np.empty(0, np.uint64)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.slots]
        if new:
            raw = data.tobytes()
            where = at[new]
            spans = zip(start[where].tolist(), end[where].tolist())
            self._learn([keys[i] for i in new], [raw[a:b].decode("utf-8") for a, b in spans])
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[which]
        counts = np.diff(np.searchsorted(end, bounds, side="right"))
        if not self.folds and self.open_ended[slots].any():
            return self._plainly(texts, end_id)
        # The end mark is one more slot behind each text.
        starts, lengths = np.append(self.ends[:-1], len(self.ids)), np.append(np.diff(self.ends), 1)
        slots = np.insert(slots, np.cumsum(counts), len(lengths) - 1)
        size = lengths[slots]
        to = np.cumsum(size)
        places = np.arange(int(to[-1]) if len(to) else 0) + np.repeat(starts[slots] - to + size, size)
        return np.append(self.ids, np.uint32(end_id))[places], np.concatenate([[0], to])[np.concatenate([[0], np.cumsum(counts + 1)])]

    def _plainly(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The same without chunks: white space beyond ASCII that ends a chunk
        may belong together with that behind it."""
        found = self.tokenizer.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)
        ids = [np.array([*e.ids, end_id], np.uint32) for e in found]
        return np.concatenate(ids), np.concatenate([[0], np.cumsum([len(i) for i in ids])])


@functools.cache
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
    return TextEncoder(path)
