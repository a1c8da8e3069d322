"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded in halves, down to short leaves.  Two neighbours are joined by
encoding a window around their boundary again.  The window grows until it starts
and ends where a word meets white space: no match of the split pattern spans
such a place, so the tokens outside the window can't change.  The ids are those
of encoding the whole text at once, while no call ever sees more than a leaf or
a window.  Decoding concatenates the bytes of the halves up the same tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm import arrays

# How the rank files split a text into pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1 << 14  # characters, or ids when decoding
WINDOW = 64  # characters on either side of a boundary at first

# No piece holds white space after anything else, so this is always the border of two pieces.
_BORDER = re.compile(r"\S(?=[ \n])")
# The pattern fails on white space of about a million characters, so long runs are told apart first.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")


class TreeCodec:
    """Encodes and decodes single texts with one rank file."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF, window: int = WINDOW):
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.piece = tiktoken.Encoding("piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.leaf, self.window = max(2, leaf), window

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return self._whole(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _whole(self, text: str) -> np.ndarray:
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) > self.leaf else ():
            # A run is one piece, but for its last character where something follows.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[start : run.start()]) + self.piece.encode_ordinary(text[run.start() : end])
            start = end
        return np.array(ids + self.encoding.encode_ordinary(text[start:]), np.int32)

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start, end = self._stable_before(text, middle), self._stable_after(text, middle)
        redone = self._covering(left[::-1], len(text[start:middle].encode()))
        skipped = self._covering(right, len(text[middle:end].encode()))
        window = self._whole(text[start:end])
        return np.concatenate([left[: len(left) - redone], window, right[skipped:]])

    def _stable_before(self, text: str, middle: int) -> int:
        reach = self.window
        while reach < middle:
            last = None
            for last in _BORDER.finditer(text, middle - reach, middle):
                pass
            if last and last.end() < middle:
                return last.end()
            reach *= 2
        return 0

    def _stable_after(self, text: str, middle: int) -> int:
        reach = self.window
        while middle + reach < len(text):
            if found := _BORDER.search(text, middle, middle + reach):
                return found.end()
            reach *= 2
        return len(text)

    def _covering(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the ids make up the next ``n_bytes`` bytes."""
        # A token has at least a byte, so no more than n_bytes ids can be needed.
        return int(np.searchsorted(np.cumsum(self.sizes[ids[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def codec(ranks_path: str) -> TreeCodec:
    """The codec of a rank file: a line for each token, base64 bytes and rank."""
    with open(ranks_path, "rb") as lines:
        return TreeCodec({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


def encode_texts(
    documents: DataFrame, ranks_path: str, document: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's key and ``token_ids``, one row per row of ``documents``.

    The whole text is encoded; text that looks like a special token is ordinary
    text.  A null or empty text has no ids.  Other columns are not read.
    ``ranks_path`` must name the rank file on every executor.
    """
    key = documents.schema[document].dataType.simpleString()
    return documents.select(document, text).mapInArrow(
        lambda batches: _encode(batches, ranks_path, document), f"`{document}` {key}, token_ids array<int>"
    )


def decode_tokens(tokens: DataFrame, ranks_path: str, document: str = "doc_id") -> DataFrame:
    """The key, ``token_ids`` and their ``text_bytes``, the inverse of `encode_texts`."""
    key = tokens.schema[document].dataType.simpleString()
    return tokens.select(document, F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids")).mapInArrow(
        lambda batches: _decode(batches, ranks_path, document),
        f"`{document}` {key}, token_ids array<int>, text_bytes binary",
    )


def round_trip(documents: DataFrame, ranks_path: str, document: str = "doc_id", text: str = "text") -> DataFrame:
    """What `decode_tokens` makes of `encode_texts`, by one Python worker for each task."""
    key = documents.schema[document].dataType.simpleString()
    return documents.select(document, text).mapInArrow(
        lambda batches: _decode(_encode(batches, ranks_path, document), ranks_path, document),
        f"`{document}` {key}, token_ids array<int>, text_bytes binary",
    )


def _encode(batches: Iterator[pa.RecordBatch], ranks_path: str, document: str) -> Iterator[pa.RecordBatch]:
    tree = codec(ranks_path)
    for batch in arrays.slices(batches):
        ids = [tree.encode(x or "") for x in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        column = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
        yield pa.record_batch([batch.column(0), column], [document, "token_ids"])


def _decode(batches: Iterator[pa.RecordBatch], ranks_path: str, document: str) -> Iterator[pa.RecordBatch]:
    tree = codec(ranks_path)
    for batch in arrays.slices(batches):
        texts = [tree.decode(x) for x in _lists(batch.column(1))]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [document, "token_ids", "text_bytes"])


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    # Of a slice, the offsets start where it does and the values where the column did.
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield values[start:end]
