"""Token ids of a corpus in binary files, with Elias-Fano coded document boundaries.

Layout of a file, all numbers little-endian:

- the ids of its documents end to end, in two bytes each, or four when the
  vocabulary has over 65,536 entries;
- the documents' keys and the ends of their ids, each as an Elias-Fano sequence;
- the lengths of the parts as JSON, and the length of that JSON in four bytes.

A sequence of n growing numbers below u takes about 2 + log2(u / n) bits a
number, and still gives any number by itself (`EliasFano.select`).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm import arrays, files
from agora.runtime import write_table

READ_IDS = 1 << 21  # ids read from a file at once
BATCH_BYTES = 1 << 24  # text encoded at once
CACHED_WORDS = 1 << 19  # distinct words remembered, at least
JOINED_WORDS = 2048  # new words encoded as one text

# The tokenizer always cuts a text before a space, unless white space stands on both sides of
# it, between a letter or digit and common punctuation, and between a single new line and a letter.
_CUT = "\x01"
_BEFORE_PUNCTUATION = r"([A-Za-z0-9])([.,;:!?\n])"
_BEFORE_LINE = r"([^\s\p{Z}\x{0B}\x{85}]\n)([A-Za-z])"
# Texts with such white space, or with the characters that serve as marks here, are encoded whole.
_ASIDE = "\x02"
_WHOLE = r"(?:^|[\s\p{Z}\x{0B}\x{85}]) (?:$|[\s\p{Z}\x{0B}\x{85}])|[\x01\x02]"

_BIT = np.arange(8, dtype=np.uint8)
_BITS = (np.arange(256, dtype=np.uint8)[:, None] >> _BIT) & 1
_ONES = _BITS.sum(1).astype(np.int64)
# The place of the k-th set bit of each byte value.
_PLACE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.int64)


class EliasFano:
    """A sequence of numbers from 0 that never fall, in near-minimal space."""

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray):
        self.n, self.width, self.low, self.high = n, width, low, high
        self.ranks = np.cumsum(_ONES[high])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        width = max(0, (int(values[-1]) // n).bit_length() - 1)
        low = np.packbits(((values[:, None] >> np.arange(width)) & 1).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> width) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
        high[places] = 1
        return cls(n, width, low, np.packbits(high, bitorder="little"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        index = np.asarray(index, dtype=np.int64)
        byte = np.searchsorted(self.ranks, index + 1)
        before = np.where(byte > 0, self.ranks[byte - 1], 0)
        high = byte * 8 + _PLACE[self.high[byte], index - before] - index
        if not self.width:
            return high
        bits = index[:, None] * self.width + np.arange(self.width)
        low = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
        return (high << self.width) | (low.astype(np.int64) << np.arange(self.width)).sum(1)

    def head(self) -> dict:
        return {"n": self.n, "width": self.width, "low": len(self.low), "high": len(self.high)}

    def body(self) -> bytes:
        return self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, head: dict, source) -> EliasFano:
        low, high = source.read(head["low"]), source.read(head["high"])
        return cls(head["n"], head["width"], np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8))


class Remembered:
    """The ids of recent words.  What wasn't asked for while as many others came is forgotten."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def missing(self, words: set[str]) -> list[str]:
        """The words that have to be learned; the others are in ``known`` from now on."""
        if len(self.known) >= CACHED_WORDS:
            self.known, self.earlier = {}, self.known
        new = words.difference(self.known)
        again = new.intersection(self.earlier)
        self.known.update((x, self.earlier[x]) for x in again)
        return list(new.difference(again))


class WordEncoder:
    """Encodes texts with a tokenizer file, each distinct word of many texts once.

    Arrow cuts the texts into words, finds the distinct ones and puts the ids in order, so Python
    handles nothing but distinct words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        # The vocabulary writes each byte as one character.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = Remembered()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each.  A null has none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE)
        aside = texts.filter(whole).to_pylist()
        cut = pc.replace_substring_regex(texts, _BEFORE_PUNCTUATION, rf"\1{_CUT}\2")
        cut = pc.replace_substring_regex(cut, _BEFORE_LINE, rf"\1{_CUT}\2")
        cut = pc.replace_substring(cut, " ", f"{_CUT} ")
        if aside:
            cut = pc.replace_with_mask(cut, whole, pa.array([f"{_ASIDE}{i}" for i in range(len(aside))], cut.type))
        split = pc.split_pattern(cut, _CUT)
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.to_pylist(), aside), pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        counts = np.diff(np.frombuffer(ends, np.int64)[first]) // self.dtype.itemsize
        return np.frombuffer(data, self.dtype, int(counts.sum())), counts

    def _ids(self, words: list[str], aside: list[str]) -> list[bytes]:
        found = dict(zip((f"{_ASIDE}{i}" for i in range(len(aside))), self._encode(aside), strict=True))
        self._learn(self.words.missing(set(words).difference(found)))
        known = self.words.known
        return [found[x] if x in found else known[x] for x in words] if found else list(map(known.__getitem__, words))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _learn(self, new: list[str]) -> None:
        # Words that start with a space can be encoded end to end, and their ids told apart by length.
        joined = [x for x in new if x[:1] == " " and x[1:2].strip() and x[-1].strip()]
        alone = list(set(new).difference(joined))
        self.words.known.update(zip(alone, self._encode(alone), strict=True))
        for first in range(0, len(joined), JOINED_WORDS):
            part = joined[first : first + JOINED_WORDS]
            data = self._encode(["".join(part)])[0]
            ends = np.cumsum(self.n_bytes[np.frombuffer(data, self.dtype)])
            lengths = pc.binary_length(pa.array(part)).to_numpy()
            cuts = ((np.searchsorted(ends, np.cumsum(lengths)) + 1) * self.dtype.itemsize).tolist()
            self.words.known.update((x, data[a:b]) for x, a, b in zip(part, [0, *cuts[:-1]], cuts, strict=True))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 0,
    document: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending key order.

    Returns the written list of files: ``part`` (their order), ``path``,
    ``n_documents`` and ``n_ids``.  A null or empty text has only the end id.  The
    keys are integers; null keys come first and equal keys stay separate rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        keys, lengths, nulls, out, path = [], [], 0, None, ""
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                path, out = files.create(folder, ".tokens")
            offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())])
            for a, b in arrays.blocks(offsets, BATCH_BYTES):
                ids, counts = encoder.encode(batch.column(1).slice(a, b - a))
                lengths.append(counts + 1)
                out.write(np.insert(ids, np.cumsum(counts), end_id).tobytes())
            key = batch.column(0)
            nulls += key.null_count
            keys.append(key.drop_null().to_numpy())
        if out is None:
            return
        key, ends = np.concatenate(keys).astype(np.int64), np.cumsum(np.concatenate(lengths))
        least = int(key[0]) if len(key) else 0
        parts = [EliasFano.of(key - least), EliasFano.of(ends)]
        head = json.dumps(
            {"nulls": nulls, "least": least, "bytes": encoder.dtype.itemsize, "keys": parts[0].head(), "ends": parts[1].head()}
        ).encode()
        out.write(b"".join([parts[0].body(), parts[1].body(), head, len(head).to_bytes(4, "little")]))
        out.close()
        yield pa.record_batch(
            [[TaskContext.get().partitionId()], [path], [len(ends)], [int(ends[-1])]], ["part", "path", "n_documents", "n_ids"]
        )

    ordered = (
        documents.select(F.col(document).cast("long"), text)
        .repartitionByRange(document)
        .sortWithinPartitions(F.col(document).asc_nulls_first())
    )
    return write_table(
        ordered.mapInArrow(write, "part long, path string, n_documents long, n_ids long"), f"{folder}/files.parquet"
    )


def read_token_files(listed: DataFrame, document: str = "doc_id") -> DataFrame:
    """The documents of the listed files: key, ``start`` (ids of all documents before
    it in the corpus) and ``token_bytes`` (its ids in four little-endian bytes each)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_ranges(row["path"]) as source:
                    yield from _read_file(source, row["base"], document)

    # One row for each file, so the running total is over a list and not over documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = listed.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    spread = based.repartition(max(1, listed.count()), "path")
    return spread.mapInArrow(read, f"`{document}` long, start long, token_bytes binary")


def _read_file(source, base: int, document: str) -> Iterator[pa.RecordBatch]:
    size = source.size()
    source.seek(size - 4)
    n_head = int.from_bytes(source.read(4), "little")
    source.seek(size - 4 - n_head)
    head = json.loads(source.read(n_head))
    source.seek(size - 4 - n_head - sum(head[x][y] for x in ("keys", "ends") for y in ("low", "high")))
    keys, ends = EliasFano.read(head["keys"], source), EliasFano.read(head["ends"], source)
    first, start, width = 0, 0, head["bytes"]
    while first < ends.n:
        # Documents up to about READ_IDS ids, found by halving over the boundaries.
        low, high = first + 1, ends.n
        while low < high:
            middle = (low + high + 1) // 2
            if ends.select([middle - 1])[0] - start <= READ_IDS:
                low = middle
            else:
                high = middle - 1
        places = np.arange(first, low)
        stops = ends.select(places)
        source.seek(start * width)
        ids = np.frombuffer(source.read(int(stops[-1] - start) * width), f"<u{width}").astype("<u4")
        offsets = np.concatenate([[start], stops]) - start
        key = np.full(len(places), head["least"], np.int64)
        known = places >= head["nulls"]
        if known.any():
            key[known] += keys.select(places[known] - head["nulls"])
        data = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(places), [None, pa.py_buffer(offsets.astype(np.int64) * 4), pa.py_buffer(ids)]
        )
        yield pa.record_batch(
            [pa.array(key, mask=~known), pa.array(offsets[:-1] + start + base), data.cast(pa.binary())],
            [document, "start", "token_bytes"],
        )
        first, start = low, int(stops[-1])
