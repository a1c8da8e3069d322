"""Removal of long passages that stand elsewhere too, by an external suffix sort.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else in the corpus.  To find these strings, suffixes would have to be sorted that
take many times the space of the text.  As in induced sorting, only a sample of them
is sorted at first, and the others only where the sample leaves it open:

1. The sample has the suffixes at local minima of a rolling hash.  Every string of
   ``length`` bytes holds one, at the same place in all its copies.  Each sampled
   suffix carries the run of strings that it stands for, and what they have in common.
2. Where the whole run stands elsewhere, all its strings repeat.  Where only its common
   part does, the suffixes of the run are induced from it, and sorted in turn.

Suffixes are compared by hashes of their prefixes, since their order doesn't matter
here, only which of them are equal.  The text lies in shards in the shared work folder.
Each shard asks about its distinct prefixes, sorted into ranges, and Spark's disk-backed
shuffle brings the questions of each range together.  A passage that stands
in every document is so asked about once for each shard, not once for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from agora.llm import arrays
from agora.llm.shards import QUESTIONS, Shard, Shards, answer_range, known, question
from agora.runtime import write_table

LENGTH = 200
GRAM = 16  # bytes hashed to choose the sample


@dataclass
class Sample:
    """Sampled suffixes of a block: each stands for ``count`` strings from ``first`` on."""

    hashes: arrays.SubstringHashes
    first: np.ndarray
    count: np.ndarray
    common: np.ndarray  # hash of what all strings of the run share
    whole: np.ndarray  # hash of all bytes of the run


def sample_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> Sample:
    hashes, n = arrays.SubstringHashes(arrays.BYTE_VALUES[data]), len(data)
    none = np.zeros(0, np.int64)
    starts = np.flatnonzero(np.arange(n) + length <= np.repeat(offsets[1:], np.diff(offsets)))
    if not len(starts):
        return Sample(hashes, none, none, none.astype(np.uint64), none.astype(np.uint64))
    reach, gram = length // 2, min(GRAM, length // 2)
    at = np.arange(n - gram + 1)
    # The upper half orders by hash, the lower half holds the place and settles ties.
    least = (hashes.of(at, at + gram) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: width - reach], least[reach - width :])
    chosen = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    place = np.flatnonzero(new)
    count = np.diff(np.append(place, len(starts)))
    first, chosen = starts[place], chosen[place]
    common = hashes.of(chosen, chosen + length - reach)
    return Sample(hashes, first, count, common, hashes.of(first, first + count - 1 + length))


class TextShard(Shard):
    """A shard with its sampled and induced suffixes."""

    def __init__(self, path: str, text: str, length: int):
        super().__init__(path, text)
        self.length = length

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """What the strings of every sampled run share, and the whole runs."""
        common, whole = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for _, _, data, offsets in self.blocks():
            found = sample_suffixes(data, offsets, self.length)
            common.append(found.common)
            whole.append(found.whole)
        return np.concatenate(common), np.concatenate(whole)

    def induced(self, open_runs: np.ndarray) -> Iterator[tuple[int, int, Sample, np.ndarray, np.ndarray]]:
        """Each block with the strings of its open runs, and their hashes."""
        done = 0
        for a, b, data, offsets in self.blocks():
            found = sample_suffixes(data, offsets, self.length)
            chosen = np.flatnonzero(open_runs[done : done + len(found.first)])
            done += len(found.first)
            starts = spread(found.first[chosen], found.count[chosen])
            yield a, b, found, starts, found.hashes.of(starts, starts + self.length)


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of ranges, given by their first number and size."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _distinct(keys: np.ndarray, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, marked 0 where the shard itself has them twice."""
    kinds, count = np.unique(keys, return_counts=True)
    return kinds, np.where(count > 1, 0, mark).astype(np.uint32)


def _several(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each mark: 1 if its key stands in several places or has several marks, plus 2
    for the first shard that asks."""
    several = (np.minimum.reduceat(marks, first) != np.maximum.reduceat(marks, first)) | (marks[first] == 0)
    found = np.repeat(several, np.diff(np.append(first, len(marks)))).astype(np.uint8)
    found[first] += 2
    return found


def _answer(table: pa.Table) -> pa.Table:
    return answer_range(table, _several, np.uint64 if table["step"][0].as_py() == 0 else np.uint32)


def _runs(shard: TextShard, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which sampled runs repeat as a whole, and which strings are still open."""
    common, whole = shard.sample()
    mixed = (known(table, 0, np.uint8) & 1)[np.unique(common, return_inverse=True)[1]] == 1 if len(common) else common > 0
    kinds, first, of = np.unique(whole, return_index=True, return_inverse=True)
    answer = known(table, 1, np.uint8)[of] if len(whole) else np.zeros(0, np.uint8)
    repeated = answer & 1 == 1
    # One copy of a repeated run is enough for others to be compared with.
    one = np.zeros(len(whole), bool)
    one[first] = True
    return repeated, mixed & (~repeated | (one & (answer & 2 == 2)))


def _scan(documents: DataFrame, folder: str, text: str, length: int, emit: Callable, schema) -> DataFrame:
    """Find the repeated strings of all shards, and emit each shard's documents."""
    shards = Shards.store(documents, folder, text)
    parts = shards.parts

    def first_questions(number: int, path: str) -> Iterator[pa.RecordBatch]:
        common, whole = TextShard(path, text, length).sample()
        # The mark of a common part is the run it lies in; 0 if it lies in several.
        order = np.argsort(common, kind="stable")
        runs = np.maximum(whole[order], np.uint64(1))
        kinds, first = np.unique(common[order], return_index=True)
        if len(kinds):
            low = np.minimum.reduceat(runs, first)
            runs = np.where(low == np.maximum.reduceat(runs, first), low, np.uint64(0))
        yield question(0, number, kinds, runs, parts, np.uint64)
        yield question(1, number, *_distinct(whole, number + 1), parts)

    def second_questions(key: tuple, table: pa.Table) -> pa.Table:
        shard = TextShard(table["path"][0].as_py(), text, length)
        _, open_runs = _runs(shard, table)
        hashes = [np.zeros(0, np.uint64), *(h for *_, h in shard.induced(open_runs))]
        number = table["shard"][0].as_py()
        return pa.Table.from_batches([question(2, number, *_distinct(np.concatenate(hashes), number + 1), parts)])

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        shard = TextShard(table["path"][0].as_py(), text, length)
        repeated, open_runs = _runs(shard, table)
        answer = known(table, 2, np.uint8)
        strings = np.concatenate([np.zeros(0, np.uint64), *(h for *_, h in shard.induced(open_runs))])
        found = answer[np.unique(strings, return_inverse=True)[1]] & 1 == 1 if len(strings) else np.zeros(0, bool)
        removed, runs, done = np.zeros(len(shard.data), bool), 0, 0
        for a, b, s, starts, _ in shard.induced(open_runs):
            size = shard.offsets[b] - shard.offsets[a]
            begins = np.zeros(size, np.int32)
            whole = np.flatnonzero(repeated[runs : runs + len(s.first)])
            begins[spread(s.first[whole], s.count[whole])] = 1
            begins[starts[found[done : done + len(starts)]]] = 1
            runs, done = runs + len(s.first), done + len(starts)
            begun = np.cumsum(begins)
            ended = np.concatenate([np.zeros(length, np.int64), begun])[:size]
            removed[shard.offsets[a] : shard.offsets[b]] = begun > ended
        return emit(shard, removed)

    def answered(questions: DataFrame, name: str) -> DataFrame:
        return write_table(shards.answer(questions, _answer), f"{folder}/{name}")

    first = answered(shards.ask(first_questions), "sampled")
    second = answered(shards.with_answers(first).applyInArrow(second_questions, QUESTIONS), "induced")
    return shards.with_answers(first.union(second)).applyInArrow(finish, schema)


def repeated_spans(
    documents: DataFrame, folder: str, length: int = LENGTH, document: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its key, ``n_bytes``, the removed ``spans`` (first byte and
    the one after the last, as long as possible) and the ``kept`` bytes.

    Texts are compared as UTF-8 bytes, and a match never crosses documents; a text
    shorter than ``length`` loses nothing.  A null text is empty.  All copies of a
    passage go, the first one too.  Work tables go to ``folder``.
    """

    def emit(shard: Shard, removed: np.ndarray) -> pa.Table:
        offsets = shard.offsets
        edges = removed.copy()
        edges[1:] &= ~removed[:-1]
        inner = offsets[:-1][offsets[:-1] < len(removed)]
        edges[inner] = removed[inner]
        first = np.flatnonzero(edges)
        last = removed.copy()
        last[:-1] &= ~removed[1:]
        outer = offsets[1:][offsets[1:] > 0] - 1
        last[outer] = removed[outer]
        cuts = np.searchsorted(first, offsets)
        of = np.searchsorted(offsets, first, "right") - 1
        spans = pa.StructArray.from_arrays([first - offsets[of], np.flatnonzero(last) + 1 - offsets[of]], ["first", "end"])
        return pa.table(
            [shard.table[document], np.diff(offsets), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans), _kept(shard, removed)],
            [document, "n_bytes", "spans", "kept"],
        )

    key = documents.schema[document].dataType.simpleString()
    schema = f"`{document}` {key}, n_bytes long, spans array<struct<first: long, end: long>>, kept binary"
    return _scan(documents.select(document, text), folder, text, length, emit, schema)


def _kept(shard: Shard, removed: np.ndarray) -> pa.Array:
    sizes = [np.zeros(1, np.int64)]
    for a, b, _, offsets in shard.blocks():
        left = np.concatenate([[0], np.cumsum(~removed[shard.offsets[a] : shard.offsets[b]])])[offsets]
        sizes.append(np.diff(left))
    ends, data = np.cumsum(np.concatenate(sizes)), shard.data[~removed]
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(data)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(pa.binary())


def remove_repeats(documents: DataFrame, folder: str, length: int = LENGTH, text: str = "text") -> DataFrame:
    """``documents`` without the repeated passages in their texts, all columns and rows kept.

    A character stays whole if any of its bytes does.  Null texts stay null.
    """
    arrow = to_arrow_schema(documents.schema)

    def emit(shard: Shard, removed: np.ndarray) -> pa.Table:
        for a, b, data, _ in shard.blocks():
            begins = np.flatnonzero((data & 0xC0) != 0x80)
            if len(begins):
                block = removed[shard.offsets[a] : shard.offsets[b]]
                block[:] = np.repeat(np.minimum.reduceat(block, begins), np.diff(np.append(begins, len(block))))
        column = _kept(shard, removed).cast(pa.string())
        column = pc.if_else(shard.table[text].is_valid(), column, None)
        place = shard.table.schema.get_field_index(text)
        return shard.table.set_column(place, text, column).cast(arrow)

    return _scan(documents, folder, text, length, emit, documents.schema)
