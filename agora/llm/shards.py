"""A corpus as numbered files in the shared work folder, for jobs that pass over it
several times.

Between passes, shards exchange what they know about their distinct keys.  A shard
asks with a row for each range of keys, so whatever is frequent in the corpus is asked
about once for each shard.  The answers come back to the shard without moving its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from agora.llm import arrays, files
from agora.runtime import write_table

ROWS = 2_000  # documents in a file, at most
RANGE_BYTES = 8 << 20  # bytes of text whose keys make up a range

QUESTIONS = "step int, part int, shard int, keys binary, marks binary"
ANSWERS = "step int, part int, shard int, known binary"


@dataclass
class Shards:
    """The files of a stored corpus: ``listed`` has their ``shard`` number and ``path``."""

    listed: DataFrame
    count: int
    parts: int

    @classmethod
    def store(cls, documents: DataFrame, folder: str, text: str) -> Shards:
        documents.write.option("maxRecordsPerFile", ROWS).parquet(f"{folder}/texts")
        stored = documents.sparkSession.read.schema(documents.schema).parquet(f"{folder}/texts")
        size = stored.agg(F.sum(F.octet_length(text))).first()[0] or 0
        paths = stored.select(F.input_file_name().alias("path")).distinct()
        # Numbers the list of files, which is short however many documents they hold.
        number = (F.row_number().over(Window.orderBy("path")) - 1).alias("shard")
        listed = write_table(paths.select(number, "path"), f"{folder}/shards")
        return cls(listed, max(1, listed.count()), 1 + size // RANGE_BYTES)

    def ask(self, questions: Callable[[int, str], Iterator[pa.RecordBatch]]) -> DataFrame:
        """What every shard asks, given its number and path."""

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    yield from questions(number, path)

        return self.listed.repartitionByRange(self.count, "shard").mapInArrow(each, QUESTIONS)

    def answer(self, questions: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Answers the questions about each range of keys together."""
        # Their number follows the size of the corpus, so a task has a range or a few.
        ranges = questions.repartition(4 * self.parts, "step", "part")
        return ranges.groupBy("step", "part").applyInArrow(answer, ANSWERS)

    def with_answers(self, answers: DataFrame) -> GroupedData:
        """The answers to each shard, with its path."""
        # The rows are few and small but the work behind them isn't: a task for each shard.
        return answers.join(self.listed, "shard").repartitionByRange(self.count, "shard").groupBy("shard")


class Shard:
    """The documents of one file, and their texts as bytes."""

    def __init__(self, path: str, text: str):
        pa.default_memory_pool().release_unused()  # what the shard before this one took
        with files.open_ranges(path) as source:
            self.table = pq.ParquetFile(source).read()
        self.data, self.offsets = arrays.text_bytes(self.table[text])

    def blocks(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Ranges of documents, with their bytes and the offsets into these."""
        for a, b in arrays.blocks(self.offsets):
            yield a, b, self.data[self.offsets[a] : self.offsets[b]], self.offsets[a : b + 1] - self.offsets[a]


def question(step: int, shard: int, keys: np.ndarray, marks: np.ndarray, parts: int, dtype: type = np.uint32) -> pa.RecordBatch:
    """A row for each range that the sorted distinct keys fall in, and one at least.

    ``dtype`` is what the marks are stored as."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    edges = np.searchsorted(part, np.arange(parts + 1))
    used = [p for p in range(parts) if edges[p + 1] > edges[p]] or [0]

    def cut(x: np.ndarray) -> pa.Array:
        return pa.array([x[edges[p] : edges[p + 1]].tobytes() for p in used], pa.binary())

    numbers = [pa.array([x] * len(used), pa.int32()) for x in (step, shard)]
    columns = [numbers[0], pa.array(used, pa.int32()), numbers[1], cut(keys), cut(marks.astype(dtype))]
    return pa.record_batch(columns, ["step", "part", "shard", "keys", "marks"])


def answer_range(table: pa.Table, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], dtype: type = np.uint32) -> pa.Table:
    """Answers all questions about a range of keys at once.

    ``answer`` gets the marks, sorted by key and shard, and the place of each key's
    first mark, and returns something for each mark.
    """
    table = table.sort_by("shard")
    keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    marks = np.concatenate([np.frombuffer(x, dtype) for x in table["marks"].to_pylist()])
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]])) if len(joined) else order
    found = answer(marks[order], first) if len(joined) else marks
    known = np.empty_like(found)
    known[order] = found
    ends = np.cumsum([len(x) for x in keys])
    cut = [known[end - len(x) : end].tobytes() for x, end in zip(keys, ends, strict=True)]
    return pa.table([table["step"], table["part"], table["shard"], pa.array(cut, pa.binary())], ["step", "part", "shard", "known"])


def known(table: pa.Table, step: int, dtype: type) -> np.ndarray:
    """The answers to a shard's question, in the order of its keys."""
    rows = zip(*(table[c].to_pylist() for c in ("step", "part", "known")), strict=True)
    return np.frombuffer(b"".join(x for _, x in sorted((part, x) for s, part, x in rows if s == step)), dtype)
