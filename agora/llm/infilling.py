"""Training examples for filling in the middle: texts cut in three and put in another order.

Both cuts are given as numbers of characters, but texts come as UTF-8 bytes, so a cut has
to be located.  Each text is divided into chunks where a rolling hash of its last bytes
says so, which puts the borders of a passage at the same places wherever it stands.  A
chunk is summarised by how many characters start in it, and the summary is remembered by
the chunk's content, so passages that documents share are counted once.  Summaries add
up: the running total over a text's chunks tells which chunk holds a cut, and only that
chunk is looked into.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm import arrays
from agora.llm.caches import Recent

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

CHUNK_BITS = 9  # a chunk has about 2**9 bytes
LONGEST_CHUNK = 1 << 13
CACHED_CHUNKS = 1 << 15

_GEAR = (arrays.BYTE_VALUES >> np.uint64(40)).astype(np.uint16)
_GEAR[_GEAR % (1 << CHUNK_BITS) == 0] = 1  # or each byte of a run of it would be a border


def chunk_borders(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end, its own end included.

    A border depends on the ``CHUNK_BITS`` bytes before it alone, unless none comes for
    ``LONGEST_CHUNK`` bytes.
    """
    gear = _GEAR[data]
    rolling = gear.copy()
    for back in range(1, CHUNK_BITS):
        rolling[back:] += gear[:-back] << np.uint16(back)
    ends = np.flatnonzero((rolling & np.uint16((1 << CHUNK_BITS) - 1)) == 0) + 1
    ends = ends[(ends >= CHUNK_BITS) & (ends < len(data))]
    ends = np.concatenate([ends, [len(data)]])
    gaps = np.diff(ends, prepend=0)
    if gaps.max() <= LONGEST_CHUNK:
        return ends
    forced = [np.arange(end - gap + LONGEST_CHUNK, end, LONGEST_CHUNK) for end, gap in zip(ends, gaps, strict=True) if gap > LONGEST_CHUNK]
    return np.sort(np.concatenate([ends, *forced]))


def _character_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80  # all but the continuation bytes of UTF-8


class CutFinder:
    """Locates characters in UTF-8 texts by the remembered counts of their chunks."""

    def __init__(self, cached: int = CACHED_CHUNKS):
        self.counts: Recent[bytes, int] = Recent(cached)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The borders of the text's chunks, and the number of characters before each."""
        if not text:
            return np.zeros(1, np.int64), np.zeros(1, np.int64)
        data = np.frombuffer(text, np.uint8)
        ends, counts, first = chunk_borders(data), [0], 0
        for end in ends.tolist():
            chunk = text[first:end]
            count = self.counts.get(chunk)
            if count is None:
                count = int(np.count_nonzero(_character_starts(data[first:end])))
                self.counts.put(chunk, count)
            counts.append(count)
            first = end
        return np.concatenate([[0], ends]), np.cumsum(counts)

    @staticmethod
    def locate(text: bytes, borders: np.ndarray, before: np.ndarray, character: int) -> int:
        """The byte at which the character with this number from 0 starts."""
        if character >= before[-1]:
            return len(text)
        chunk = int(np.searchsorted(before, character, "right")) - 1
        inside = np.frombuffer(text, np.uint8)[borders[chunk] : borders[chunk + 1]]
        return int(borders[chunk] + np.flatnonzero(_character_starts(inside))[character - before[chunk]])


def make_examples(
    documents: DataFrame,
    seed: int = 1,
    cut_percent: int = 90,
    suffix_first_percent: int = 20,
    document: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: its key, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    ``cut_percent`` of the texts are cut after two numbers of characters that follow from
    ``seed`` and the key, so a run can be repeated.  ``form`` is ``psm`` for the order prefix,
    suffix, middle, and ``spm`` for the ``suffix_first_percent`` that start with the suffix.
    The rest stay ``plain``, as do empty texts and texts that hold one of the marks; their
    prefix and middle are null.  A null text is empty, and a null key counts as an empty one.
    Rows that repeat a key are cut by the same numbers.
    """

    def example(finder: CutFinder, key: object, body: bytes) -> tuple:
        borders, before = finder.read(body)
        n = int(before[-1])
        digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
        one, two, cut, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
        if not body or cut % 100 >= cut_percent or any(mark in body for mark in marks):
            return n, "plain", None, None, body
        first, second = sorted((one % (n + 1), two % (n + 1)))
        a, b = (finder.locate(body, borders, before, x) for x in (first, second))
        parts = dict(zip(marks, (body[:a], body[b:], body[a:b]), strict=True))
        form, turn = ("spm", (1, 0, 2)) if order % 100 < suffix_first_percent else ("psm", (0, 1, 2))
        return n, form, first, second - first, b"".join(x for i in turn for x in (marks[i], parts[marks[i]]))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = CutFinder()
        for batch in arrays.slices(batches):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            rows = [example(finder, key, body or b"") for key, body in zip(batch.column(0).to_pylist(), texts, strict=True)]
            n, form, prefix, middle, output = zip(*rows, strict=True)
            columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            yield pa.record_batch(
                [batch.column(0), *columns, pa.array(output, pa.binary()).view(pa.string())],
                [document, "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    key = documents.schema[document].dataType.simpleString()
    return documents.select(document, text).mapInArrow(
        examples, f"`{document}` {key}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made from."""
    whole = F.col(output)
    last = F.substring_index(whole, MIDDLE, -1)
    ahead = F.substring_index(whole, MIDDLE, 1)

    def halves(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring_index(ahead, second, 1), first, -1), F.substring_index(ahead, second, -1)

    prefix, suffix = halves(PREFIX, SUFFIX)
    suffix_first, prefix_second = halves(SUFFIX, PREFIX)
    return (
        F.when(F.col(form) == "psm", F.concat(prefix, last, suffix))
        .when(F.col(form) == "spm", F.concat(prefix_second, last, suffix_first))
        .otherwise(whole)
    )
