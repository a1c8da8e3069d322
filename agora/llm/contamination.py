"""Documents that contain passages of benchmark items, found with suffix arrays.

Each task builds the suffix array of its shard of the corpus: the places of all
words from which a benchmark passage could start, sorted by the words that
follow.  Every suffix of every benchmark item is then looked up by binary
search, which gives all places where its first words stand verbatim.  Places
that follow each other make up the longest matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm import arrays

WINDOW = 10  # words that must agree; a shorter item must agree as a whole
BLOCK_BYTES = 32 << 20  # benchmark text that is sent to the tasks at once

MATCHES = "array<struct<item_id: string, first_word: int, n_words: int>>"


@dataclass
class TestSuffixes:
    """The suffixes of benchmark items, cut to the words that must agree.

    ``suffixes`` maps a length to the distinct word sequences of that length, as
    rows of word numbers, and to the items of each (by place in ``items``).
    """

    vocabulary: np.ndarray
    items: list[str]
    suffixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[str, str]], window: int = WINDOW) -> TestSuffixes:
        data, offsets = arrays.text_bytes(pa.array([text for _, text in items], pa.string()))
        found = [
            arrays.words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[:2]
            for a, b in arrays.blocks(offsets)
        ]
        texts = [hashes[a:b] for hashes, ends in found for a, b in zip(ends[:-1], ends[1:], strict=True)]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]))
        names = sorted({str(name) for name, _ in items})
        number = {name: i for i, name in enumerate(names)}
        rows: dict[int, list[np.ndarray]] = {}
        for (name, _), words in zip(items, texts, strict=True):
            if not len(words):
                continue
            size = min(window, len(words))
            ids = (np.searchsorted(vocabulary, words) + 1).astype(np.int32)
            windows = np.lib.stride_tricks.sliding_window_view(ids, size)
            rows.setdefault(size, []).append(np.column_stack([windows, np.full(len(windows), number[name], np.int32)]))
        suffixes = {}
        for size, parts in rows.items():
            pairs = np.unique(np.concatenate(parts), axis=0)  # of a passage and an item, once each
            new = np.ones(len(pairs), bool)
            new[1:] = (pairs[1:, :size] != pairs[:-1, :size]).any(axis=1)
            first = np.flatnonzero(new)
            suffixes[size] = pairs[first, :size], np.append(first, len(pairs)), pairs[:, size]
        return cls(vocabulary, names, suffixes)

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of words of each text, and all matches as rows of text, item,
        first word and length, sorted and each as long as possible."""
        data, offsets = arrays.text_bytes(column)
        numbers, ends, done = [], [np.zeros(1, np.int64)], 0
        for a, b in arrays.blocks(offsets):
            hashes, stops, *_ = arrays.words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            place = np.minimum(np.searchsorted(self.vocabulary, hashes), max(0, len(self.vocabulary) - 1))
            known = self.vocabulary[place] == hashes if len(self.vocabulary) else np.zeros(len(hashes), bool)
            numbers.append(np.where(known, place + 1, 0).astype(np.int32))
            ends.append(stops[1:] + done)
            done += stops[-1]
        words, ends = np.concatenate([np.zeros(0, np.int32), *numbers]), np.concatenate(ends)
        found = [self._matches(words, ends, size) for size in self.suffixes]
        found = np.concatenate([np.zeros((0, 4), np.int64), *found])
        return np.diff(ends), found[np.lexsort(found.T[::-1])]

    def _matches(self, words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        passages, first_item, item_of = self.suffixes[size]
        # A suffix can only agree where all its first words are known, in one text.
        unknown = np.concatenate([[0], np.cumsum(words == 0)])
        starts = np.arange(max(0, len(words) - size + 1))
        starts = starts[unknown[starts + size] == unknown[starts]]
        text = np.searchsorted(ends, starts, "right") - 1
        inside = starts + size <= ends[text + 1]
        starts, text = starts[inside], text[inside]
        if not len(starts):
            return np.zeros((0, 4), np.int64)
        key = f"S{4 * size}"  # big-endian numbers compare as bytes the way their rows do
        suffixes = np.ascontiguousarray(words[starts[:, None] + np.arange(size)].astype(">i4")).view(key).ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        sought = np.ascontiguousarray(passages.astype(">i4")).view(key).ravel()
        low, high = np.searchsorted(suffixes, sought, "left"), np.searchsorted(suffixes, sought, "right")
        passage, place = _spread(low, high)
        place = order[place]
        pair, item = _spread(first_item[passage], first_item[passage + 1])
        place, item = place[pair], item_of[item]
        # Matches of an item that start at consecutive words are one longer match.
        order = np.lexsort((starts[place], item))
        start, item, text = starts[place][order], item[order], text[place][order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1] + 1) | (item[1:] != item[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(start))) + size - 1
        return np.column_stack([text[first], item[first], start[first] - ends[text[first]], length]).astype(np.int64)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of every range from ``low`` to ``high``, with the range it is of."""
    count = high - low
    of = np.repeat(np.arange(len(low)), count)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + low[of]


def benchmark_suffixes(
    benchmark: DataFrame, window: int = WINDOW, item: str = "item_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[TestSuffixes]:
    """The suffixes of all items, in blocks of about ``block_bytes`` of text, so the
    driver and the tasks never hold a larger benchmark than that at once."""
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    for k in range(n_blocks):
        block = items.where(F.pmod(F.hash("item", "text"), F.lit(n_blocks)) == k) if n_blocks > 1 else items
        yield TestSuffixes.of([(row.item, row.text or "") for row in block.collect()], window)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    document: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document: its key, ``n_words``, and the ``matches`` with benchmark
    items (item, first word and number of words, each as long as possible).

    Words are runs of letters, digits and non-ASCII characters, A to Z in lower case.
    ``window`` consecutive words of an item must agree, or the whole of a shorter
    item.  Null and empty texts have no words and match nothing; items that share an
    id are one item, and a null id counts as empty.
    """
    key = documents.schema[document].dataType.simpleString()
    found = documents.select(document, text, F.array().cast(MATCHES).alias("matches"))
    for suffixes in benchmark_suffixes(benchmark, window, item, item_text):
        found = found.mapInArrow(
            _finder(documents.sparkSession.sparkContext.broadcast(suffixes)),
            f"`{document}` {key}, `{text}` string, matches {MATCHES}, n_words int",
        ).select(document, text, "matches", "n_words")
    return found.select(document, "n_words", "matches")


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = shared.value
        for batch in arrays.slices(batches):
            n_words, found = suffixes.find(batch.column(1))
            earlier = batch.column(2).to_pylist() if batch.column(2).flatten() else [[]] * batch.num_rows
            ends = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1))
            rows = [
                [*before, *({"item_id": suffixes.items[i], "first_word": w, "n_words": n} for _, i, w, n in found[a:b].tolist())]
                for before, a, b in zip(earlier, ends[:-1], ends[1:], strict=True)
            ]
            matches = pa.array(rows, batch.schema.field(2).type)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), matches, pa.array(n_words, pa.int32())],
                [*batch.schema.names[:3], "n_words"],
            )

    return find


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``documents`` without those that hold a benchmark passage, all columns kept."""

    def clean(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches):
                _, found = shared.value.find(batch.column(names.index(text)))
                hit = np.zeros(batch.num_rows, bool)
                hit[found[:, 0]] = True
                yield batch.filter(pa.array(~hit))

        return keep

    names = documents.columns
    for suffixes in benchmark_suffixes(benchmark, window, item, item_text):
        documents = documents.mapInArrow(clean(documents.sparkSession.sparkContext.broadcast(suffixes)), documents.schema)
    return documents
