"""How fluent every document reads, by stupid-backoff scores over n-gram counts of the corpus.

The documents' n-grams are exploded and counted, the count tables are partitioned by the
n-grams' hashes, and the counts are joined back and summed per document.  Shards of
the corpus take part in the join with each of their distinct n-grams once, so a frequent
one weighs no more than any other.

A document's own n-grams don't count for it.  So a passage that only this document
has is scored by its shorter n-grams, and junk can't vouch for itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm import arrays
from agora.llm.shards import Shard, Shards, answer_range, known, question
from agora.runtime import write_table

ORDER = 2
BACKOFF = 0.4


def _sum(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.append(first, len(marks)))
    return np.repeat(np.add.reduceat(marks.astype(np.int64), first), sizes)


def _answer(table: pa.Table) -> pa.Table:
    return answer_range(table, _sum)


def _ngrams(shard: Shard, order: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each block of documents the offsets into its words, and for each length up to
    ``order`` the hash of the n-gram that ends at each word; 0 where the text is too short."""
    for _, _, data, offsets in shard.blocks():
        words, ends, *_ = arrays.words(data, offsets)
        place = np.arange(len(words)) - np.repeat(ends[:-1], np.diff(ends))
        grams = [words | np.uint64(1)]
        for size in range(1, order):
            longer = np.zeros_like(words)
            longer[1:] = arrays.mix(grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) | np.uint64(1)
            longer[place < size] = 0
            grams.append(longer)
        yield ends, grams


def score_fluency(
    documents: DataFrame,
    folder: str,
    order: int = ORDER,
    backoff: float = BACKOFF,
    document: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: its key, ``n_words``, ``log_score`` and ``word_score``.

    ``log_score`` sums the natural logarithms of each word's score after the
    ``order - 1`` words before it, by the counts of all other documents: its share among
    the words that follow those, or ``backoff`` times its score after one word less.  A
    word that no other document has counts as seen once.  ``word_score`` is the mean,
    null for texts without words, whose sum is 0.  Work tables go to ``folder``.
    """
    shards = Shards.store(documents.select(document, text), folder, text)
    parts = shards.parts

    def count(number: int, path: str) -> Iterator[pa.RecordBatch]:
        found = [grams for _, grams in _ngrams(Shard(path, text), order)]
        for size in range(order):
            every = np.concatenate([np.zeros(0, np.uint64), *(grams[size] for grams in found)])
            yield question(size, number, *np.unique(every[every > 0], return_counts=True), parts)

    def score(key: tuple, table: pa.Table) -> pa.Table:
        shard = Shard(table["path"][0].as_py(), text)
        found = list(_ngrams(shard, order))
        kinds = [np.unique(np.concatenate([np.zeros(1, np.uint64), *(g[size] for _, g in found)])) for size in range(order)]
        # The first kind is 0, for n-grams that would start before their text.
        counts = [np.concatenate([[0], known(table, size, np.int64)]) for size in range(order)]
        n_words, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for ends, grams in found:
            size = np.diff(ends)
            of = np.repeat(np.arange(len(size)), size)
            others = total - size[of]
            score = np.full(len(of), -math.log(max(total, 1)))
            before = others
            for kind, number, gram in zip(kinds, counts, grams, strict=True):
                # Less what the document itself adds to the count.
                pair = arrays.mix(gram + of.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
                _, same, own = np.unique(pair, return_inverse=True, return_counts=True)
                left = np.where(gram > 0, number[np.searchsorted(kind, gram)] - own[same], 0)
                seen = (left > 0) & (before > 0)
                if gram is not grams[0]:
                    score = np.where(gram > 0, score + math.log(backoff), score)
                score[seen] = np.log(left[seen] / before[seen])
                before = np.concatenate([[0], left[:-1]])
            upto = np.concatenate([[0.0], np.cumsum(score)])
            n_words.append(size)
            sums.append(upto[ends[1:]] - upto[ends[:-1]])
        n_words, sums = np.concatenate(n_words), np.concatenate(sums)
        mean = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table([shard.table[document], n_words, sums, mean], [document, "n_words", "log_score", "word_score"])

    counted = write_table(shards.answer(shards.ask(count), _answer), f"{folder}/counts")
    total = _total_words(shards, text)
    key = documents.schema[document].dataType.simpleString()
    return shards.with_answers(counted).applyInArrow(
        score, f"`{document}` {key}, n_words long, log_score double, word_score double"
    )


def _total_words(shards: Shards, text: str) -> int:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                words = sum(int(arrays.words(data, offsets)[1][-1]) for *_, data, offsets in Shard(path, text).blocks())
                yield pa.record_batch([[words]], ["n"])

    paths = shards.listed.repartitionByRange(shards.count, "path").select("path")
    return paths.mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0
