"""Ranked search for the documents that share most with each question, by MaxScore with pair bounds.

A shard of the index holds, for each term of the questions, the documents with that term
and what the term adds to their score.  MaxScore takes a question's terms from the rarest
to the commonest, and stops admitting documents once all terms to come can't lift a new
one into the ranking.  The sum of their single maxima would be a loose bound, since the
documents where one term counts most seldom hold the others too.  So the index also
keeps intersection lists: for pairs of terms that questions combine, the documents with
both, and the most that the pair adds to any document.  These joint maxima are added up instead.

Scores are BM25 in whole numbers, so every machine ranks the same way: the sum, over the
terms of a question, of ``w * (10**9 * tf // (1000 * tf + 20 * m))``, with the weight
``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and the length norm ``m = 50 + 50 * n * N // L``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm import arrays
from agora.runtime import write_table

SHARD_DOCUMENTS = 1 << 13
BLOCK_BYTES = 32 << 20  # text of questions that is sent to the tasks at once
NO_KEY = -(1 << 63)  # stands for a null key in the index

_POSTINGS = (
    "n_documents long, n_words long, terms array<int>, sizes array<int>, keys binary, lengths binary, "
    "documents binary, counts binary"
)
_IMPACTS = "terms binary, sizes binary, keys binary, documents binary, impacts binary, pairs binary, both binary, joint binary"


@dataclass
class Questions:
    """Questions as the numbers of their distinct terms, which are places in ``vocabulary``."""

    names: list
    terms: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[object, str | None]]) -> Questions:
        texts: dict[object, list[str]] = {}
        for name, text in rows:
            texts.setdefault(name, []).append(text or "")
        words = [arrays.words(*arrays.text_bytes(pa.array(["\n".join(x)])))[0] for x in texts.values()]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        return cls(list(texts), [np.searchsorted(vocabulary, np.unique(x)) for x in words], vocabulary)


def _blocks(questions: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[Questions]:
    """All questions, in blocks of about ``block_bytes`` of text, whole questions together."""
    rows = questions.select(F.col(item).alias("item"), F.col(text).alias("text"))
    n = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for k in range(n):
        yield Questions.of([tuple(r) for r in rows.where(F.pmod(F.hash("item"), F.lit(n)) == k).collect()])


def _binary(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in columns]


def _postings(vocabulary):
    """Turns documents into shards: which documents hold which terms, and how often."""

    def shard(parts: list[tuple]) -> pa.RecordBatch:
        keys, lengths, document, term = (np.concatenate(x) for x in zip(*parts, strict=True))
        found, counts = np.unique(term * len(keys) + document, return_counts=True)
        terms, sizes = np.unique(found // len(keys), return_counts=True)
        whole = [pa.array([int(np.count_nonzero(lengths))]), pa.array([int(lengths.sum())])]
        lists = [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (terms, sizes)]
        data = _binary(keys, lengths, (found % len(keys)).astype(np.int32), counts.astype(np.int32))
        return pa.record_batch([*whole, *lists, *data], _names(_POSTINGS))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, held = vocabulary.value, [], 0
        for batch in arrays.slices(batches):
            keys = batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            data, offsets = arrays.text_bytes(batch.column(1))
            for a, b in arrays.blocks(offsets):
                words, ends, *_ = arrays.words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                place = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                hit = np.flatnonzero(known[place] == words) if len(known) else np.zeros(0, np.int64)
                document = np.searchsorted(ends, hit, "right") - 1 + held
                parts.append((keys[a:b], np.diff(ends), document, place[hit]))
                held += b - a
            if held >= SHARD_DOCUMENTS:
                yield shard(parts)
                parts, held = [], 0
        if held:
            yield shard(parts)

    return postings


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _question_pairs(terms: np.ndarray, weights: np.ndarray) -> list[tuple[int, ...]]:
    """The question's terms from rare to common, two by two; the rarest is alone if they are odd."""
    order = terms[np.lexsort((terms, -weights[terms]))].tolist()
    odd = len(order) % 2
    return [(x,) for x in order[:odd]] + list(zip(order[odd::2], order[odd + 1 :: 2], strict=True))


def _impacts(shared):
    """Turns postings into impacts, with an intersection list and joint maximum for each pair."""

    def of(row: dict) -> pa.RecordBatch:
        weights, pairs, n, total = shared.value
        terms, sizes = np.array(row["terms"], np.int64), np.array(row["sizes"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        documents = np.frombuffer(row["documents"], np.int32)
        tf = np.frombuffer(row["counts"], np.int32).astype(np.int64)
        norms = np.array([50 + 50 * x * n // total if total else 50 for x in lengths.tolist()], np.int64)
        impacts = np.repeat(weights[terms], sizes) * (10**9 * tf // (1000 * tf + 20 * norms[documents]))
        lists = Lists(terms, sizes, documents, impacts, len(lengths))
        both, joint = [], []
        for a, b in pairs.tolist():
            shared_by, most = lists.intersect(a, b)
            both.append(shared_by)
            joint.append(most)
        listed = np.concatenate([np.zeros(0, np.int32), *both])
        size = np.array([len(x) for x in both], np.int64)
        packed = _binary(
            terms, sizes, np.frombuffer(row["keys"], np.int64), documents, impacts, size, listed, np.array(joint, np.int64)
        )
        return pa.record_batch(packed, _names(_IMPACTS))

    def impacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield of(batch.slice(i, 1).to_pylist()[0])

    return impacts


class Lists:
    """The documents of each term in a shard, and what the term adds to their scores."""

    def __init__(self, terms: np.ndarray, sizes: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n: int):
        ends = np.cumsum(sizes).tolist()
        self.of = {
            term: (documents[end - size : end], impacts[end - size : end])
            for term, size, end in zip(terms.tolist(), sizes.tolist(), ends, strict=True)
        }
        self.none = documents[:0], impacts[:0]
        self.n = n
        self._scores = np.zeros(n, np.int64)

    def get(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        return self.of.get(term, self.none)

    def most(self, term: int) -> int:
        return int(self.get(term)[1].max(initial=0))

    def intersect(self, a: int, b: int) -> tuple[np.ndarray, int]:
        """The documents with both terms, and the most that the two add to any document."""
        (first, of_first), (second, of_second) = self.get(a), self.get(b)
        self._scores[first] = of_first
        added = self._scores[second]
        self._scores[first] = 0
        together = int((added + of_second).max(initial=0))
        return second[added > 0], max(together, self.most(a))


class Ranking:
    """The best documents of each question so far, over all shards of a task."""

    def __init__(self, k: int, n_questions: int):
        self.k = k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n_questions

    def least(self, question: int) -> int:
        """What a document must score to be ranked."""
        scores = self.best[question][0]
        return int(scores[-1]) if len(scores) == self.k else 1

    def add(self, question: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = (np.concatenate(x) for x in zip(self.best[question], (scores, keys), strict=True))
        first = np.lexsort((keys, -scores))[: self.k]
        self.best[question] = scores[first], keys[first]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 1


def max_score(lists: Lists, bounds: list[tuple[tuple[int, ...], int, np.ndarray]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a shard that can be among the best ``k``, with their whole scores.

    ``bounds`` has a question's terms in the order of their turn, by ones or twos, with the most
    that each adds to a document and the documents with both.  ``least`` is what a document must score.
    """
    ahead = sum(most for _, most, _ in bounds)
    scores, admitted = np.zeros(lists.n, np.int64), None
    for terms, most, both in bounds:
        if admitted is None and ahead < least:
            admitted = np.flatnonzero(scores + ahead >= least)
        for term in terms:
            documents, impacts = lists.get(term)
            scores[documents] += impacts
        ahead -= most
        if admitted is not None:
            admitted = admitted[scores[admitted] + ahead >= least]
        elif len(both) >= k:
            # These already hold both terms, so the best of them set a high mark early.
            least = max(least, _kth(scores[both], k))
    if admitted is None:
        admitted = np.flatnonzero(scores >= least)
    return admitted, scores[admitted]


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, pair_number = shared.value
        ranking = Ranking(k, len(questions))
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                terms, sizes, keys, impacts, size, joint = (
                    np.frombuffer(row[x], np.int64) for x in ("terms", "sizes", "keys", "impacts", "pairs", "joint")
                )
                lists = Lists(terms, sizes, np.frombuffer(row["documents"], np.int32), impacts, len(keys))
                both = np.split(np.frombuffer(row["both"], np.int32), np.cumsum(size)[:-1]) if len(size) else []
                for number, groups in enumerate(questions):
                    bounds = [
                        (x, int(joint[pair_number[x]]), both[pair_number[x]]) if len(x) == 2 else (x, lists.most(x[0]), lists.get(x[0])[0])
                        for x in groups
                    ]
                    found, scores = max_score(lists, bounds, k, ranking.least(number))
                    ranking.add(number, scores, keys[found])
        for number, (scores, keys) in enumerate(ranking.best):
            if len(scores):
                yield pa.record_batch(
                    [np.full(len(scores), number, np.int32), pa.array(keys, mask=keys == NO_KEY), scores], ["question", "document", "score"]
                )

    return search


def search(
    documents: DataFrame,
    questions: DataFrame,
    folder: str,
    k: int = 50,
    document: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` documents that score highest for each question: its key, ``rank`` from 1, the
    document's key and ``score``.

    Equal scores rank by ascending document key, and only scores above 0 are ranked.  Terms are
    runs of letters, digits and non-ASCII characters, A to Z in lower case; a question's repeated
    terms count once.  Null and empty texts have no terms: such questions get no rows, and such
    documents don't count towards the average length.  Questions that share a key are one.
    Documents that repeat a key are ranked each; keys are integers, and a null key comes first.
    The index is written to ``folder``.
    """
    spark = documents.sparkSession
    share = spark.sparkContext.broadcast
    ranked = None
    for number, block in enumerate(_blocks(questions, item, item_text, block_bytes)):
        place = f"{folder}/{number}"
        postings = write_table(
            documents.select(F.col(document).cast("long"), text).mapInArrow(_postings(share(block.vocabulary)), _POSTINGS),
            f"{place}/postings",
        )
        n, total = postings.agg(F.sum("n_documents"), F.sum("n_words")).first()
        n, total = n or 0, total or 0
        # One row for each term of the questions, however large the corpus is.
        holding = postings.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy("x.terms").agg(F.sum("x.sizes"))
        df = dict(map(tuple, holding.collect()))
        weights = np.array(
            [math.floor(1000 * math.log((2 * n + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(block.vocabulary))], np.int64
        )
        groups = [_question_pairs(x, weights) for x in block.terms]
        pairs = sorted({x for group in groups for x in group if len(x) == 2})
        shared = share((weights, np.array(pairs, np.int64).reshape(-1, 2), n, total))
        index = write_table(postings.mapInArrow(_impacts(shared), _IMPACTS), f"{place}/index")
        shared = share((groups, {pair: i for i, pair in enumerate(pairs)}))
        found = index.mapInArrow(_search(shared, k), "question int, document long, score long")
        best = Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_first("document"))
        names = spark.createDataFrame(list(enumerate(block.names)), f"question int, `{item}` {questions.schema[item].dataType.simpleString()}")
        top = (
            found.withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .join(F.broadcast(names), "question")
            .select(item, "rank", F.col("document").alias(document), "score")
        )
        ranked = top if ranked is None else ranked.unionByName(top)
    return ranked
