"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text,
and from the beginnings of words that stand in toxic texts alone.

The models predict each byte of a word from the bytes before it, so they know
the inflected forms of an insult by its stem.  Each class has its own counts of
the longest sequences.  Shorter ones are counted over both classes together, by
the number of different contexts they follow.  Rare expressions fall back on those,
which speak for neither class, and so do sequences that both classes use about as often.

Where an insult is made of common syllables, or its language has few labels, no short
sequence tells it from other words.  Longer beginnings of words do, and as each
must be known from several toxic texts, few labels suffice.  A document's score weighs the
difference of its two log-likelihoods per word, and the share of its words that begin so.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm import arrays

ORDER = 4  # bytes, at most 8
DISCOUNT = 0.75
DECISIVE = 1.0  # smallest log-likelihood ratio of a sequence that is taken as evidence
SUPPORT = 5  # toxic texts that a beginning of words must stand in to be taken as evidence
TELLING = 20.0  # how many times as large its share of toxic texts must be as that of ordinary ones
SAMPLE = 3000  # labelled documents of each class that a model is fitted on, at most
FOLDS = 5  # parts of the sample that set the scale of the score
SAMPLE_BYTES = 1 << 15  # longest text that a model is fitted on; all texts are scored


def _grams(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word, and a final 1, each packed with the bytes before it
    into one number; and the word each is of."""
    sizes = np.array([len(w) for w in words], np.int64) + order
    data = np.frombuffer(b"".join(b"\0" * (order - 1) + w + b"\1" for w in words), np.uint8).astype(np.uint64)
    packed = data.copy()
    for back in range(1, order):
        packed[back:] |= data[:-back] << np.uint64(8 * back)
    word = np.repeat(np.arange(len(words)), sizes)
    inside = data != 0
    return packed[inside] & np.uint64((1 << 8 * order) - 1), word[inside]


def _shared(grams: np.ndarray, order: int) -> np.ndarray:
    """The probability of the last byte of each distinct gram after those before it,
    by continuation counts of both classes."""
    if order == 0:
        return np.full(len(grams), 1 / 256)
    # Each distinct longer gram adds one to the count of its last ``order`` bytes.
    tails = grams & np.uint64((1 << 8 * order) - 1)
    kinds, of, counts = np.unique(tails, return_inverse=True, return_counts=True)
    _, context, first = np.unique(kinds >> np.uint64(8), return_inverse=True, return_counts=True)
    total = np.bincount(context, counts)
    lower = _shared(kinds, order - 1)
    return ((counts - DISCOUNT + DISCOUNT * first[context] * lower) / total[context])[of]


def _beginnings(words: list[bytes]) -> np.ndarray:
    """A row for each word: its first 1 to 8 bytes, each packed into one number.

    A final 1 counts as a byte of the word; 0 stands for beginnings longer than that.
    """
    longest = np.array([w + b"\1" for w in words], "S8")
    packed, sizes = longest.view(">u8").astype(np.uint64)[:, None], np.char.str_len(longest)[:, None]
    unused = np.arange(56, -1, -8, dtype=np.uint64)
    return np.where(sizes > np.arange(8), packed >> unused << unused, np.uint64(0))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of byte sequences, telling beginnings of words, and the
    scale of the final score."""

    order: int
    grams: np.ndarray
    ratios: np.ndarray
    beginnings: np.ndarray
    slopes: np.ndarray
    offset: float = 0.0

    @classmethod
    def of(cls, words: list[bytes], counts: np.ndarray, beginnings: np.ndarray, order: int = ORDER) -> ToxicityModel:
        """``counts`` has a row for each word: how often ordinary and toxic texts have it."""
        found, word = _grams(words, order)
        grams, of = np.unique(found, return_inverse=True)
        contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
        shared = _shared(grams, order - 1)
        chances = []
        for column in range(2):
            count = np.bincount(of, counts[word, column], minlength=len(grams))
            total = np.bincount(context, count, minlength=len(contexts))
            kinds = np.bincount(context, count > 0, minlength=len(contexts))
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            own = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context]
            chances.append(own + rest[context] * shared)
        ratios = np.log(chances[1] / chances[0])
        decisive = np.abs(ratios) >= DECISIVE
        return cls(order, grams[decisive], ratios[decisive], beginnings, np.ones(2))

    def word_ratios(self, words: list[bytes]) -> np.ndarray:
        if not words or not len(self.grams):
            return np.zeros(len(words))
        found, word = _grams(words, self.order)
        place = np.minimum(np.searchsorted(self.grams, found), len(self.grams) - 1)
        return np.bincount(word, np.where(self.grams[place] == found, self.ratios[place], 0.0), minlength=len(words))

    def compare(self, column: pa.Array) -> np.ndarray:
        """Each text's toxic minus ordinary log-likelihood, per word, and the share of its
        words with a telling beginning; both are 0 without words."""
        data, offsets = arrays.text_bytes(column)
        parts = [np.zeros((0, 2))]
        for a, b in arrays.blocks(offsets, 4 * arrays.BLOCK_BYTES):
            text = data[offsets[a] : offsets[b]]
            hashes, stops, starts, ends = arrays.words(text, offsets[a : b + 1] - offsets[a])
            _, first, of = np.unique(hashes, return_index=True, return_inverse=True)
            lower = arrays.WORD_BYTES[text].tobytes()
            words = [lower[i:j] for i, j in zip(starts[first], ends[first], strict=True)]
            telling = np.isin(_beginnings(words), self.beginnings).any(axis=1)
            found = np.column_stack([self.word_ratios(words), telling])[of]
            sums = np.concatenate([np.zeros((1, 2)), np.cumsum(found, axis=0)])
            parts.append((sums[stops[1:]] - sums[stops[:-1]]) / np.maximum(np.diff(stops), 1)[:, None])
        return np.concatenate(parts)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.compare(column) @ self.slopes + self.offset, -30, 30)))


def _word_counts(texts: pa.Array) -> Counter:
    data, offsets = arrays.text_bytes(texts)
    counts: Counter = Counter()
    for a, b in arrays.blocks(offsets):
        text = data[offsets[a] : offsets[b]]
        _, _, starts, ends = arrays.words(text, offsets[a : b + 1] - offsets[a])
        lower = arrays.WORD_BYTES[text].tobytes()
        counts.update(lower[i:j] for i, j in zip(starts, ends, strict=True))
    return counts


@dataclass
class Beginnings:
    """In how many of some texts each beginning of words stands."""

    texts: int
    kinds: np.ndarray
    counts: np.ndarray

    @classmethod
    def total(cls, parts: list[Beginnings]) -> Beginnings:
        kinds, of = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x.kinds for x in parts)]), return_inverse=True)
        counts = np.concatenate([np.zeros(0), *(x.counts for x in parts)])
        return cls(sum(x.texts for x in parts), kinds, np.bincount(of, counts, minlength=len(kinds)))

    @classmethod
    def of(cls, texts: pa.Array) -> Beginnings:
        data, offsets = arrays.text_bytes(texts)
        parts = []
        for a, b in arrays.blocks(offsets):
            text = data[offsets[a] : offsets[b]]
            hashes, stops, starts, ends = arrays.words(text, offsets[a : b + 1] - offsets[a])
            _, first, of = np.unique(hashes, return_index=True, return_inverse=True)
            lower = arrays.WORD_BYTES[text].tobytes()
            table = _beginnings([lower[i:j] for i, j in zip(starts[first], ends[first], strict=True)])
            kinds, kind = np.unique(table, return_inverse=True)
            # Each text's distinct words, then their distinct beginnings.
            pairs = np.unique(np.repeat(np.arange(b - a), np.diff(stops)) * max(len(first), 1) + of)
            holder, word = np.divmod(pairs, max(len(first), 1))
            pairs = np.unique(holder[:, None] * len(kinds) + kind.reshape(table.shape)[word])
            counts = np.bincount(pairs % max(len(kinds), 1), minlength=len(kinds))
            parts.append(cls(b - a, kinds[kinds > 0], counts[kinds > 0]))
        return cls.total(parts)

    def telling(self, ordinary: Beginnings) -> np.ndarray:
        """Those that speak for these texts and against ordinary ones."""
        known = self.counts >= SUPPORT
        kinds, counts = self.kinds[known], self.counts[known]
        usual = np.zeros(len(kinds))
        _, here, there = np.intersect1d(kinds, ordinary.kinds, assume_unique=True, return_indices=True)
        usual[here] = ordinary.counts[there]
        return kinds[counts * ordinary.texts > TELLING * usual * self.texts]


def _model(ordinary: pa.Array, toxic: pa.Array, beginnings: np.ndarray, order: int) -> ToxicityModel:
    counts = [_word_counts(ordinary), _word_counts(toxic)]
    words = sorted(counts[0].keys() | counts[1].keys())
    table = np.array([[c[w] for c in counts] for w in words], float).reshape(-1, 2)
    return ToxicityModel.of(words, table, beginnings, order)


def _scale(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset of the logistic curve through weighted labels, by Newton's method."""
    spread = x.std(axis=0)
    spread[spread == 0] = 1.0
    inputs = np.column_stack([x / spread, np.ones(len(x))])
    found = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - 1e-3 * found
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(len(found))
        found = found + np.linalg.solve(curve, slope)
    return found[:-1] / spread, float(found[-1])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    document: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    sample: int = SAMPLE,
    order: int = ORDER,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel | None:
    """A model fitted on up to ``sample`` labelled documents of each class.

    The sample is the same for the same labels: those with the smallest hashes of
    their keys, of texts of up to ``sample_bytes``.  Null labels and texts are left out.
    Where labelled texts of a class are missing there is nothing to compare, and the
    result is None.
    """
    known = labels.select(document, F.col(toxic).cast("int").alias("label")).where("label in (0, 1)")
    totals = dict(known.groupBy("label").count().collect())
    drawn = [
        known.where(F.col("label") == label).orderBy(F.xxhash64(document), document).limit(sample) for label in (0, 1)
    ]
    # At most two samples of keys, so they are small enough to send to every task.
    chosen = F.broadcast(drawn[0].union(drawn[1]).distinct())
    texts = documents.select(document, text).where(F.octet_length(text) <= sample_bytes).join(chosen, document)
    rows = texts.select("label", text).toArrow()
    split = [rows.filter(pc.equal(rows["label"], label))[text].combine_chunks() for label in (0, 1)]
    # Copies of a text support nothing that the first doesn't.
    ordinary, other = (pa.array(sorted(set(x.to_pylist()), key=hash_order), pa.string()) for x in split)
    if min(len(ordinary), len(other)) < 2:
        return None
    # Much more text of one class would turn its rare sequences into evidence.
    most = 2 * min(len(ordinary), len(other))
    # Those of every part of the sample, and of the texts beyond all parts.
    begun = [
        [*(Beginnings.of(pa.array(x[:most].to_pylist()[part::FOLDS], pa.string())) for part in range(FOLDS)), Beginnings.of(x[most:])]
        for x in (ordinary, other)
    ]

    def telling(without: int | None = None) -> np.ndarray:
        usual, found = (Beginnings.total([x for part, x in enumerate(parts) if part != without]) for parts in begun)
        return found.telling(usual)

    model = _model(ordinary, other, telling(), order)
    ordinary, other = ordinary[:most], other[:most]
    # Every part is compared by a model of the others, as unseen texts will be.
    seen, labelled = [], []
    for part in range(FOLDS):
        rest = [x.filter(pa.array(np.arange(len(x)) % FOLDS != part)) for x in (ordinary, other)]
        apart = _model(*rest, telling(part), order)
        for label, column in enumerate((ordinary, other)):
            found = apart.compare(pa.array(column.to_pylist()[part::FOLDS], pa.string()))
            seen.append(found)
            labelled.append(np.full(len(found), label))
    y = np.concatenate(labelled)
    share = totals[1] / (totals[0] + totals[1])
    model.slopes, model.offset = _scale(np.concatenate(seen), y, np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean())))
    return model


def hash_order(text: str) -> tuple[int, str]:
    """Sorts texts in an order that has nothing to do with their content."""
    return zlib.crc32(text.encode()), text


def score_toxicity(
    documents: DataFrame, model: ToxicityModel | None, document: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each row's key and ``score`` from 0 to 1, from the whole text alone.

    A text without words gets the score of one that speaks for neither class.
    Without a model nothing is known to be toxic, and every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            found = shared.value.score(batch.column(1)) if shared.value else np.zeros(batch.num_rows)
            yield pa.record_batch([batch.column(0), found], [document, "score"])

    key = documents.schema[document].dataType.simpleString()
    return documents.select(document, text).mapInArrow(score, f"`{document}` {key}, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel | None, text: str = "text", limit: float = 0.5) -> DataFrame:
    """``documents`` without those that score ``limit`` or more, all columns kept."""
    if model is None:
        return documents
    shared, place = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            yield batch.filter(pa.array(shared.value.score(batch.column(place)) < limit))

    return documents.mapInArrow(keep, documents.schema)
