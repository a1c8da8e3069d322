"""Quality of documents by weak supervision: rules vote, and the votes are weighed.

Each rule calls a document good or bad, or abstains where it can't tell.  Which rules
are right how often, on good documents and on bad ones, is not known beforehand.
Expectation-maximisation finds it from how they agree: it alternates between each
document's probability of being good, given those accuracies, and the accuracies,
given those probabilities.

All work is column expressions.  The estimation runs over the distinct patterns of
votes, of which there are at most three to the number of rules, whatever the
number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.runtime import write_table

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of words in repeated windows
ROUNDS = 20
VOTES = (-1, 0, 1)
# How often every rule casts each vote on bad and on good documents, and the share of
# good documents, at first.
START = {"bad": (0.45, 0.3, 0.25), "good": (0.05, 0.3, 0.65)}
START_SHARE = 0.8


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows of eight that occur twice or more in the text, first included."""
    n = F.size(words)
    places = F.when(n > WINDOW, F.sequence(F.lit(1), n - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(starts: Column) -> Column:
        # Each window adds the words up to the next one, and at most its own.
        gaps = F.transform(
            starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _bound(
            ordered,
            lambda s: F.transform(
                F.filter(
                    s,
                    lambda x, i: F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False))
                    | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False)),
                ),
                lambda x: x.i,
            ),
        )
        return _bound(F.array_sort(starts), covered)

    # Most texts repeat no window, which costs one pass to find.
    return _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h)))


def text_statistics(documents: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in eight-word windows found twice or more)
    ``n_lines`` (with a word), ``n_letters`` and ``n_distinct`` (different words).  White space is ASCII only.  A null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    bare = F.regexp_replace(body, SPACE, "")
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    return (
        documents.select(F.col(document), body.alias("body"), bare.alias("bare"), words.alias("words"), lines.alias("lines"))
        .select(
            document,
            F.size("words").cast("long").alias("n_words"),
            F.char_length("bare").cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace("bare", SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.char_length(F.regexp_replace("bare", r"\P{L}", "")).cast("long").alias("n_letters"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        )
    )


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of `text_statistics`: 1 good, -1 bad, 0 abstains."""
    c = F.col
    words, chars = F.greatest(c("n_words"), F.lit(1)), F.greatest(c("word_chars"), F.lit(1))
    symbols, length = c("n_symbols") / words, c("word_chars") / words
    letters, repeated = c("n_letters") / chars, c("n_repeat_words") / words
    distinct = c("n_distinct") / words
    lines = c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1))
    return {
        "symbols": _vote(symbols, symbols < 0.02, symbols > 0.1),
        "letters": _vote(letters, letters > 0.93, letters < 0.88),
        "word_length": _vote(length, length.between(3, 9), (length < 2.5) | (length > 12)),
        "repeated_words": _vote(repeated, repeated < 0.1, repeated > 0.25),
        "repeated_lines": _vote(lines, lines < 0.3, lines > 0.5),
        "vocabulary": _vote(distinct, distinct > 0.4, distinct < 0.2),
    }


def _good(rates: dict[str, dict[str, tuple[float, ...]]], share: float) -> Column:
    """The probability of being good, given the votes."""
    odds = F.lit(math.log(share / (1 - share)))
    for rule, rate in rates.items():
        bad, none, good = (math.log(x / y) for x, y in zip(rate["good"], rate["bad"], strict=True))
        odds = odds + F.when(F.col(rule) < 0, bad).when(F.col(rule) > 0, good).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(
    votes: DataFrame, rules: list[str], rounds: int = ROUNDS
) -> tuple[dict[str, dict[str, tuple[float, ...]]], float]:
    """How often each rule votes bad, abstains and votes good on bad and on good
    documents, and the share of good ones, from a table of vote patterns with their
    ``count``.

    The first guesses count as ten documents of each kind, so no rate becomes zero,
    and remain where there are no votes.
    """
    rates, share = dict.fromkeys(rules, START), START_SHARE
    for _ in range(rounds):
        weighed = votes.select("*", _good(rates, share).alias("quality"))
        weight = {"bad": F.col("count") * (1 - F.col("quality")), "good": F.col("count") * F.col("quality")}
        sums = [F.sum(weight[kind]).alias(kind) for kind in weight] + [
            F.sum(F.when(F.col(rule) == vote, weight[kind]).otherwise(0)).alias(f"{rule} {kind} {vote}")
            for rule in rules
            for kind in weight
            for vote in VOTES
        ]
        found = weighed.agg(*sums).first()
        if not found.good:
            break
        new = {
            rule: {
                kind: tuple(
                    (found[f"{rule} {kind} {vote}"] + 10 * first) / (found[kind] + 10)
                    for vote, first in zip(VOTES, START[kind], strict=True)
                )
                for kind in weight
            }
            for rule in rules
        }
        moved = abs(found.good / (found.good + found.bad) - share)
        rates, share = new, min(max(found.good / (found.good + found.bad), 0.01), 0.99)
        if moved < 1e-4:
            break
    return rates, share


def judge_quality(documents: DataFrame, folder: str, document: str = "doc_id", text: str = "text") -> DataFrame:
    """The statistics of `text_statistics` with ``base_failed``, the posterior
    ``quality`` from 0 to 1 and ``kept``.

    Texts under 20 words, or with over 30 per cent of their words in repeated windows,
    fail whatever the rules say; so empty and null texts fail.  Others are kept at a
    quality of a half or more.  Work tables go to ``folder``.
    """
    votes = rule_votes()
    counted = write_table(text_statistics(documents, document, text).withColumns(votes), f"{folder}/votes")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    # Those that fail anyway would only teach the rules to find them again.
    patterns = write_table(counted.where(~failed).groupBy(*votes).count(), f"{folder}/patterns")
    rates, share = estimate_accuracies(patterns, list(votes))
    return (
        counted.withColumns({"base_failed": failed, "quality": _good(rates, share)})
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .drop(*votes)
    )
