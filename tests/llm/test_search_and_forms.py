"""Ranked search, license scans and infilling examples against plain versions, with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from agora.llm import infilling, jobs, licenses, search
from agora.runtime import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text) -> list:
    return WORD.findall((text or "").translate(LOWER))


def made_up(n: int) -> list:
    """Invented texts with copies, license lines, marks, and null, empty, tied and long ones."""
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices(["an", "el", "ör", "ti", "ß", "on", "X", "\U0001f600"], k=pick.randint(1, 3))) for _ in range(80)]
    weights = [1 / (i + 1) for i in range(80)]
    texts = [" ".join(pick.choices(vocabulary, weights, k=pick.randint(1, 120))) for _ in range(n)]
    lines = ["Released under the MIT License.", "MIT license, mit LICENSE", "Licensed under CC BY-NC 4.0.", "GNU General\nPublic License 3"]
    texts = [f"{x}\n{lines[i % 4]}" if i % 9 == 0 else x for i, x in enumerate(texts)]
    granted = licenses.NOTICES[1][1].replace("free of charge", "without any charge").upper()
    odd = [None, "", " \n\t", "cut <M> here", "a" * 30_000, "ab " * 9000, granted, f"{granted} an {granted}", "Apache", "license"]
    return [*texts, texts[3], texts[3], *odd]


@pytest.fixture(scope="module")
def texts():
    return made_up(400)


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(i, x, i, "y", 1) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, word string, n int").repartition(3)


def plain_ranking(texts: list, question: str, k: int) -> list:
    mine = [words(x) for x in texts]
    n, total = sum(map(bool, mine)), sum(map(len, mine))
    df = Counter(t for x in mine for t in set(x))
    scores = []
    for i, x in enumerate(mine):
        counts, score, norm = Counter(x), 0, 50 + 50 * len(x) * n // total
        for t in set(words(question)) & set(counts):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score += weight * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm))
        scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]


@pytest.mark.parametrize(("k", "shard", "block_bytes"), [(5, 7, 1 << 20), (50, 1 << 13, 900)])
def test_search_equals_a_plain_ranking(spark, docs, texts, monkeypatch, k, shard, block_bytes):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    items = [(1, texts[3]), (2, texts[40]), (3, "an"), (4, None), (5, ""), (6, "notthere"), (7, texts[8]), (7, texts[9]), (None, "el ti")]
    questions = spark.createDataFrame(items, "item_id long, text string")
    found = search.search(docs, questions, new_run_dir(spark, "test"), k, block_bytes=block_bytes).collect()
    for item in {name for name, _ in items}:
        expected = plain_ranking(texts, " ".join(x or "" for name, x in items if name == item), k)
        assert sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == item) == expected
    folder = new_run_dir(spark, "test")
    assert search.search(docs.where("false"), questions, f"{folder}/a").count() == 0
    assert search.search(docs, questions.where("false"), f"{folder}/b").count() == 0
    nameless = docs.where("doc_id = 3").selectExpr("cast(null as long) doc_id", "text")
    assert [r.doc_id for r in search.search(nameless, questions.where("item_id = 1"), f"{folder}/c").collect()] == [None]


def test_pairs_stop_the_search_earlier():
    # No document holds both terms, so their joint maximum is far below the sum of their maxima.
    documents, impacts = np.arange(6, dtype=np.int32), np.array([50, 60, 30, 20, 30, 20])
    lists = search.Lists(np.array([0, 1, 2]), np.array([2, 2, 2]), documents, impacts, 6)
    both, most = lists.intersect(1, 2)
    assert (len(both), most) == (0, 30)
    found, scores = search.max_score(lists, [((0,), 60, documents[:2]), ((1, 2), most, both)], 2, 1)
    assert (found.tolist(), scores.tolist()) == ([0, 1], [50, 60])


def test_license_phrases_and_notices(spark, docs, texts):
    found = {r.doc_id: r for r in licenses.find_licenses(docs, new_run_dir(spark, "test")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        mine = words(text)
        places = [
            (j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(mine)) if mine[j : j + len(phrase.split())] == phrase.split()
        ]
        assert (found[i].n_words, [tuple(x) for x in found[i].phrases]) == (len(mine), sorted(places))
        quoted = {label for label, notice in licenses.NOTICES[:1] + licenses.NOTICES[7:] if " ".join(words(notice)) in " ".join(mine)}
        if "granted" not in mine:
            assert {x.label for x in found[i].notices} == quoted
    once, twice = (found[i].notices for i in (texts.index("Apache") - 2, texts.index("Apache") - 1))
    assert [x.label for x in once] == ["mit"] and 0.8 < once[0].share < 1 and len(twice) == 2
    assert licenses.find_licenses(docs.where("false"), new_run_dir(spark, "test")).count() == 0


def test_a_moved_word_splits_no_notice(spark):
    notice = licenses.NOTICES[1][1]
    changed = notice.replace("a copy", "a full copy").replace("deal in the", "deal in")
    rows = spark.createDataFrame([(1, changed), (1, changed), (None, notice[:200])], "doc_id long, text string")
    found = licenses.find_licenses(rows, new_run_dir(spark, "test")).collect()
    assert sorted((r.doc_id or 0, [x.label for x in r.notices]) for r in found) == [(0, []), (1, ["mit"]), (1, ["mit"])]


def test_infilling_equals_a_plain_cut(spark, docs, texts):
    made = infilling.make_examples(docs)
    found = {r.doc_id: r for r in made.withColumn("restored", infilling.restored_text()).collect()}
    forms = Counter()
    for i, text in enumerate(texts):
        text, digest = text or "", hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h, n = [int(digest[j : j + 8], 16) for j in range(0, 32, 8)], len(text)
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or h[2] % 100 >= 90 or re.search("<[PSM]>", text):
            expected = (n, "plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = (n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            expected = (n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (found[i].n, found[i].form, found[i].prefix_chars, found[i].middle_chars, found[i].output) == expected
        assert found[i].restored == text
        forms[found[i].form] += 1
    assert len(forms) == 3
    assert infilling.make_examples(docs.where("false")).count() == 0


def test_chunks_follow_the_content():
    pick = np.random.default_rng(1)
    passage, before = pick.integers(32, 120, 40_000, dtype=np.uint8), pick.integers(32, 120, 777, dtype=np.uint8)
    alone, moved = infilling.chunk_borders(passage), infilling.chunk_borders(np.concatenate([before, passage])) - 777
    assert set(alone[alone > 9]) <= set(moved)
    assert 30 < len(alone) < 200
    run = infilling.chunk_borders(np.full(100_000, 97, np.uint8))
    assert np.diff(run, prepend=0).max() <= infilling.LONGEST_CHUNK and len(run) < 20


def test_jobs_return_one_row_per_document(spark, data_dir):
    folder = f"{data_dir}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scan = jobs.license_scan(spark, folder)
    assert scan.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    assert scan.count() == documents.count()
    assert scan.where("score < 0 or score > 1 or (n_base > 0) != (base_labels != '')").count() == 0
    made = jobs.infilling_examples(spark, folder)
    whole = documents.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) restored_sha256")
    assert made.select("doc_id", "restored_sha256").exceptAll(whole).count() == 0 and made.count() == documents.count()
    assert jobs.ranked_documents(spark, folder).columns == ["item_id", "rank", "doc_id", "score"]
