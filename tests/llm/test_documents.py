"""The document operators against plain versions, on small tables with odd rows."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from agora.llm import bpe, contamination, lm_scores, quality, repeats, simhash, token_files, toxicity
from agora.llm.shards import question
from agora.runtime import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up(n: int = 60) -> list:
    """Invented texts with copies, a shared passage, and null, empty, tied and very long ones."""
    pick = random.Random(7)

    def word() -> str:
        return "".join(pick.choice(["an", "el", "ör", "ti", "ß", "on", "X"]) for _ in range(pick.randint(1, 3)))

    passage = " ".join(word() for _ in range(70))
    texts = [" ".join(word() for _ in range(pick.randint(1, 120))) for _ in range(n)]
    texts = [f"{x[:50]} {passage}\n{x[50:]}" if i % 7 == 0 else x for i, x in enumerate(texts)]
    return [*texts, texts[3], texts[3] + " extra", None, "", "  \n\t", "aa " * 3000, "ab" * 4000, passage]


@pytest.fixture(scope="module")
def texts():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(i, x, i, "y") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, score string").repartition(3)


@pytest.fixture
def none(docs):
    return docs.where("false")


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def words(text) -> list:
    return WORD.findall((text or "").translate(LOWER))


def test_contamination_equals_a_plain_search(spark, docs, texts, none):
    items = [("a", texts[-1]), ("b", texts[5]), ("b", "an el"), ("c", None), (None, ""), ("d", " ".join(words(texts[7])[:12]))]
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(contamination.find_contamination(docs, tests))
    for i, text in enumerate(texts):
        mine, hits, named = words(text), set(), set()
        for name, item in items:
            sought = words(item)
            size = min(10, len(sought))
            windows = {tuple(sought[j : j + size]) for j in range(len(sought) - size + 1)} if size else set()
            for j in range(len(mine) - size + 1):
                if tuple(mine[j : j + size]) in windows:
                    hits |= set(range(j, j + size))
                    named.add(name)
        covered = {w for m in found[i].matches for w in range(m.first_word, m.first_word + m.n_words)}
        assert (found[i].n_words, covered, {m.item_id for m in found[i].matches}) == (len(mine), hits, named)
    clean = contamination.drop_contaminated(docs, tests)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.matches}
    assert contamination.find_contamination(none, tests).count() == 0
    assert contamination.drop_contaminated(docs, tests.where("false")).count() == docs.count()


def test_repeats_equal_a_plain_search(spark, docs, texts, none):
    for length in (40, 200):
        found = by_id(repeats.repeated_spans(docs, new_run_dir(spark, "test"), length))
        raw = [(x or "").encode() for x in texts]
        seen = Counter(x[j : j + length] for x in raw for j in range(len(x) - length + 1))
        for i, x in enumerate(raw):
            gone = np.zeros(len(x), bool)
            for j in range(len(x) - length + 1):
                if seen[x[j : j + length]] > 1:
                    gone[j : j + length] = True
            spans = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2).tolist()
            assert [[s.first, s.end] for s in found[i].spans] == spans
            assert bytes(found[i].kept) == bytes(b for b, g in zip(x, gone, strict=True) if not g)
    left = repeats.remove_repeats(docs, new_run_dir(spark, "test"))
    assert left.schema == docs.schema and left.count() == docs.count()
    assert by_id(left)[texts.index(None)].text is None
    assert repeats.repeated_spans(none, new_run_dir(spark, "test")).count() == 0


def test_runs_are_told_apart_by_all_bits_of_their_marks():
    key = np.array([5], np.uint64)
    marks = [1 << 40, 1 << 3, (1 << 40) + (1 << 63)]

    def differ(a, b):
        asked = [question(0, shard, key, np.array([mark], np.uint64), 1, np.uint64) for shard, mark in enumerate((a, b))]
        return [x[0] & 1 for x in repeats._answer(pa.Table.from_batches(asked))["known"].to_pylist()]

    for a in marks:
        for b in marks:
            assert differ(a, b) == [int(a != b)] * 2


def test_simhash_groups_equal_a_plain_search(spark, docs, texts, none):
    found = by_id(simhash.near_duplicate_groups(docs, new_run_dir(spark, "test")))
    prints = []
    for text in texts:
        mine = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
        parts = [" ".join(mine[i : i + 3]).encode() for i in range(max(1, len(mine) - 2))] if mine else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            root[i] = min(root[i], root[root[i]])
    assert {i: (r.fingerprint % 2**64, r.component_id) for i, r in found.items()} == dict(enumerate(zip(prints, root, strict=True)))
    left = simhash.drop_near_duplicates(docs, new_run_dir(spark, "test"))
    assert {r.doc_id for r in left.collect()} == set(root)
    assert simhash.near_duplicate_groups(none, new_run_dir(spark, "test")).count() == 0


def test_one_bit_links_only_one_bit(spark):
    prints = [0b1, 0b11, 0b111, 0b1111000]
    distinct = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    links = {(r.a, r.b) for r in simhash._links(distinct, 1).distinct().collect()}
    assert {tuple(sorted(x)) for x in links} == {(0, 1), (1, 2)}


def test_tree_codec_equals_one_call(texts):
    ranks = {bytes([i]): i for i in range(256)} | {b"an": 256, b" an": 257, b"el": 258, b"anel": 259, b"  ": 260}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    small = bpe.TreeCodec(ranks, leaf=6, window=1)
    for text in [*texts, "anel    anel　\n\n an's 12,5 \U0001f600" * 9]:
        ids = small.encode(text or "")
        assert ids.tolist() == whole.encode_ordinary(text or "")
        assert small.decode(ids) == (text or "").encode()


def test_long_runs_of_white_space():
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b"    ": 257, b" a": 258}
    codec = bpe.TreeCodec(ranks)
    for spaces in (2_000_000, 2_000_001):
        # Four spaces to a token, but for the one that goes with the letter.
        ids = codec.encode(" " * spaces + "a")
        assert ids.tolist() == [257] * ((spaces - 1) // 4) + [256, 32][: (spaces - 1) % 4 - 1 or 1] * ((spaces - 1) % 4 > 0) + [258]
        assert codec.decode(ids) == b" " * spaces + b"a"


def test_texts_without_common_words_join_quickly(texts):
    ranks = {bytes([i]): i for i in range(256)}
    lines = "\u4e00\u4e8c\u3002\n" * 300_000  # lines that end in a full stop and hold no space
    codec, began = bpe.TreeCodec(ranks), time.process_time()
    assert codec.decode(codec.encode(lines)) == lines.encode()
    assert time.process_time() - began < 20


@pytest.mark.parametrize("joined", [3, 2048])
def test_word_encoder_equals_the_tokenizer(texts, monkeypatch, joined):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "JOINED_WORDS", joined)
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder, pick = Tokenizer.from_file(path), token_files.WordEncoder(path), random.Random(4)
    plain.encode_special_tokens = True
    parts = [" ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x01", "\x02", "\x85", "\u3000", "\xa0", ",", ".", "'s", "'", '"', "?!", "_"]
    parts += ["an", "El", "ör", "12", "\xb2", "\u0301", "\u4e00", "\U0001f600", "<|endoftext|>", "\x1c", "don't", "The"]
    mixed = [None, "", *("".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(4000))]
    for batch in (texts, mixed, mixed[:100], [], ["\x020", " a", "a "]):
        ids, counts = encoder.encode(pa.array(batch, pa.string()))
        found = np.split(ids, np.cumsum(counts)[:-1]) if batch else []
        assert [x.tolist() for x in found] == [plain.encode(x or "", add_special_tokens=False).ids for x in batch]


def test_token_round_trips(spark, docs, texts, none):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    back = by_id(bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks))
    assert {i: bytes(r.text_bytes).decode() for i, r in back.items()} == {i: x or "" for i, x in enumerate(texts)}
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(path), 0
    listed = token_files.write_token_files(docs, path, new_run_dir(spark, "test"))
    found = by_id(token_files.read_token_files(listed))
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, np.frombuffer(found[i].token_bytes, "<u4").tolist()) == (start, ids)
        start += len(ids)
    empty = token_files.write_token_files(none, path, new_run_dir(spark, "test"))
    assert token_files.read_token_files(empty).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 900, 10**12], list(range(0, 5000, 3))])
def test_elias_fano_selects(values):
    coded = token_files.EliasFano.of(np.array(values))
    assert coded.select(np.arange(len(values))).tolist() == values


def test_statistics_equal_a_plain_count(spark, docs, texts, none):
    found = by_id(quality.judge_quality(docs, new_run_dir(spark, "test")))
    for i, text in enumerate(texts):
        mine = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(mine[j : j + 8]) for j in range(len(mine) - 7)]
        count = Counter(windows)
        again = {k for j, w in enumerate(windows) if count[w] > 1 for k in range(j, j + 8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(mine), sum(map(len, mine)), len(again))
        assert found[i].base_failed == (len(mine) < 20 or 100 * len(again) > 30 * len(mine))
        assert not (found[i].base_failed and found[i].kept)
    assert quality.judge_quality(none, new_run_dir(spark, "test")).count() == 0


def test_fluency_equals_a_plain_count(spark, docs, texts, none):
    found = by_id(lm_scores.score_fluency(docs, new_run_dir(spark, "test")))
    mine = [words(x) for x in texts]
    one, two = Counter(w for x in mine for w in x), Counter(p for x in mine for p in zip(x, x[1:], strict=False))
    total = sum(one.values())
    for i, x in enumerate(mine):
        own, pairs, score = Counter(x), Counter(zip(x, x[1:], strict=False)), 0.0
        for j, w in enumerate(x):
            both = two[x[j - 1], w] - pairs[x[j - 1], w] if j else 0
            alone = one[w] - own[w]
            share = both / (one[x[j - 1]] - own[x[j - 1]]) if both else (alone / (total - len(x)) if alone else 1 / total)
            score += np.log(share * (0.4 if j and not both else 1))
        assert found[i].n_words == len(x) and found[i].log_score == pytest.approx(score)
    assert lm_scores.score_fluency(none, new_run_dir(spark, "test")).count() == 0


def test_toxicity_on_held_out_labels(spark):
    # Insults made up for the test: a stem with endings, in a third of the texts.
    pick, rows = random.Random(3), []
    for i in range(600):
        text = [pick.choice(["anel", "tion", "oror", "elti", "onan"]) for _ in range(40)]
        if i % 3 == 0:
            text[::9] = ["zuk" + pick.choice(["a", "ol", "it"]) for _ in text[::9]]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where(~held).select("doc_id", "toxic"))
    found = by_id(toxicity.score_toxicity(table, model))
    unseen = [(i, label) for i, _, label in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(found[i].score >= 0.5) == label for i, label in unseen]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.fit_toxicity(table, table.where("toxic = 0").select("doc_id", "toxic")) is None
    assert toxicity.drop_toxic(table, model).columns == table.columns


def test_toxicity_in_a_language_with_few_labels(spark):
    # Insults made up for the test.  Those of the second language consist of its common syllables.
    pick, rows = random.Random(5), []
    languages = {"many": (["anel", "tion", "oror"], "zuk"), "few": (["ach", "lich", "keit", "ung", "ver"], "achlich")}
    for i in range(1500):
        language = "few" if i % 5 == 0 else "many"
        syllables, insult = languages[language]
        text = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(60)]
        text = [x for x in text if not x.startswith(insult)]
        toxic = i % 7 == 0
        if toxic:
            text[::25] = [insult + pick.choice(syllables) for _ in text[::25]]
        rows.append((i, " ".join(text), int(toxic), language))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, language string")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where(~held).select("doc_id", "toxic"))
    scores = by_id(toxicity.score_toxicity(table.where(held), model))
    for language in languages:
        found = {label: [scores[i].score >= 0.5 for i, _, y, x in rows if i in scores and (y, x) == (label, language)] for label in (0, 1)}
        assert np.mean(found[1]) >= 0.8 and np.mean(found[0]) <= 0.02, language
