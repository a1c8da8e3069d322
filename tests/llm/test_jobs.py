"""Every column of the whole-table jobs against plain versions, on the table with nulls and repeats."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from agora.llm import bpe, jobs, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def same(df, expected):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def test_byte_bpe(spark, folder, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [(i, plain.encode_ordinary(x), x) for i, x in texts]
    same(jobs.byte_bpe_round_trip(spark, folder), [(i, len(y), sha(",".join(map(str, y))), sha(x)) for i, y, x in ids])


def test_token_files(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    found = sorted(jobs.token_file_index(spark, folder).collect(), key=lambda r: r.start)
    ids = {}
    for i, x in texts:
        ids.setdefault(i, []).append([*plain.encode(x, add_special_tokens=False).ids, 0])
    start = 0
    for row in found:
        mine = next(x for x in ids[row.doc_id] if zlib.crc32(np.array(x, "<u4").tobytes()) == row.ids_crc32)
        ids[row.doc_id].remove(mine)
        assert (row.start, row.n_tokens) == (start, len(mine))
        start += len(mine)
    assert not any(ids.values())
    keys = [r.doc_id for r in found if r.doc_id is not None]
    assert keys == sorted(keys)


def test_license_scan(spark, folder, texts):
    expected = []
    for i, text in texts:
        mine, places = WORD.findall(text.translate(LOWER)), []
        for phrase, label in licenses.PHRASES.items():
            sought = phrase.split()
            places += [(j, label) for j in range(len(mine)) if mine[j : j + len(sought)] == sought]
        labels, first = ",".join(sorted({x for _, x in places})), [j for j, _ in places] or [None]
        expected.append((i, len(mine), len(places), min(first), max(first), labels))
    found = jobs.license_scan(spark, folder)
    same(found.drop("labels", "score"), expected)
    for row in found.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == (row.labels != "") and 0 <= row.score <= 1


def test_infilling(spark, folder, texts):
    expected = []
    for i, text in texts:
        digest, n = sha(f"1:{'' if i is None else i}"), len(text)
        h = [int(digest[j : j + 8], 16) for j in range(0, 32, 8)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        row = (i, n, "plain", None, None, sha(text), sha(text))
        if text and h[2] % 100 < 90 and not re.search("<[PSM]>", text):
            form = "spm" if h[3] % 100 < 20 else "psm"
            halves = f"<P>{text[:a]}", f"<S>{text[b:]}"
            output = "".join(halves if form == "psm" else halves[::-1]) + f"<M>{text[a:b]}"
            row = (i, n, form, a, b - a, sha(output), sha(text))
        expected.append(row)
    same(jobs.infilling_examples(spark, folder), expected)


def test_archived_pages(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()
    payloads = [(p.page_id, (p.html or "").encode()) for p in pages]
    latest = {}
    for page, data in payloads:
        latest[data] = max(latest.get(data, page), page)
    expected = []
    for page, data in set(payloads):
        digest, main = base64.b32encode(hashlib.sha1(data).digest()).decode(), latest[data]
        expected.append((page, len(data), digest, *(("response", None) if page == main else ("revisit", main))))
    same(jobs.archived_pages(spark, folder).distinct(), expected)
