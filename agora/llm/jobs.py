"""The operators applied to whole tables: each job takes the session and the folder
of the tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (
    bpe,
    contamination,
    html_text,
    infilling,
    licenses,
    lm_scores,
    quality,
    repeats,
    search,
    simhash,
    token_files,
    toxicity,
    warc,
)
from agora.runtime import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizers that the environment variable ``TOKENIZER_DIR`` locates."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids, and give digests of both."""
    decoded = bpe.round_trip(_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's
    place, length and checksum."""
    listed = token_files.write_token_files(
        _table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), new_run_dir(spark, "token-files")
    )
    return token_files.read_token_files(listed).select(
        "doc_id",
        "start",
        (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = contamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        covered_words("matches").alias("n_hit"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("items"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def covered_words(matches: str) -> Column:
    """The number of words that lie in any match; overlaps count once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.first_word, m.first_word + m.n_words)))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        spans,
        start,
        lambda done, span: F.struct(
            F.greatest(done["end"], span["col2"]).alias("end"),
            (done["total"] + F.greatest(F.lit(0), span["col2"] - F.greatest(done["end"], span["first_word"]))).alias("total"),
        ),
        lambda done: done["total"],
    )


def near_duplicate_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(
        _table(spark, root, "documents"), new_run_dir(spark, "near-duplicates"), shingle=3, max_bits=2
    )
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def unseen_fold(document: str = "doc_id") -> Column:
    """True for the fifth of all keys whose labels no model may learn from."""
    return F.crc32(F.col(document).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, by a model that leaves a fifth of the labels for testing."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~unseen_fold()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", unseen_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    found = html_text.extract_text(_table(spark, root, "pages"), new_run_dir(spark, "page-texts"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth training on, with the figures behind it."""
    return quality.judge_quality(_table(spark, root, "documents"), new_run_dir(spark, "quality"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page, read all records back, and list what they hold."""
    index = warc.write_archives(_table(spark, root, "pages"), new_run_dir(spark, "archives"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    found = repeats.repeated_spans(_table(spark, root, "documents"), new_run_dir(spark, "repeats"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fluency(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document's words are after each other, by the rest of the corpus."""
    return lm_scores.score_fluency(_table(spark, root, "documents"), new_run_dir(spark, "fluency"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    documents, items = _table(spark, root, "documents"), _table(spark, root, "benchmark")
    return search.search(documents, items, new_run_dir(spark, "search"), k=50)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    found = licenses.find_licenses(_table(spark, root, "documents"), new_run_dir(spark, "licenses"))
    named = F.col("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").cast("long").alias("first_word"),
        F.array_max("phrases.first_word").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("notices.label"))), ",").alias("labels"),
        # A phrase that names a license leaves no doubt; a notice counts by what is there of it.
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Make an infilling example of every document, rebuild its text, and give digests of both."""
    made = infilling.make_examples(_table(spark, root, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored_text(), 256).alias("restored_sha256"),
    )
