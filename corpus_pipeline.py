"""From raw documents to token ids: the stages of the training-data pipeline in order.

Each stage takes the documents that the one before it left, and all but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import bpe, contamination, repeats, simhash, toxicity
from agora.llm.jobs import tokenizer_file, unseen_fold
from agora.runtime import new_run_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels.where(~unseen_fold())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, new_run_dir(spark, "near-duplicates"), shingle=3, max_bits=2)


def remove_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out of the texts that stand elsewhere too."""
    left = repeats.remove_repeats(docs, new_run_dir(spark, "repeats"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, and its text as decoded from them."""
    decoded = bpe.round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return decoded.select("doc_id", "token_ids", F.col("text_bytes").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeats),
    ("benchmark contamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each stage's result is a table of
    its own, so a lost executor costs no earlier stage."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, root), f"{folder}/{number}-{name.replace(' ', '-')}")
    return docs
