"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where over half of the document's shingle hashes have
it set.  To find the fingerprints within two bits of each other, each is cut into
segments, and each segment in turn is replaced by every value of the Hamming ball
around it while the others stay as they are.  All these entries go into one table.
Fingerprints that meet in an entry are candidates, whose complete distance is
then verified.  An entry can hold 65 different fingerprints at most, so a large group of
copies costs no more than any other: copies share a fingerprint, and only
different fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm import arrays
from agora.llm.components import component_roots
from agora.runtime import write_table

SEED = 42
SEGMENTS = 4

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_COLUMNS = np.arange(8) * 256


def fingerprint(text: bytes, shingle: int) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 without words."""
    words = text.lower().split()  # of bytes: A to Z only, and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    counts = np.bincount((hashes.view(np.uint8).reshape(n, 8) + _COLUMNS).ravel(), minlength=2048)
    set_in = (counts.reshape(8, 256) @ _BITS).ravel()
    return int.from_bytes(np.packbits(set_in * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key and ``fingerprint`` as a signed long.  A null text has no words."""

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            found = [fingerprint(x or b"", shingle) for x in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), np.array(found, np.uint64).view(np.int64)], [document, "fingerprint"]
            )

    key = documents.schema[document].dataType.simpleString()
    return documents.select(document, text).mapInArrow(fingerprinted, f"`{document}` {key}, fingerprint long")


def near_duplicate_groups(
    documents: DataFrame,
    folder: str,
    shingle: int = 3,
    max_bits: int = 2,
    document: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` (0, 1 or 2) bits are
    linked, and ``component_id`` is the smallest key that can be reached over links.
    Documents without words share the fingerprint 0 and are linked like any other.
    Keys are integers; a null key gets the component of its fingerprint, which is
    null if no document of that component has a key.  Work tables go to ``folder``.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError(f"max_bits must be 0, 1 or 2, not {max_bits}")
    marked = write_table(fingerprints(documents, shingle, document, text), f"{folder}/fingerprints")
    distinct = write_table(
        marked.groupBy("fingerprint").agg(F.min(document).alias("node")).where("node is not null"), f"{folder}/distinct"
    )
    if max_bits == 0:
        roots = distinct.select("fingerprint", F.col("node").alias("component_id"))
    else:
        found = component_roots(_links(distinct, max_bits), f"{folder}/components")
        roots = write_table(
            distinct.join(found, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id")),
            f"{folder}/roots",
        )
    return marked.join(roots, "fingerprint", "left").select(document, "fingerprint", "component_id")


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    size = 64 // SEGMENTS
    balls = [0] + [1 << (segment * size + bit) for segment in range(SEGMENTS) for bit in range(size)]
    changes = F.explode(F.lit([x - (1 << 64) if x >> 63 else x for x in balls]))
    entries = distinct.select("*", changes.alias("change")).select(
        "node", "fingerprint", "change", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("entry")
    )
    # All that meet in an entry are within one bit of it, so within two of each other:
    # linking them to one of them links them all.  For one bit, that one is the
    # fingerprint which the entry spells out.
    one = F.struct("node", "fingerprint")
    centre = F.min(one if max_bits == 2 else F.when(F.col("change") == 0, one)).over(Window.partitionBy("entry"))
    return (
        entries.withColumn("centre", centre)
        .where(F.col("node") != F.col("centre.node"))
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre.fingerprint"))) <= max_bits)
        .select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    folder: str,
    shingle: int = 3,
    max_bits: int = 2,
    document: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``documents`` with only the smallest key of each group, all columns kept.

    Rows that repeat a key are one document and stay together; rows without a key stay.
    """
    groups = near_duplicate_groups(documents, folder, shingle, max_bits, document, text)
    copies = write_table(groups.where(F.col(document) != F.col("component_id")).select(document), f"{folder}/copies")
    return documents.join(copies, document, "left_anti").select(*documents.columns)
