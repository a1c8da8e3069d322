"""License notices in documents, found by the offsets at which their words line up.

A notice copied into a document puts each of its word sequences at the same distance from
their places in the notice.  Every sequence of ``GRAM`` words in the corpus is joined to
the places where it stands in a table of notices, and each hit votes for its distance, the
diagonal.  A word more or less in the copy moves the votes to a diagonal nearby, so
neighbouring diagonals are merged.  What they cover is then verified word by word of the notice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm import arrays
from agora.runtime import write_table

GRAM = 5  # words that must stand together
SHARE = 0.8  # of a notice's words that a document must hold
SLACK = 4  # words that may be added or missing between two parts of a notice

# Short phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices that the licenses' authors publish for use in works under them, and common short forms.
NOTICES = [
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]


def _hashed_words(text: str) -> np.ndarray:
    return arrays.words(*arrays.text_bytes(pa.array([text])))[0]


def _grams(words: np.ndarray, ends: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every ``gram`` words that stand together in a text: the text, the place and the hash."""
    starts = np.arange(max(0, len(words) - gram + 1))
    text = np.searchsorted(ends, starts, "right") - 1
    inside = starts + gram <= ends[text + 1]
    starts, text = starts[inside], text[inside]
    return text, starts - ends[text], arrays.SubstringHashes(words).of(starts, starts + gram).view(np.int64)


def notice_grams(spark: SparkSession, notices: Sequence[tuple[str, str]], gram: int) -> DataFrame:
    """The places of all word sequences in the notices, with each notice's label and length."""
    rows = []
    for number, (label, text) in enumerate(notices):
        words = _hashed_words(text)
        if len(words) < gram:
            raise ValueError(f"a notice needs {gram} words: {text!r}")
        _, places, hashes = _grams(words, np.array([0, len(words)]), gram)
        rows += [(h, number, p, label, len(words)) for h, p in zip(hashes.tolist(), places.tolist(), strict=True)]
    return spark.createDataFrame(rows, "gram long, notice int, notice_word int, notice_label string, notice_words int")


def _reader(document: str, phrases: Mapping[str, str], gram: int):
    sought = [(_hashed_words(phrase), label) for phrase, label in phrases.items()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 40
        for batch in arrays.slices(batches):
            data, offsets = arrays.text_bytes(batch.column(1))
            names, kind = [document, "row", "n_words", "word", "phrase", "gram"], batch.column(0).type
            for a, b in arrays.blocks(offsets):
                words, ends, *_ = arrays.words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                row, n = np.arange(done + a, done + b), b - a

                def rows(*columns, names=names) -> pa.RecordBatch:
                    size = max(len(c) for c in columns if isinstance(c, (np.ndarray, pa.Array)))
                    return pa.record_batch([pa.nulls(size, c) if isinstance(c, pa.DataType) else pa.array(c) for c in columns], names)

                yield rows(batch.column(0).slice(a, n), row, np.diff(ends), pa.int32(), pa.string(), pa.int64())
                for phrase, label in sought:
                    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
                    for i, word in enumerate(phrase):
                        at = at[words[at + i] == word]
                    text = np.searchsorted(ends, at, "right") - 1
                    inside = at + len(phrase) <= ends[text + 1]
                    at, text = at[inside], text[inside]
                    place = (at - ends[text]).astype(np.int32)
                    if len(at):
                        yield rows(kind, row[text], pa.int64(), place, pa.array([label] * len(at)), pa.int64())
                text, place, hashes = _grams(words, ends, gram)
                if len(text):
                    yield rows(kind, row[text], pa.int64(), place.astype(np.int32), pa.string(), hashes)
            done += batch.num_rows

    return read


def find_licenses(
    documents: DataFrame,
    folder: str,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    gram: int = GRAM,
    share: float = SHARE,
    slack: int = SLACK,
    document: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document with the licenses that it names or quotes.

    Columns: the key, ``n_words``, ``phrases`` (places of ``phrases`` as label and first word,
    sorted by word) and ``notices`` (label, first word and share of the notice's words found,
    for copies of notices that hold ``share`` of them or more, sorted).  Words are runs of
    letters, digits and non-ASCII characters, A to Z in lower case.  Null and empty texts have
    no words and both lists are empty.  Repeated rows and null keys stay rows of their own.
    """
    key = documents.schema[document].dataType.simpleString()
    read = documents.select(document, text).mapInArrow(
        _reader(document, phrases, gram), f"`{document}` {key}, row long, n_words long, word int, phrase string, gram long"
    )
    # The notices are few and fixed by the caller, so their places fit every task.
    places = F.broadcast(notice_grams(documents.sparkSession, notices, gram))
    hits = write_table(read.join(places, "gram", "left").where("gram is null or notice is not null"), f"{folder}/hits")

    diagonal = F.col("word") - F.col("notice_word")
    votes = (
        hits.where("notice is not null")
        .groupBy("row", "notice", "notice_label", "notice_words", diagonal.alias("diagonal"))
        .agg(F.collect_set("notice_word").alias("places"), F.min("word").alias("word"))
    )
    nearby = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(nearby) > slack
    copies = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("copy", F.sum("apart").over(nearby))
        .groupBy("row", "notice", "notice_label", "notice_words", "copy")
        .agg(F.flatten(F.collect_list("places")).alias("places"), F.min("word").alias("word"))
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + gram - 1))))
    verified = copies.withColumn("share", F.size(covered) / F.col("notice_words")).where(F.col("share") >= share)

    quoted = F.struct(F.col("notice_label").alias("label"), F.col("word").alias("first_word"), "share")
    named = F.struct(F.col("word").alias("first_word"), F.col("phrase").alias("label"))
    rows = hits.where("notice is null").unionByName(
        verified.select("row", "notice", "notice_label", "word", "share"), allowMissingColumns=True
    )
    return rows.groupBy("row").agg(
        F.max(document).alias(document),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("phrase").isNotNull(), named))).alias("phrases"),
        F.array_sort(F.collect_list(F.when(F.col("notice").isNotNull(), quoted))).alias("notices"),
    ).drop("row")
