"""Typed reads refuse mismatched files; snapshots publish whole and re-run the same."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from agora.sources import snapshots
from agora.sources.tables import SchemaMismatch, load_report, read_table
from agora.runtime import work_root

from helpers import rows_of


def test_mismatched_column_type_is_refused(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="agora-schema-")
    users = read_table(spark, f"{data_dir}/sf0.001", "users")
    users.withColumn("id", F.col("id").cast("string")).write.parquet(f"{folder}/users.parquet")
    with pytest.raises(SchemaMismatch, match="column id is string"):
        load_report(spark, folder, ["users"]).collect()


def test_missing_column_is_refused(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="agora-schema-")
    posts = read_table(spark, f"{data_dir}/sf0.001", "posts")
    posts.drop("url").write.parquet(f"{folder}/posts.parquet")
    with pytest.raises(SchemaMismatch, match="missing column url"):
        load_report(spark, folder, ["posts"]).collect()


def test_snapshot_is_published_whole_and_reruns_identically(spark, data_dir):
    root = f"{work_root(spark)}/agora-test-snapshots-{os.getpid()}"
    t = {n: read_table(spark, f"{data_dir}/odd", n) for n in ["users", "communities", "posts"]}
    first = snapshots.write_snapshot(spark, root, t)
    snapshots.publish(spark, root, first)
    second = snapshots.write_snapshot(spark, root, t)
    # Written but not yet published: readers still see the first snapshot.
    assert snapshots.current_snapshot(spark, root) == first
    snapshots.publish(spark, root, second)
    assert snapshots.current_snapshot(spark, root) == second
    a, b = snapshots.read_snapshot(spark, first), snapshots.read_snapshot(spark, second)
    for name in t:
        assert rows_of(a[name].collect()) == rows_of(b[name].collect()) == rows_of(t[name].collect())
    entries = {r["table_name"]: r for r in snapshots.manifest(spark, second).collect()}
    assert entries["users"]["rows"] == t["users"].count()
    assert entries["posts"]["max_id"] == t["posts"].agg(F.max("id")).first()[0]
