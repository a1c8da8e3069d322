"""What jobs publish: accepted rows that readers see, quarantines, and ids that are never used twice."""

import pytest
from pyspark.sql import functions as F

from agora.operators.feeds import feed
from agora.operators.cards import cards_from_votes
from agora.plans import ingest, submissions
from agora.runtime import new_run_dir
from agora.sources import snapshots
from agora.sources.tables import read_table

from helpers import rows_of


def published(spark, home):
    return snapshots.read_snapshot(spark, snapshots.current_snapshot(spark, home))


def test_accepted_posts_reach_the_published_feed(spark, data_dir):
    root, home = f"{data_dir}/odd", new_run_dir(spark, "test")
    outcomes = ingest.ingest_posts(spark, root, home).collect()
    stored, submitted = read_table(spark, root, "posts"), read_table(spark, root, "post_submissions")
    now = published(spark, home)
    accepted = {r["seq"]: r for r in outcomes if r["status"] == "accepted"}
    assert accepted
    added = {r["id"]: r for r in now["posts"].join(stored, "id", "left_anti").collect()}
    assert len(added) == len(accepted) and now["posts"].count() == stored.count() + len(accepted)
    for row in submitted.where(F.col("seq").isin(list(accepted))).collect():
        new = added[accepted[row["seq"]]["id"]]
        assert (new["title"], new["url"], new["user_id"], new["community_id"]) == (
            row["title"], row["url"], row["user_id"], row["community_id"],
        )
        assert new["created_at"] == new["updated_at"] == row["ts"].replace(microsecond=0)
    refused = {(r["seq"], r["reason"]) for r in now["rejected_posts"].collect()}
    assert refused == {(r["seq"], r["reason"]) for r in outcomes if r["status"] == "rejected"}
    no_votes = spark.createDataFrame([], "user_id long, post_id long, direction byte")
    cards = cards_from_votes(now["posts"], now["users"], now["communities"], no_votes)
    shown = {r["id"] for r in feed(cards, "new", k=10**6).collect()}
    assert shown & set(added) == {i for i, r in added.items() if r["user_id"] is not None}


def test_the_next_batch_continues_after_the_last(spark, data_dir):
    root, home = f"{data_dir}/odd", new_run_dir(spark, "test")
    first = ingest.ingest_comments(spark, root, home).where("status = 'accepted'").select("seq", "id").collect()
    second = ingest.ingest_comments(spark, root, home).where("status = 'accepted'").select("seq", "id").collect()
    assert {r["id"] for r in second} == {r["id"] + len(first) for r in first}
    assert published(spark, home)["comments"].count() == read_table(spark, root, "comments").count() + 2 * len(first)
    # Names taken by the first batch are taken for the second one.
    ingest.ingest_users(spark, root, home)
    assert ingest.ingest_users(spark, root, home).where("status = 'accepted'").count() == 0


def test_erased_ids_are_never_given_out_again(spark, data_dir):
    root, home = f"{data_dir}/odd", new_run_dir(spark, "test")
    outcomes = submissions.ingest_after_erasure(spark, root, home).collect()
    gone = read_table(spark, root, "erasure_requests").collect()
    now = published(spark, home)
    for table, key in (("users", "user_id"), ("communities", "community_id"), ("posts", "post_id")):
        stored = {r["id"] for r in read_table(spark, root, table).collect()}
        erased = {r[key] for r in gone} & stored
        assert max(stored) in erased  # the newest row of each is among those to erase
        new = {r["id"] for r in outcomes if r["table_name"] == table and r["status"] == "accepted"}
        left = {r["id"] for r in now[table].collect()}
        assert not left & erased and new <= left and min(new) == max(stored) + 1
    users, posts = now["users"].select(F.col("id").alias("user_id")), now["posts"].select(F.col("id").alias("post_id"))
    people = {r["user_id"] for r in gone}
    for table in ("votes", "sessions", "posts", "comments"):
        assert not people & {r["user_id"] for r in now[table].select("user_id").distinct().collect()} - {None}
    assert now["votes"].join(users, "user_id", "left_anti").count() == 0
    assert now["votes"].join(posts, "post_id", "left_anti").count() == 0
    listed = {(r["table_name"], r["id"]) for r in now["erased_rows"].where("action = 'deleted' and id is not null").collect()}
    assert {("users", i) for i in people} & {("users", r["id"]) for r in read_table(spark, root, "users").collect()} <= listed
    # The record outlives the next publication too.
    again = ingest.ingest_posts(spark, root, home).where("status = 'accepted'").agg(F.min("id")).first()[0]
    assert again == 1 + max(r["id"] or 0 for r in outcomes if r["table_name"] == "posts")


def test_of_two_writers_the_second_is_refused(spark):
    home, rows = new_run_dir(spark, "test"), spark.range(3)
    snapshots.publish(spark, home, snapshots.write_snapshot(spark, home, {"t": rows}))
    seen = snapshots.latest_publication(spark, home)
    base = snapshots.listed_tables(spark, seen.snapshot)
    one, two = (snapshots.write_snapshot(spark, home, base=base, appended={"t": rows}) for _ in range(2))
    snapshots.publish(spark, home, one, after=seen)
    snapshots.publish(spark, home, snapshots.write_snapshot(spark, home, base=base, appended={"t": rows}))
    with pytest.raises(snapshots.Conflict):
        snapshots.publish(spark, home, two, after=seen)
    assert snapshots.latest_publication(spark, home).number == 3


def test_tables_in_many_parts_are_written_anew(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_PARTS", 3)
    home, tables = new_run_dir(spark, "test"), {}
    for i in range(5):
        folder = snapshots.write_snapshot(spark, home, base=tables, appended={"t": spark.range(i, i + 1)})
        tables = snapshots.listed_tables(spark, folder)
        assert (tables["t"].rows, tables["t"].max_id) == (i + 1, i)
    assert len(tables["t"].paths) == 2
    assert rows_of(snapshots.read_snapshot(spark, folder)["t"].collect()) == [(i,) for i in range(5)]
