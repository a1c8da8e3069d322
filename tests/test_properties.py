"""Laws of the vote reduction, ingest and erasure on generated and stored data."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agora.operators import erasure, ingest
from agora.operators.sessions import open_sessions
from agora.operators.votes import merge_votes, reduce_votes, tally_votes, valid_writes
from agora.sources.tables import read_table

from helpers import rows_of

DIRECTIONS = st.sampled_from(["1", "-1", "0", " 1", "+1", "2", "up", "", None, "1.0", "-0"])
WRITE = st.tuples(
    st.integers(0, 40),                       # seconds after the start
    st.sampled_from([1, 2, 3, None, 99]),     # user id (99 unknown)
    st.sampled_from([10, 11, None, 77]),      # post id (77 unknown)
    DIRECTIONS,
)
START = datetime.datetime(2024, 1, 1)
SCHEMA = "seq bigint, ts timestamp_ntz, user_id bigint, post_id bigint, direction string"


def _frames(spark):
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, username string")
    posts = spark.createDataFrame([(10,), (11,)], "id bigint")
    return users, posts


def _log(spark, writes):
    rows = [(i + 1, START + datetime.timedelta(seconds=s), u, p, d) for i, (s, u, p, d) in enumerate(writes)]
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(WRITE, max_size=30), st.integers(0, 29))
def test_replay_and_split_change_nothing(spark, writes, cut):
    users, posts = _frames(spark)
    log = _log(spark, writes)
    votes, rejected = reduce_votes(log, users, posts)
    replayed, _ = reduce_votes(log.unionByName(log), users, posts)
    assert rows_of(replayed.collect()) == rows_of(votes.collect())
    first, rest = log.where(F.col("seq") <= cut), log.where(F.col("seq") > cut)
    stored, _ = reduce_votes(first, users, posts)
    merged = merge_votes(stored, valid_writes(rest, users, posts))
    assert rows_of(merged.collect()) == rows_of(votes.collect())
    twice = merge_votes(merged, valid_writes(rest, users, posts))
    assert rows_of(twice.collect()) == rows_of(votes.collect())
    valid_seqs = {r["seq"] for r in valid_writes(log, users, posts).collect()}
    rejected_seqs = {r["seq"] for r in rejected.collect()}
    assert valid_seqs.isdisjoint(rejected_seqs)
    assert valid_seqs | rejected_seqs == {i + 1 for i in range(len(writes))}
    for r in tally_votes(votes).collect():
        assert r["vote_score"] == r["num_upvotes"] - r["num_downvotes"]


def test_ingest_outcomes_partition_the_batch(spark, data_dir):
    folder = f"{data_dir}/odd"
    signups, users = read_table(spark, folder, "signups"), read_table(spark, folder, "users")
    out = ingest.ingest_users(signups, users).collect()
    assert sorted(r["seq"] for r in out) == sorted(r["seq"] for r in signups.collect())
    accepted = [r for r in out if r["status"] == "accepted"]
    assert all(r["reason"] is None and r["id"] is not None for r in accepted)
    assert all(r["reason"] is not None and r["id"] is None for r in out if r["status"] == "rejected")
    top = max(r["id"] for r in users.collect())
    assert sorted(r["id"] for r in accepted) == list(range(top + 1, top + 1 + len(accepted)))
    stored_keys = {r["username"].lower() for r in users.collect()}
    new_keys = [r["username"].lower() for r in accepted]
    assert len(new_keys) == len(set(new_keys)) and stored_keys.isdisjoint(new_keys)


def test_erasures_leave_no_references(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = {n: read_table(spark, folder, n) for n in ["users", "posts", "comments", "vote_log", "session_log", "communities"]}
    votes, _ = reduce_votes(t["vote_log"], t["users"], t["posts"])
    sessions = open_sessions(t["session_log"], t["users"])
    gone_users = t["users"].where(F.col("id") <= 5).select("id")
    changes, new = erasure.delete_users(gone_users, t["users"], sessions, votes, t["posts"], t["comments"])
    ids = {1, 2, 3, 4, 5}
    for name in ("sessions", "votes", "posts", "comments"):
        assert new[name].where(F.col("user_id").isin(*ids)).count() == 0, name
    assert new["users"].where(F.col("id").isin(*ids)).count() == 0
    dropped_votes = changes.where("table_name = 'votes'").count()
    assert votes.count() - new["votes"].count() == dropped_votes
    gone_comms = t["communities"].where(F.col("id") == 1).select("id")
    changes, new = erasure.delete_communities(gone_comms, t["communities"], t["posts"], votes, t["comments"])
    left = {r["id"] for r in new["posts"].collect()}
    assert new["posts"].where(F.col("community_id") == 1).count() == 0
    assert new["votes"].join(new["posts"].select(F.col("id").alias("post_id")), "post_id", "left_anti").join(
        votes.join(t["posts"].select(F.col("id").alias("post_id")), "post_id", "left_anti"), ["user_id", "post_id"], "left_anti"
    ).count() == 0
    assert all(r["post_id"] in left or r["post_id"] not in {p["id"] for p in t["posts"].collect()}
               for r in new["comments"].where(F.col("post_id").isNotNull()).collect())
    assert changes.where("table_name = 'communities'").count() == 1


def test_seed_communities_load_and_ingest(spark, data_dir):
    from agora.sources.seed import ingest_seed, seed_communities

    seeds = seed_communities(spark)
    assert seeds.count() == 7 and seeds.select("name").distinct().count() == 7
    empty = spark.createDataFrame([], seeds.schema)
    fresh = ingest_seed(spark, empty).collect()
    assert [r["id"] for r in sorted(fresh, key=lambda r: r["seq"])] == list(range(1, 8))
    again = ingest_seed(spark, seeds).collect()
    assert {r["reason"] for r in again} == {"duplicate"}
