"""After repairs every reference holds, and purged logs hold nothing of what was erased."""

from pyspark.sql import functions as F

from agora.operators import checks, purge, repair, votes
from agora.operators.cards import cards_from_votes
from agora.plans import upkeep
from agora.plans.common import load
from agora.runtime import new_run_dir
from agora.sources import snapshots

from helpers import rows_of


def published(spark, home):
    return snapshots.read_snapshot(spark, snapshots.current_snapshot(spark, home))


def test_repaired_tables_hold_no_orphans_and_look_the_same(spark, data_dir):
    root, home = f"{data_dir}/sf0.001", new_run_dir(spark, "test")
    before = load(spark, root, "users", "communities", "posts", "comments", "vote_log")
    assert checks.orphan_rows(before).count() > 0
    assert upkeep.repair_references(spark, root, home).count() > 0
    now = published(spark, home)
    assert checks.orphan_rows(now).count() == 0
    state, _ = votes.reduce_votes(before["vote_log"], before["users"], before["posts"])
    seen = [
        rows_of(cards_from_votes(t["posts"], t["users"], t["communities"], v).collect())
        for t, v in ((before, state), (now, now["votes"]))
    ]
    assert seen[0] == seen[1]
    assert upkeep.repair_references(spark, root, home).count() == 0
    assert published(spark, home)["posts"].count() == now["posts"].count()


def test_a_row_that_lost_both_parent_and_author_is_listed_once(spark):
    t = {
        "users": spark.createDataFrame([(1,)], "id long"),
        "communities": spark.createDataFrame([(1,)], "id long"),
        "posts": spark.createDataFrame([(1, 1, 1), (2, 9, 9), (3, 9, 1), (4, None, None)], "id long, user_id long, community_id long"),
        "comments": spark.createDataFrame([(1, 9, 2), (2, 9, 1), (3, None, None), (4, 1, 8)], "id long, user_id long, post_id long"),
        "votes": spark.createDataFrame([(1, 1), (1, 2)], "user_id long, post_id long"),
    }
    changes, left = repair.repair_references(t, new_run_dir(spark, "test"))
    assert rows_of(changes.collect()) == rows_of([
        ("posts", 2, 9, None, "deleted"), ("posts", 3, 9, None, "author_cleared"),
        ("comments", 1, 9, 2, "deleted"), ("comments", 2, 9, 1, "author_cleared"), ("comments", 4, 1, 8, "deleted"),
        ("votes", None, 1, 2, "deleted"),
    ])
    assert rows_of(left["posts"].collect()) == rows_of([(1, 1, 1), (3, None, 1), (4, None, None)])
    assert rows_of(left["comments"].collect()) == rows_of([(2, None, 1), (3, None, None)])
    assert rows_of(left["votes"].select("user_id", "post_id").collect()) == [(1, 1)]


def test_purged_logs_lose_the_erased_and_nothing_else(spark, data_dir):
    root, home = f"{data_dir}/sf0.001", new_run_dir(spark, "test")
    t = load(spark, root, *purge.DELETED_BY, "requests", "users", "posts", "erasure_requests")
    changes = {(r["table_name"], r["seq"]) for r in upkeep.purge_logs(spark, root, home).collect()}
    now = published(spark, home)
    assert {"vote_log", "session_log", "requests"} <= {name for name, _ in changes}
    for name in purge.DELETED_BY:
        kept = [r for r in t[name].collect() if (name, r["seq"]) not in changes]
        assert rows_of(now[name].select(*t[name].columns).collect()) == rows_of(kept)
    assert now["requests"].count() == t["requests"].count()
    same = [r for r in t["requests"].collect() if ("requests", r["seq"]) not in changes]
    unchanged = now["requests"].select(*t["requests"].columns).where(~F.col("seq").isin([s for n, s in changes if n == "requests"]))
    assert rows_of(unchanged.collect()) == rows_of(same)

    again, _ = purge.purge_logs(t["erasure_requests"], t | now, new_run_dir(spark, "test"))
    assert again.count() == 0
    people = {r["user_id"] for r in t["erasure_requests"].collect()} - {None}
    posts = {r["post_id"] for r in t["erasure_requests"].collect()} - {None}
    old, _ = votes.reduce_votes(t["vote_log"], t["users"], t["posts"])
    new, _ = votes.reduce_votes(now["vote_log"], t["users"], t["posts"])
    communities = {r["community_id"] for r in t["erasure_requests"].collect()} - {None}
    posts |= {r["id"] for r in t["posts"].collect() if r["community_id"] in communities}
    left = [r for r in old.collect() if r["user_id"] not in people and r["post_id"] not in posts]
    assert rows_of(new.collect()) == rows_of(left)
