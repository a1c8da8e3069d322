"""Open sessions and ignored opens against a plain-Python replay of the log."""

from agora.operators.sessions import open_sessions, rejected_opens
from agora.sources.tables import read_table


def replay(rows, known):
    by_token = {}
    for r in {r["seq"]: r for r in rows}.values():
        by_token.setdefault(r["token"], []).append(r)
    sessions, ignored = {}, {}
    for token, events in by_token.items():
        events.sort(key=lambda r: (r["seq"], 0 if r["action"] == "open" else 1))
        current = None
        for r in events:
            if r["action"] == "close":
                current = None
            elif r["user_id"] is None or r["user_id"] not in known:
                ignored[r["seq"]] = "unknown_user"
            elif current is not None:
                ignored[r["seq"]] = "token_in_use"
            else:
                current = (r["user_id"], r["seq"], r["ts"])
        if current:
            sessions[token] = current
    return sessions, ignored


def _check(spark, log, users):
    known = {r["id"] for r in users.select("id").collect()}
    sessions, ignored = replay(log.collect(), known)
    got = {r["token"]: (r["user_id"], r["opened_seq"], r["opened_at"]) for r in open_sessions(log, users).collect()}
    assert got == sessions
    got_ignored = {r["seq"]: r["reason"] for r in rejected_opens(log, users).collect()}
    assert got_ignored == ignored


def test_tables_replay(spark, data_dir):
    for scale in ("sf0.001", "odd", "sf0.01"):
        folder = f"{data_dir}/{scale}"
        _check(spark, read_table(spark, folder, "session_log"), read_table(spark, folder, "users"))


def test_made_up_log(spark):
    # Made-up tokens and users: re-sent opens, a close before its open, an
    # unknown user, a repeated row and a reopen after a close.
    users = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, username string")
    rows = [
        (1, "2024-01-01 00:00:01", "open", 1, "t1"),
        (2, "2024-01-01 00:00:02", "open", 2, "t1"),
        (2, "2024-01-01 00:00:02", "open", 2, "t1"),
        (3, "2024-01-01 00:00:03", "close", None, "t1"),
        (4, "2024-01-01 00:00:04", "open", 2, "t1"),
        (5, "2024-01-01 00:00:05", "close", None, "t2"),
        (6, "2024-01-01 00:00:06", "open", 9, "t2"),
        (7, "2024-01-01 00:00:07", "open", 1, "t2"),
        (8, "2024-01-01 00:00:08", "open", 1, "t3"),
        (8, "2024-01-01 00:00:08", "open", 1, "t3"),
        (9, "2024-01-01 00:00:09", "close", None, "t3"),
    ]
    log = spark.createDataFrame(rows, "seq bigint, ts string, action string, user_id bigint, token string")
    log = log.selectExpr("seq", "cast(ts as timestamp_ntz) as ts", "action", "user_id", "token")
    _check(spark, log, users)
    got = {r["token"]: r["opened_seq"] for r in open_sessions(log, users).collect()}
    assert got == {"t1": 4, "t2": 7}


def test_hot_token_split_across_partitions(spark):
    import random

    # Made-up log: one token holds most rows, so range partitioning splits it.
    rnd = random.Random(7)
    users = spark.createDataFrame([(i, f"u{i}") for i in range(1, 6)], "id bigint, username string")
    rows, seq = [], 0
    for token, count in (("hot", 400), ("a", 5), ("b", 7), ("zz", 3)):
        for _ in range(count):
            seq += rnd.randint(1, 3)
            action = rnd.choice(["open", "open", "close"])
            user = rnd.choice([1, 2, 3, 9, None]) if action == "open" else None
            rows.append((seq, f"2024-01-01 00:{seq // 60 % 60:02d}:{seq % 60:02d}", action, user, token))
    rnd.shuffle(rows)
    log = spark.createDataFrame(rows, "seq bigint, ts string, action string, user_id bigint, token string")
    log = log.selectExpr("seq", "cast(ts as timestamp_ntz) as ts", "action", "user_id", "token")
    ranges = log.repartitionByRange(8, "token", "seq").selectExpr("spark_partition_id() as p", "token")
    assert ranges.where("token = 'hot'").select("p").distinct().count() > 1
    _check(spark, log, users)
