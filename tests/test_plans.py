"""Physical plan shapes the jobs rely on at scale."""

import contextlib
import io

from agora.plans import feeds
from agora.plans.common import load


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_front_page_is_a_top_k_not_a_sort(spark, data_dir):
    text = plan_of(feeds.feed_top(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_per_group_feeds_trim_before_the_shuffle(spark, data_dir):
    from agora.operators.feeds import top_per_community
    from agora.plans.common import cards

    df = top_per_community(cards(spark, f"{data_dir}/sf0.001"), "new")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_id_filter_reaches_the_scan(spark, data_dir):
    posts = load(spark, f"{data_dir}/sf0.001", "posts")["posts"]
    text = plan_of(posts.where("id = 17").select("id", "title"))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,17)]" in text
    assert "ReadSchema: struct<id:bigint,title:string>" in text
