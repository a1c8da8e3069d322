"""An index of the words in post titles and comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators.cards import visible_posts

# Letters, marks and numbers of any script; marks can't begin a word.
WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"


def words(text: Column) -> Column:
    """The words of a text in lower case; null texts have none."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def word_index(posts: DataFrame, users: DataFrame, communities: DataFrame, comments: DataFrame) -> DataFrame:
    """``word, post_id, title_hits, comment_hits`` for every word and visible post that holds it.

    Comments count if their author exists.  They are dealt out evenly before they are taken
    apart, whatever the size of the files they come from.  Their words are summed up for each
    post before the post is looked up, so a post with very many comments sends a row for each
    of its words.
    """
    n = int(comments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shown = visible_posts(posts, users, communities).select(F.col("id").alias("post_id"), "title")
    read = comments.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    in_comments = read.select("id", "post_id", "text").repartition(n, "id").select(
        F.explode(words(F.col("text"))).alias("word"), "post_id", none.alias("title_hits"), one.alias("comment_hits")
    )
    in_titles = shown.select(
        F.explode(words(F.col("title"))).alias("word"), "post_id", one.alias("title_hits"), none.alias("comment_hits")
    )
    hits = in_titles.unionByName(in_comments).groupBy("word", "post_id").agg(
        F.sum("title_hits").alias("title_hits"), F.sum("comment_hits").alias("comment_hits")
    )
    return hits.join(shown.select("post_id"), "post_id", "left_semi").select("word", "post_id", "title_hits", "comment_hits")


def by_word(index: DataFrame) -> DataFrame:
    """``index`` in the order of its words, so that each word stands in few files and row groups
    and a reader can skip the others.  A word of very many posts may take several files."""
    return index.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id")
