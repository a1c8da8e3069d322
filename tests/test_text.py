"""Shortcode expansion against a plain-Python scan, and the Markdown subset."""

import re

from pyspark.sql import functions as F

from agora.functions.text import SHORTCODE, escape_html, markdown_html, with_expanded
from agora.sources.tables import read_table

SCAN = re.compile(r":([A-Za-z0-9_+\-]+):")


def brute_expand(text, codes):
    if text is None:
        return None
    return SCAN.sub(lambda m: codes.get(m.group(1), m.group(0)), text)


# Made-up titles that exercise adjacent, overlapping, unknown and multi-line codes.
ODD_TEXTS = [
    "a:fire::x:b:c:", ":zzz:fire:", "::fire::", ":fire", "fire:", "", None, ":+1::-1:",
    "line one :fire:\n\nline two :Fire:", ":a b:", "é :fire: ü", ":fire::fire::fire:",
]


def _dictionary(spark, folder):
    table = read_table(spark, folder, "shortcodes")
    return table, {r["code"]: r["glyph"] for r in table.collect()}


def test_expansion_matches_a_plain_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    table, codes = _dictionary(spark, folder)
    codes.setdefault("fire", "*")
    dictionary = spark.createDataFrame(list(codes.items()), "code string, glyph string")
    posts = read_table(spark, folder, "posts").select("id", F.col("title").alias("text"))
    odd = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(ODD_TEXTS)], "id bigint, text string")
    texts = posts.unionByName(odd)
    got = with_expanded(texts, "id", F.col("text"), dictionary, "out")
    for row in got.collect():
        assert row["out"] == brute_expand(row["text"], codes), row["text"]


def rendered(spark, texts: list, codes: dict) -> list:
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    dictionary = spark.createDataFrame(list(codes.items()), "code string, glyph string")
    out = with_expanded(df, "id", markdown_html(F.col("t")), dictionary, "html").orderBy("id")
    return [row["html"] for row in out.collect()]


def test_markup_escapes_then_renders(spark):
    source = "**bold** and *it* <b>x</b> & `c<d` [l](https://e.org/a?b=1)\n\nnext :ok:"
    html, missing = rendered(spark, [source, None], {"ok": "Y"})
    assert missing is None
    assert html == (
        '<p><strong>bold</strong> and <em>it</em> &lt;b&gt;x&lt;/b&gt; &amp; <code>c&lt;d</code> '
        '<a href="https://e.org/a?b=1">l</a></p>\n<p>next Y</p>'
    )


def test_escape_handles_quotes(spark):
    df = spark.createDataFrame([("\"a\" & 'b'",)], "t string")
    assert df.select(escape_html(F.col("t"))).first()[0] == "&quot;a&quot; &amp; &#39;b&#39;"


def test_pattern_is_the_documented_one():
    assert SHORTCODE == r":([A-Za-z0-9_+\-]+):"


def test_markup_headings_and_lists(spark):
    html = rendered(spark, ["## Title *x*\n\n- one\n- **two**\n\nplain\nline"], {})[0]
    assert html == (
        "<h2>Title <em>x</em></h2>\n<ul><li>one</li><li><strong>two</strong></li></ul>\n"
        "<p>plain<br>\nline</p>"
    )


def test_code_spans_and_links_stay_literal(spark):
    html = rendered(spark, ["`a*b` and `c*d`", "[x](https://e.org/__init__.py)", "1. a\n2. b"], {})
    assert html == [
        "<p><code>a*b</code> and <code>c*d</code></p>",
        '<p><a href="https://e.org/__init__.py">x</a></p>',
        "<ol><li>a</li><li>b</li></ol>",
    ]


def test_longest_comment_of_list_lines_renders(spark):
    html = rendered(spark, ["\n".join(["- a"] * 2500)], {})[0]
    assert html == "<ul>" + "<li>a</li>" * 2500 + "</ul>"


def test_fenced_code_stays_literal(spark):
    fenced = "see *this*:\n\n```sh\n# not a heading\n\n- <b> *x* __y__\n```\n\n- item\n\n~~~~\n```\n~~~\n~~~~\nafter"
    assert rendered(spark, [fenced, "```\nopen\n\n1. end", "```\n```", "a ``` b"], {}) == [
        "<p>see <em>this</em>:</p>\n<pre><code># not a heading\n\n- &lt;b&gt; *x* __y__\n</code></pre>\n"
        "<ul><li>item</li></ul>\n<pre><code>```\n~~~\n</code></pre>\n<p>after</p>",
        "<pre><code>open\n\n1. end</code></pre>",
        "<pre><code></code></pre>",
        "<p>a ``` b</p>",
    ]


def test_longest_fenced_comment_renders(spark):
    code = "x *y*\n\n" * 1400
    assert rendered(spark, [f"```\n{code}```"], {}) == [f"<pre><code>{code}</code></pre>"]
