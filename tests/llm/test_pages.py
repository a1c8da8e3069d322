"""Archives and article texts of small made-up web pages."""

import base64
import hashlib

from agora.llm import html_text, warc
from agora.runtime import new_run_dir

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="post-{n}"><h2>One &amp; two</h2><p>First <b>bold</b>er
 line<br>goes on and on with {n} words of running text.<p>Second &lt;p&gt;.<script>var a="</p>";</script></div>
<div class="comments"><p>Nice!</p></div><aside>Ads</aside><form>Search</form><footer>End</footer></body></html>"""
TEXT = "One & two\n\nFirst bolder line goes on and on with {n} words of running text.\n\nSecond <p>."


def test_articles(spark):
    rows = [(n, "http://a.example/x", PAGE.format(n=n), "z") for n in range(5)]
    rows += [(5, None, None, "z"), (6, "", "", "z"), (7, None, PAGE.format(n=7), "z"), (8, "http://b.example", "just text", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages, new_run_dir(spark, "test")).collect()}
    assert found == {n: TEXT.format(n=n) for n in (0, 1, 2, 3, 4, 7)} | {5: "", 6: "", 8: "just text"}
    assert html_text.extract_text(pages.where("false"), new_run_dir(spark, "test")).count() == 0


def own_text(html: str) -> str:
    root, blocks = html_text.page_blocks(html)
    return html_text.text_at(blocks, html_text.best_path(root))


def test_wrappers_with_names_of_surroundings():
    body, side = "<p>A long article of many words.</p>" * 4, '<div class="sidebar"><p>Side text.</p></div>'
    text = "\n\n".join(["A long article of many words."] * 4)
    for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar", "elementor-widget-wrap"):
        for tag in ("main", "article", "div"):
            page = f'<body><div class="{name}"><{tag}>{body}</{tag}>{side}</div></body>'
            assert own_text(page) == text, (name, tag)
    widgets = "".join(f'<div class="elementor-widget">{x}</p></div>' for x in body.split("</p>")[:-1])
    assert own_text(f"<body><div>{widgets}</div>{side}</body>") == text
    comments = '<div class="comments"><article class="comment-body"><p>I agree with all of it.</p></article></div>' * 5
    assert own_text(f"<body><div>{body}</div>{comments}</body>") == text


def test_titles_and_leads_beside_the_body():
    body = "A long article of many words. " * 20
    for title in ("Title", '<a href="/x">Title</a>'):
        for tag in ("main", "div"):
            page = f'<body><{tag}><h1>{title}</h1><p>Lead</p><div class="entry">{body}</div></{tag}></body>'
            assert own_text(page) == f"Title\n\nLead\n\n{body.strip()}"


def test_formulas_and_missing_end_tags():
    formula = "<math><semantics><mrow><mi>a</mi><mo>+</mo><mi>b</mi></mrow><annotation>a+b</annotation></semantics></math>"
    assert own_text(f"<p>The sum {formula} is known.</p>") == "The sum a+b is known."
    for name in ("svg", "object", "select"):
        assert own_text(f"<p>First.</p><{name}><p>Second.</p><{name}><p>Third.</p>") == "First.\n\nSecond.\n\nThird."
    assert own_text("<p>First.</p><script>var a = '<p>Second.</p>'") == "First."


def test_pages_cut_off_inside_a_tag():
    attributes = "".join(f' data-{i}="a>b"' for i in range(5000))
    for cut in (f"<a{attributes}", f"<a{attributes} title='x", "<", "</di", "<!doctype", "<a href='/x' class=\"y"):
        assert own_text(f"<p>Some text.</p>{cut}") in ("Some text.", "Some text.\n\n<")
    assert own_text("<p>1 < 2 and <b>3 > 2</b></p>") == "1 < 2 and 3 > 2"


def test_thousands_of_open_elements():
    assert own_text("<div>" * 20_000 + "<p>Deep text.") == "Deep text."
    assert own_text("<div>Text.".join([""] * 2001)) == "\n\n".join(["Text."] * 2000)


def test_archive_round_trip(spark):
    rows = [(1, "u", "same"), (2, "u", "same"), (3, None, None), (4, "v w", ""), (5, "u", "ö\r\n\r\nx"), (6, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    refers = {1: 6, 2: 6, 3: 4}
    index = warc.write_archives(pages, new_run_dir(spark, "test"))
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    for page, _, html in rows:
        data, row = (html or "").encode(), found[page]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(data), digest, refers.get(page))
        assert row.payload == (None if page in refers else data)
    large = {r.page_id: r.refers_to for r in warc.read_records(warc.write_archives(pages, new_run_dir(spark, "t"), least_revisit=1)).collect()}
    assert large == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    assert warc.read_records(index.where("record_type = 'revisit'")).count() == 3
    assert warc.read_records(warc.write_archives(pages.where("false"), new_run_dir(spark, "test"))).count() == 0
