"""Text rendering as column expressions: ``:shortcode:`` expansion and a small
Markdown subset.

Shortcodes are found left to right without overlap by the pattern below (the
regex engine's own scan), so ``split`` yields the text between matches and
``regexp_extract_all`` the codes in order; known codes become their glyph,
unknown ones are put back with their colons, and the pieces are zipped back
together.  The dictionary is a table that the codes are joined to.

Markdown: raw HTML is escaped first, and fenced code is set apart, blank lines and marks
in it included.  Of the rest, each blank-line separated block becomes a heading (``#`` to ``######``), a bullet list (every line starting
with ``-``, ``*`` or ``+``), an ordered list (``1.`` or ``1)``) or a ``<p>`` paragraph with ``<br>`` line breaks,
and inline code, strong, emphasis and http(s) links are rendered; shortcodes are expanded last, as the
forum does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ':' + one or more of A-Z, a-z, 0-9, '_', '+', '-' + ':'.
SHORTCODE = r":([A-Za-z0-9_+\-]+):"


def _reassemble(text: Column, replacements: Column) -> Column:
    pieces = F.split(text, SHORTCODE, -1)
    tail = F.zip_with(
        replacements, F.slice(pieces, 2, F.size(pieces) - 1), lambda r, p: F.concat(r, p)
    )
    return F.concat(F.element_at(pieces, 1), F.array_join(tail, ""))


def with_expanded(df: DataFrame, key: str, text: Column, shortcodes: DataFrame, out: str) -> DataFrame:
    """``df`` plus column ``out``: ``text`` with known ``:code:`` names as glyphs; null stays null.

    Codes are exploded with their position, joined to the dictionary and gathered back
    per row.  Rows without a code bypass the join.  ``key`` identifies rows of ``df``.
    """
    staged = df.withColumn(out, text)
    coded = F.coalesce(F.col(out).rlike(SHORTCODE), F.lit(False))
    rows = staged.where(coded)
    codes = rows.select(key, F.posexplode(F.regexp_extract_all(F.col(out), F.lit(SHORTCODE), 1)).alias("pos", "code"))
    looked_up = codes.join(shortcodes.select("code", "glyph"), "code", "left").select(
        key, F.struct("pos", F.coalesce("glyph", F.concat(F.lit(":"), F.col("code"), F.lit(":"))).alias("rep")).alias("found")
    )
    gathered = looked_up.groupBy(key).agg(F.array_sort(F.collect_list("found"))["rep"].alias("_reps"))
    expanded = rows.join(gathered, key).withColumn(out, _reassemble(F.col(out), F.col("_reps"))).drop("_reps")
    return expanded.select(*staged.columns).unionByName(staged.where(~coded))


def escape_html(text: Column) -> Column:
    """Escape ``& < > " '`` (ampersand first)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


# Code spans and links, within which no other mark counts.
SET_ASIDE = r"`[^`\n]+`|\[[^\]\n]+\]\(https?://[^)\s]+\)"


def _emphasis(text: Column) -> Column:
    out = F.regexp_replace(text, r"\*\*([^*\n]+)\*\*", "<strong>$1</strong>")
    out = F.regexp_replace(out, r"__([^_\n]+)__", "<strong>$1</strong>")
    out = F.regexp_replace(out, r"\*([^*\n]+)\*", "<em>$1</em>")
    return F.regexp_replace(out, r"\b_([^_\n]+)_\b", "<em>$1</em>")


def _inline(text: Column) -> Column:
    aside = F.transform(
        F.regexp_extract_all(text, F.lit(SET_ASIDE), F.lit(0)),
        lambda x: F.when(
            x.startswith("`"), F.regexp_replace(x, r"^`([^`]+)`\z", "<code>$1</code>")
        ).otherwise(F.regexp_replace(x, r"^\[([^\]]+)\]\(([^)]+)\)\z", "<a href=\"$2\">$1</a>")),
    )
    pieces = F.transform(F.split(text, SET_ASIDE, -1), _emphasis)
    tail = F.zip_with(aside, F.slice(pieces, 2, F.size(pieces) - 1), lambda x, piece: F.concat(x, piece))
    return F.concat(F.element_at(pieces, 1), F.array_join(tail, ""))


# A heading block: one line of 1 to 6 '#' then a space.
HEADING = r"^(#{1,6}) +([^\n]*)$"
# The lines of a bullet list and of an ordered one.
BULLET = r"^[-*+] +"
NUMBERED = r"^[0-9]{1,9}[.)] +"


def _list(lines: Column, mark: str, tag: str) -> Column:
    items = F.transform(
        lines, lambda line: F.concat(F.lit("<li>"), _inline(F.regexp_replace(line, mark, "")), F.lit("</li>"))
    )
    return F.concat(F.lit(f"<{tag}>"), F.array_join(items, ""), F.lit(f"</{tag}>"))


def _block(block: Column) -> Column:
    """One blank-line separated block as a heading, a list or a paragraph."""
    level = F.length(F.regexp_extract(block, HEADING, 1)).cast("string")
    heading = F.concat(
        F.lit("<h"), level, F.lit(">"), _inline(F.regexp_extract(block, HEADING, 2)),
        F.lit("</h"), level, F.lit(">"),
    )
    lines = F.split(block, r"\n", -1)
    paragraph = F.concat(
        F.lit("<p>"), F.regexp_replace(_inline(block), r"[ \t]*\n", "<br>\n"), F.lit("</p>")
    )
    return (
        F.when(block.rlike(HEADING), heading)
        .when(F.forall(lines, lambda line: line.rlike(BULLET)), _list(lines, BULLET, "ul"))
        .when(F.forall(lines, lambda line: line.rlike(NUMBERED)), _list(lines, NUMBERED, "ol"))
        .otherwise(paragraph)
    )


# A line of three or more backticks or tildes, up to one with as many or to the end of the text.
FENCED = r"(?ms)^ {0,3}(`{3,}|~{3,})[^`\n]*$\n?(.*?)(?:^ {0,3}\1[`~]*[ \t]*$|\z)"


def _blocks(text: Column) -> Column:
    """The blocks of a text without fenced code, rendered."""
    blocks = F.filter(
        F.split(F.trim(text, F.lit("\n")), r"\n[ \t]*\n+", -1),
        lambda b: F.length(F.trim(b)) > 0,
    )
    return F.transform(blocks, lambda b: _block(F.trim(b)))


def markdown_html(text: Column) -> Column:
    """Markdown subset to HTML with raw HTML escaped; null stays null."""
    normalized = F.regexp_replace(escape_html(text), r"\r\n?", "\n")
    pieces = F.split(normalized, FENCED, -1)
    code = F.transform(
        F.regexp_extract_all(normalized, F.lit(FENCED), F.lit(2)),
        lambda x: F.array(F.concat(F.lit("<pre><code>"), x, F.lit("</code></pre>"))),
    )
    # A text without fences is one piece, which is also where every text starts.
    between = F.transform(pieces, _blocks)
    after = F.zip_with(code, F.slice(between, 2, F.size(between) - 1), lambda x, rest: F.concat(x, rest))
    return F.when(text.isNotNull(), F.array_join(F.concat(F.element_at(between, 1), F.flatten(after)), "\n"))
