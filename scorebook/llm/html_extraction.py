"""Main text of web pages by wrappers inferred from the pages of each host.

Every page is read as a stream of tags and text.  The streams of one host are
aligned one after another into a wrapper, a regular expression without unions:
a mismatch makes a part optional, neighbours of equal shape become one repeated
group, and text becomes a slot.  Text that most pages of a host hold in the same
place belongs to its template and not to a slot.  Each page then gives the text
of the slots in its article region, or of all its slots outside of menus and the
like if it has no such region, as pages of one host may come from several
templates.  An article region keeps its text even if other pages repeat it, since
articles are copied too; so does a page that holds nothing but template text.

Defined results: null and empty html give an empty text; pages without a url or
host share one wrapper; text outside any tag counts as body text.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Collection, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from scorebook.llm.url_filter import host_of
from scorebook.sources.tables import read_table

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|textarea)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Tags that do not end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that a new tag of the same kind, or the end of what holds them, closes.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
NOT_ARTICLE_TAGS = set("head nav header footer aside form menu button select dialog iframe object svg".split())
#: Elements around a whole page or article; their names tell of its layout, as in ``<body class="sidebar">``.
WHOLE = set("html body main article".split())
NOT_ARTICLE_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice menu nav navbar navigation"
    " breadcrumb breadcrumbs header footer sidebar aside comment comments replies related share social newsletter"
    " subscribe signup popup modal widget".split()
)

#: First parts of names like ``comment-list`` and ``cookie_banner``, and whole names of a site's own frame.
NOT_ARTICLE_PARTS = set(
    "comment comments cookie cookies consent sidebar related newsletter breadcrumb breadcrumbs navbar advert popup modal".split()
)
SITE_NAMES = {f"{a}{b}{c}" for a in ("site", "global", "top") for b in "-_" for c in ("header", "footer", "nav", "menu", "navigation")}
#: Pages of a host from which text can count as its template.
TEMPLATE_PAGES = 3

Shape = list  # [name, optional, repeated, children]; a slot for text is named "#"


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """The text blocks of a page in order, each with the path of the elements around it."""
    page, open_tags, text, at = page or "", [], [], 0
    for token in [*_TOKEN.finditer(page), None]:
        text.append(page[at : token.start() if token else None])
        if token is None or (token[3] and token[3].lower() not in INLINE):
            if block := " ".join(html.unescape("".join(text)).split()):
                yield "/".join(name for _, name in open_tags), block
            text = []
        if token is None:
            return
        at, tag = token.end(), (token[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE or tag in VOID:
            continue
        if token[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            del open_tags[len(open_tags) if depth is None else depth :]
            continue
        while open_tags and open_tags[-1][0] in SELF_CLOSING.get(tag, "p").split():
            open_tags.pop()
        open_tags.append((tag, _marked(tag, token[4])))


def _marked(tag: str, attributes: str) -> str:
    """The tag, with ``^`` behind it for a header and ``!`` for what else is not part of an article."""
    names = set() if tag in WHOLE else {n for m in _NAMES.finditer(attributes) for n in " ".join(filter(None, m.groups())).lower().split()}
    names = {n for n in names if n in NOT_ARTICLE_NAMES | SITE_NAMES or re.split("[-_]", n)[0] in NOT_ARTICLE_PARTS}
    if tag == "header" or names == {"header"} and tag not in NOT_ARTICLE_TAGS:
        return f"{tag}^"
    return f"{tag}!" if names or tag in NOT_ARTICLE_TAGS else tag


def shape(page: str | None) -> list[Shape]:
    """The wrapper of a single page."""
    top: list[Shape] = []
    for path, _ in blocks(page):
        level = top
        for name in path.split("/") if path else ():
            if not level or level[-1][0] != name:
                level.append([name, False, False, []])
            level = level[-1][3]
        level.append(["#", False, False, []])
    return fold(top)


def fold(parts: list[Shape]) -> list[Shape]:
    """Turn neighbours of equal name into one repeated group that fits each of them."""
    out: list[Shape] = []
    for name, optional, repeated, inner in parts:
        inner = fold(inner)
        if out and out[-1][0] == name:
            last = out[-1]
            out[-1] = [name, last[1] and optional, True, align(last[3], inner)]
        else:
            out.append([name, optional, repeated, inner])
    return out


def align(one: list[Shape], other: list[Shape]) -> list[Shape]:
    """The smallest extension of one wrapper that also fits the other; what only one has becomes optional."""
    if one == other:
        return one
    best = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i in range(len(one) - 1, -1, -1):
        for j in range(len(other) - 1, -1, -1):
            same = best[i + 1][j + 1] + 1 if one[i][0] == other[j][0] else 0
            best[i][j] = max(same, best[i + 1][j], best[i][j + 1])
    i = j = 0
    out: list[Shape] = []
    while i < len(one) or j < len(other):
        if i < len(one) and j < len(other) and one[i][0] == other[j][0] and best[i][j] == best[i + 1][j + 1] + 1:
            (name, a, b, inner), (_, c, d, more) = one[i], other[j]
            out.append([name, a or c, b or d, align(inner, more)])
            i, j = i + 1, j + 1
        elif j == len(other) or i < len(one) and best[i + 1][j] >= best[i][j + 1]:
            out.append([one[i][0], True, *one[i][2:]])
            i += 1
        else:
            out.append([other[j][0], True, *other[j][2:]])
            j += 1
    return fold(out)


def text_slots(wrapper: list[Shape]) -> list[str]:
    """Paths of the text slots that can belong to an article, inside ``article`` or ``main`` and elsewhere."""
    slots: set[str] = set()

    def walk(parts: list[Shape], path: list[str]) -> None:
        for name, _, _, inner in parts:
            if name != "#":
                walk(inner, [*path, name])
            elif not _excluded(path, _region(path)):
                slots.add("/".join(path))

    walk(wrapper, [])
    return sorted(slots)


def main_text(page: str | None, slots: Collection[str], template: Collection[int] = ()) -> str:
    """The text in the slots inside ``article`` or ``main`` if the page fills any of them, else in its other slots
    but for template text, given by its marks."""
    found = [(path, text) for path, text in blocks(page) if path in slots]
    inside = [text for path, text in found if _region(path.split("/")) is not None]
    own = [text for path, text in found if not template or _mark(path, text) not in template]
    return "\n".join(inside or own or [text for _, text in found])


def _mark(path: str, text: str) -> int:
    """A fingerprint of a text and its place."""
    return int.from_bytes(blake2b(f"{path}\0{text}".encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def outer_marks(page: str | None) -> list[int]:
    """Marks of the distinct texts of a page that has no article region; none for other pages."""
    found = [(path, path.split("/"), text) for path, text in blocks(page)]
    if any(_region(parts) is not None and not _excluded(parts, _region(parts)) for _, parts, _ in found):
        return []
    return sorted({_mark(path, text) for path, parts, text in found if not _excluded(parts)})


def _region(path: list[str]) -> int | None:
    """Where in a path the article region begins."""
    return next((i for i, name in enumerate(path) if name in ("article", "main")), None)


def _excluded(path: list[str], region: int | None = None) -> bool:
    """A page's header is not part of the article, but an article's own header is."""
    return any(n.endswith("!") or n.endswith("^") and (region is None or i < region) for i, n in enumerate(path))


@F.pandas_udf(StringType())
def _shape_of(pages: pd.Series) -> pd.Series:
    return pd.Series([json.dumps(shape(p)) for p in pages], dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def _marks_of(pages: pd.Series) -> pd.Series:
    return pd.Series([outer_marks(p) for p in pages], dtype=object)


@F.pandas_udf(StringType())
def _text_of(pages: pd.Series, slots: pd.Series, templates: pd.Series) -> pd.Series:
    sets = ([frozenset(s) if s is not None else frozenset() for s in column] for column in (slots, templates))
    return pd.Series([main_text(p, *s) for p, *s in zip(pages, *sets)], dtype=object)


def _aligned(shapes: pd.Series) -> str:
    wrapper = None
    for s in sorted(shapes):
        wrapper = json.loads(s) if wrapper is None else align(wrapper, json.loads(s))
    return json.dumps(wrapper)


def wrappers(pages: DataFrame, url: str = "url", page: str = "html", parts: int = 64) -> DataFrame:
    """One wrapper for each host, from all its pages: ``host``, ``slots``.

    Pages of equal shape count once; the shapes of a host are aligned in
    ``parts`` groups first, so that no task reads a large host alone.
    """

    def aligned(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows.host.iloc[0]], "shape": [_aligned(rows["shape"])]})

    @F.pandas_udf(ArrayType(StringType()))
    def slots(shapes: pd.Series) -> pd.Series:
        return pd.Series([text_slots(json.loads(s)) for s in shapes])

    shapes = pages.select(host_of(F.col(url)).alias("host"), _shape_of(page).alias("shape")).distinct()
    partial = shapes.groupBy("host", F.pmod(F.xxhash64("shape"), F.lit(parts))).applyInPandas(aligned, "host string, shape string")
    return partial.groupBy("host").applyInPandas(aligned, "host string, shape string").select("host", slots("shape").alias("slots"))


def templates(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host`` and ``template``, the marks of texts that more than half of its pages without an article region share.

    A host has fewer than twice as many such texts as an average page, so its
    list is short however many pages it has.
    """
    marked = pages.select(host_of(F.col(url)).alias("host"), _marks_of(page).alias("marks")).where(F.size("marks") > 0)
    # A null stands for the page itself, so one aggregate counts pages and texts.
    counts = marked.select("host", F.explode(F.concat("marks", F.array(F.lit(None).cast("long")))).alias("mark")).groupBy("host", "mark").count()
    n_pages = counts.where("mark is null").select("host", F.col("count").alias("n_pages")).where(F.col("n_pages") >= TEMPLATE_PAGES)
    shared = counts.where("mark is not null").join(n_pages, "host").where(F.col("count") * 2 > F.col("n_pages"))
    return shared.groupBy("host").agg(F.collect_list("mark").alias("template"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    found = pages.withColumn("host", host_of(F.col("url"))).join(wrappers(pages).join(templates(pages), "host", "left"), "host", "left")
    text = found.select("page_id", "url", _text_of("html", "slots", "template").alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))
