"""Wrapper inference and extraction on small invented pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorebook.llm import html_extraction as he

# Invented pages, made up for this test.
FRAME = ('<html><head><title>x</title><script>var a="</p><p>no";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
         '<div class="side ad">Buy</div>{}<div id="comments"><p>First!</p></div><footer>&copy; us</footer></body></html>')


def test_article_text(spark):
    pages = [
        (1, "http://a.example/1", FRAME.format("<article><header><h1>T &amp; U</h1></header><p><b>One<br>two\n three<p>Fo<i>ur</i></article>")),
        (2, "http://a.example/2", FRAME.format("<article><p>Only</p><ul><li>i<li>j</ul><aside>no</aside></article>")),
        (3, "http://b.example/", "<body><div><p>No article tag</p></div><form>Name</form>"),
        (4, None, None), (5, None, ""), (6, "http://c.example", "plain &lt;text"), (7, None, "<p>unclosed <b"),
        (8, "http://a.example/2", "<p>" * 3000 + "deep"),
    ]
    df = spark.createDataFrame(pages, "page_id int, url string, html string").withColumn("host", F.lit(1))
    slots = {r.host: set(r.slots) for r in he.wrappers(df).collect()}
    text = lambda host, page: "\n".join(t for path, t in he.blocks(page) if path in slots[host])
    assert text("a.example", pages[0][2]) == "T & U\nOne two three\nFour"
    assert text("a.example", pages[1][2]) == "Only\ni\nj"
    assert text("b.example", pages[2][2]) == "No article tag"
    assert text("c.example", pages[5][2]) == "plain <text"
    assert text("", None) == ""


def test_pages_of_one_host_from_several_templates(spark, tmp_path):
    # Invented pages, made up for this test.
    pages = [
        (1, "http://a.example/1", "<body><p>Teaser</p><article><p>Story</p></article></body>"),
        (2, "http://a.example/2", "<body><nav>Menu</nav><div><p>Plain page</p></div></body>"),
        (3, None, "<main>Main part</main><p>Rest</p>"), (4, None, "<p>No url</p>"),
        (5, "http://a.example/5", "<aside><article>Elsewhere</article></aside><p>Own text</p>"),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    texts = {r.page_id: r.text for r in he.extract_pages(spark, str(tmp_path)).collect()}
    assert texts == {1: "Story", 2: "Plain page", 3: "Main part", 4: "No url", 5: "Own text"}


def test_only_whole_names_exclude_and_never_those_of_a_page_or_article():
    # An invented page, made up for this test.
    page = ('<html class="no-banner"><body class="has-sidebar sidebar"><div class="header">Site</div><main id="widget"><article class="post comments">'
            '<div class="post-header"><h1>Title</h1></div><div class="header">Subtitle</div><p data-id="ad">Text</p>'
            '<div class="wide share">Share</div><nav class="header">Menu</nav></article></main></body></html>')
    assert he.main_text(page, he.text_slots(he.shape(page))) == "Title\nSubtitle\nText"


def test_template_text_is_told_by_the_other_pages_of_a_host(spark, tmp_path):
    # Invented pages with class names that tell nothing, made up for this test.
    page = '<body><div class="q1"><ul><li>Start<li>Shop</ul></div><div class="q2"><p>Story {0}</p><p>{1}</p></div><div class="q3">We value your privacy</div></body>'
    pages = [(i, f"http://a.example/{i}", page.format(i, "Same ending" if i == 1 else f"End {i}")) for i in range(6)]
    pages += [(10, "http://b.example/", page.format("alone", "end")), (11, "http://b.example/2", "<p>Other</p>")]
    pages += [(20 + i, "http://c.example/", "<p>A copied page</p>") for i in range(4)]
    pages += [(30 + i, "http://d.example/", "<article>A copied article</article>") for i in range(4)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    texts = {r.page_id: r.text for r in he.extract_pages(spark, str(tmp_path)).collect()}
    assert [texts[i] for i in range(6)] == ["Story 0\nEnd 0", "Story 1\nSame ending", *(f"Story {i}\nEnd {i}" for i in range(2, 6))]
    assert texts[10] == "Start\nShop\nStory alone\nend\nWe value your privacy" and texts[11] == "Other"
    assert {texts[20 + i] for i in range(4)} == {"A copied page"} and {texts[30 + i] for i in range(4)} == {"A copied article"}


def test_compound_names_of_comments_and_site_frames():
    # An invented page, made up for this test.
    page = ('<div class="site-header">Site</div><div class="cookie-banner">Cookies</div><article class="no-comments"><div class="post-header">Title</div>'
            '<p>Text</p><div class="related-posts">More</div><ol class="comment-list"><li>First!</ol></article>')
    assert he.main_text(page, he.text_slots(he.shape(page))) == "Title\nText"


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert he.extract_pages(spark, str(tmp_path)).count() == 0


def test_alignment_makes_optional_and_repeated_parts():
    one, other = he.shape("<article><h1>a</h1><p>b</article>"), he.shape("<article><p>b<p>c<p>d</article>")
    wrapper = he.align(one, other)
    ((_, _, _, (heading, paragraphs)),) = wrapper
    assert heading[:3] == ["h1", True, False] and paragraphs[:3] == ["p", False, False] and paragraphs[3][0][2] is True or paragraphs[2]
    assert he.align(wrapper, one) == wrapper == he.align(wrapper, other)


def test_job_returns_every_page(spark, data_root):
    import os

    root = os.path.join(data_root, "odd")
    rows = he.extract_pages(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in rows)
