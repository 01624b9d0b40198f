"""Page text, url rules and nearest neighbours on small hand-made rows and brute force."""

import numpy as np

from pitchpulse.llm.html_text import extract_main_text, main_text
from pitchpulse.llm.nearest_neighbours import nearest_neighbours
from pitchpulse.llm.queries import URL_RULES
from pitchpulse.llm.url_filter import judge_urls

# A made-up page with everything that is not the article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<main><h1>A &amp; B</h1><p>First <b>bold</b> part<br>of   the text, long enough to count.</p>
<script>var t = "</p>";</script><p>Short.</p><aside>More</aside>
<form><input><label>Mail</label></form><div id="comments"><p>Nice one!</p></div></main>
<div class="sidebar">Links</div><footer>&copy; us</footer>"""


def test_main_text_leaves_out_everything_else():
    assert main_text(PAGE) == "A & B First bold part of the text, long enough to count. Short."
    plain = "<body><div><a href=1>x</a> <a href=2>y</a></div><div>" + \
        "<p>Some long paragraph of plain text without any marks at all.</p>" * 3 + "</div>"
    assert main_text(plain).count("Some long") == 3 and not main_text(plain).startswith("x")
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<nav><a>menu<article><p>never closed menu</article>") == "never closed menu"


def test_short_lists_and_cells_stay_without_an_article_element():
    long = "<p>Some long paragraph of plain text without any marks at all.</p>" * 3
    page = "<body><div><a href=1>x</a> <a href=2>y</a></div><div>" + long + \
        "<ul><li>one</li><li>two</li></ul><table><tr><td>3</td><td>4</td></tr></table>" + \
        "<div><b>five</b></div></div><div><a href=3>z</a></div></body>"
    assert main_text(page).endswith("at all. one two 3 4 five")
    assert main_text(page).startswith("Some long")


def test_articles_stay_whole_whatever_their_class():
    body = "<h1>Title</h1><p>One long paragraph about the matter at hand.</p>"
    text = "Title One long paragraph about the matter at hand."
    for name in ("post comments-open", "post has-sidebar", "ad"):
        assert main_text(f'<div>x</div><article class="{name}">{body}</article>') == text
    inside = '<div class="content-sidebar-wrap">' + body + "</div>"
    assert main_text(f"<article>{inside}</article><p>after</p>") == text
    kept = '<p class="notice-period">A</p><section id="related-work">B</section>'
    assert main_text(f"<article>{kept}</article>") == "A B"
    gone = '<div class="cookie-notice">A</div><div id="comment_12">B</div><p class="x ad">C</p>'
    assert main_text(f"<article>{gone}<p>D</p></article>") == "D"


def test_end_tags_that_html_leaves_out():
    assert main_text('<article><p class="ad">x<h2>A</h2><p class="ad">y<p>B</article>') == "A B"
    assert main_text('<article><ul><li class="share">x<li>A</ul>B</article>') == "A B"
    assert main_text('<article><table><tr><td class="ad">x<td>A<tr><td>B</table>') == "A B"
    nested = '<ul class="menu"><li><ul><li>x</ul><li>y</ul>'
    assert main_text(f"<article>{nested}A</article>") == "A"


def test_comments_and_teasers_are_not_the_article():
    long = "<p>Some long paragraph of plain text without any marks at all.</p>" * 3
    note = '<section id="comments"><article>Made-up comment</article></section>'
    assert "comment" not in main_text(f"<article>{long}{note}</article>")
    assert main_text(f"<div>{long}</div>{note}") == main_text(long)
    teaser = "<article><a href=1>More</a></article>"
    assert main_text(f"<main>{long}{teaser * 2}</main>").startswith("Some long")
    assert main_text(f"{teaser}<article>{long}<p>End</article>{teaser}") == main_text(long) + " End"


def test_ratios_find_the_article_among_plain_sections():
    long = "<div>Some long paragraph of plain text without any marks at all.</div>"
    links = "<div>" + "<a href=1>link</a> " * 9 + "</div>"
    page = f"<body>{links}<div><div>{long}<div>Short.</div>{long}</div></div>{links}</body>"
    once = "Some long paragraph of plain text without any marks at all."
    assert main_text(page) == f"{once} Short. {once}"


def test_long_pages_of_broken_markup_take_time_in_proportion():
    n = 100_000
    assert main_text("<article>" + "<div>" * n + "</p></b>" * n + "A") == "A"
    assert main_text("<article>" + "<b><div>" * n + "</b>" * n + "A") == "A"
    assert main_text("<div>a</div>" * n).count("a") == n


def test_pages_keep_their_columns(spark):
    df = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old")],
                               "page_id int, html string, text string")
    rows = {r["page_id"]: r for r in extract_main_text(df).collect()}
    assert rows[1]["n_chars"] == len(main_text(PAGE)) and rows[2]["text"] == ""


def test_url_rules(spark):
    urls = {"http://a.net/x": ("net/", "block"), "https://WWW.Example.NET/en/1?q#f":
            ("example.net/en/", "allow"), "http://example.com/de/": ("example.com/de/", "block"),
            "http://notexample.com/de/": (None, "allow"), "x://b.org/fr/a": ("org/fr/", "allow"),
            "http://a.net": (None, "allow"), "no url": (None, "allow"), "": (None, "allow"),
            None: (None, "allow"), "http://net/": ("net/", "block")}
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*urls, "http://a.net/x"])],
                               "page_id int, url string, host string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    rows = judge_urls(df, rules).collect()
    assert len(rows) == len(urls) + 1
    assert {r["url"]: (r["rule"], r["verdict"]) for r in rows} == urls
    host = {r["url"]: (r["host"], r["path"]) for r in rows}
    assert host["https://WWW.Example.NET/en/1?q#f"] == ("www.example.net", "/en/1")
    assert host[None] == host["no url"] == ("", "")
    assert {r["verdict"] for r in judge_urls(df, rules.limit(0)).collect()} == {"allow"}
    part = spark.createDataFrame([("a.net", "/xy", "allow"), ("a.net", "/x", "block")],
                                 "host string, path string, verdict string")
    found = {r["url"]: r["rule"] for r in judge_urls(df, part).collect()}
    assert found["http://a.net/x"] == "a.net/x"


def test_neighbours_against_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(1500, 24))
    points[100:160] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [])]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(df, df.where("vec_id % 100 = 0")).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 1500, 100))
    hits = 0
    for i, got in found.items():
        far = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(1500), far))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert found[100] == list(range(101, 111))
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_outlying_queries_get_all_their_neighbours(spark):
    points = np.random.default_rng(2).normal(size=(1500, 24))
    points[::100] *= np.linspace(2, 50, 15)[:, None]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                               "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(df, df.where("vec_id % 100 = 0")).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for i in range(0, 1500, 100):
        far = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        assert found[i] == np.argsort(far)[:10].tolist()


def test_repeated_vectors_count_once(spark):
    points = np.random.default_rng(3).normal(size=(40, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows + rows[7:8] * 13 + rows[:1] * 3,
                               "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, df.where("vec_id = 0")).orderBy("rank").collect()
    far = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    ids = [r["vec_id"] for r in found]
    assert [r["rank"] for r in found] == list(range(1, 11)) and len(set(ids)) == 10
    assert len(set(ids) & set(np.argsort(far)[1:11].tolist())) >= 9  # the search may miss one
    assert np.array_equal([r["score"] for r in found], np.sort(far[ids]))
