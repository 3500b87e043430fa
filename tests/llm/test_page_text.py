import html
import random
import re

from fieldcatalog.llm.page_text import _marks, main_text, neighbours, page_lines, page_texts, page_texts_job, shared_lines
from fieldcatalog.sources.tables import read_table


def test_stored_pages(spark, sf_medium):
    pages = {r.page_id: r for r in read_table(spark, sf_medium, "pages").collect()}
    rows = page_texts_job(spark, sf_medium).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"(?s)<article>(.*?)</article>", pages[r.page_id].html)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text) and r.url == pages[r.page_id].url


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = rng.choices(range(4), k=rng.randrange(9)), rng.choices(range(4), k=rng.randrange(9))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)


def test_parts_around_the_text():
    # A page made up for the test.
    page = """<body class="header-fixed"><header><h1>Site</h1></header><div id='cookie-notice'>We use <b>cookies</b></div>
    <main><article class="post"><header><h1>A &amp; B</h1></header><p>One<br>two <i>th</i>ree &lt;4&gt;</p><form>Name <input name=x> ok</form>
    <aside>See also</aside><div class="ad slot">Buy</div><p>Last<script>if (a < b) "</p>"</script> line<section class="comments"><p>First!</p></section></article></main>
    <footer>&copy; 2020</footer></body>"""
    assert main_text(page, None) == "A & B\nOne two three <4>\nLast line"


def test_template_lines_without_markup(spark):
    page = lambda k: f"<div>Our site</div><div>Text number {k}</div><div>It has &eacute;</div><div>Home</div><div>All rights</div>"
    rows = [(k, f"http://a.org/{k}", page(k).replace("It has", f"It has {k}")) for k in range(5)] + [(9, None, None), (10, "http://b.org/", ""), (11, "x", "a < b &bogus; <"), (12, "http://a.org/x", "<nav>" * 3000 + "x")]
    pages = spark.createDataFrame([(*r, 1, 2) for r in rows], "page_id int, url string, html string, text int, mate int")
    found = {r.page_id: r.text for r in page_texts(pages).collect()}
    assert found == {**{k: f"Text number {k}\nIt has {k} é" for k in range(4)}, 4: page_alone(4), 9: "", 10: "", 11: "a < b &bogus; <", 12: ""}
    assert page_texts(pages.union(pages)).count() == 18 and page_texts(pages.limit(0)).count() == 0


def test_copies_are_no_neighbours(spark):
    # Made-up pages: one fetched again and again, twice with another time on it, and a host that has only copies.
    page = lambda k, time="": f"<div>Our site</div><div>Text number {k} {'goes on and on ' * 20}</div><div>Home{time}</div><div>All rights</div>"
    text = lambda k: f"Text number {k} {'goes on and on ' * 20}".strip()
    rows = [(k, f"http://a.org/a?copy={k}", page(1)) for k in range(4)] + [(4, "http://a.org/a", page(1, " 10:15")), (5, "http://a.org/a", page(1, " 10:16"))]
    rows += [(6, "http://a.org/b", page(2)), (7, "http://a.org/b", page(2)), (8, "http://b.org/", page(3)), (9, "http://b.org/?again", page(3))]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    alone = f"Our site\n{text(3)}\nHome\nAll rights"
    assert found == {**dict.fromkeys(range(4), text(1)), 4: f"{text(1)}\nHome 10:15", 5: f"{text(1)}\nHome 10:16", 6: f"{text(2)}\nHome", 7: f"{text(2)}\nHome", 8: alone, 9: alone}


def test_pages_with_an_article_are_compared(spark):
    # Made-up pages with an article, a menu that both have and a footer that differs.
    page = lambda k: f"<nav>Home</nav><article><p>Text number {k}</p><p>The same end</p></article><footer>Page {k}</footer>"
    pages = spark.createDataFrame([(k, f"http://a.org/{k}", page(k)) for k in (1, 2)], "page_id int, url string, html string")
    marks = spark.createDataFrame([(k, _marks(page_lines(page(k)))) for k in (1, 2)], "page_id int, marks array<long>")
    beside = {r.page_id: r.marks for r in neighbours(pages, marks).collect()}
    assert beside == {1: _marks(page_lines(page(2))), 2: _marks(page_lines(page(1)))}
    assert shared_lines(_marks(page_lines(page(1))), beside[1]) == {0}
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == {k: f"Text number {k}\nThe same end" for k in (1, 2)}


def page_alone(k):
    """The page before the empty one at the end of its host has nothing to compare with."""
    return f"Our site\nText number {k}\nIt has {k} é\nHome\nAll rights"
