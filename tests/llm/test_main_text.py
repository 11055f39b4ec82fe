"""Article text of built pages, and of the pages table against its own markup."""

from __future__ import annotations

import html
import os
import re

from microtab.llm import main_text

# Pages made up for the test.
SHELL = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page-7"><header><p>Site name</p></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies. %s</div><div class="post n12"><h1>Head &amp; line</h1>%s
<div class="comments"><p>First!</p></div><form><p>Write to us</p></form></div><div id="sidebar"><p>More</p></div><footer>End</footer></body></html>"""


def test_built_pages(spark):
    rows = [(i, "https://a.example/x", SHELL % ("Really. " * 9, f"<p>Text {i}\n of <b>the</b>&nbsp;page<br>goes on<script>'</div>'</script><p>Second")) for i in range(4)]
    rows += [(10, "https://a.example/y", SHELL % ("", "")), (11, None, None), (12, "no url", ""), (13, "http://[bad", "<p>a < b &lt; c<!-- x --> d"), (14, None, "plain"),
             (15, "https://b.example", "<nav>menu</nav>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[2] == "Head & line\nText 2 of the page goes on\nSecond"
    assert got[10] == "Head & line" and got[11] == got[12] == got[15] == "" and got[13] == "a < b < c d" and got[14] == "plain"


def test_layout_words_do_not_hide_the_article(spark):
    # Pages made up for the test.
    text, thread = "<h1>Head</h1><p>" + "Long text. " * 20 + "</p>", "<p>I agree. </p>" * 30
    around = ['<div class="content no-sidebar">%s</div>', '<main class="has-sidebar">%s</main>', '<article class="post comments-open">%s</article>',
              '<div class="sidebar-right">%s<div class="sidebar">More</div></div>', '<article class="share">%s</article>', '<div class="post">%s</div>']
    rows = [(i, f"https://{i}.example", f'<body>{a % text}<div id="comments">{thread if i != 3 else "Nice"}</div><div class="ad">Buy</div></body>') for i, a in enumerate(around)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(len(rows)), "Head\n" + ("Long text. " * 20).strip())


def test_all_parts_of_an_article(spark):
    # Pages made up for the test.
    long, short = "Long text %d. " * 20, "Short text %d. " * 11
    shapes = {
        "header": "<article><header><h1>Head %d</h1></header><div class='entry-content'><p>" + long + "</div></article>",
        "sections": "<div class='post'><section class='a'>" + long + "</section><section class='b'>" + short + "</section></div>",
        "main": "<main><h1>Head %d</h1><div class='text'>" + long + "</div></main>",
        "beside": "<h1>Head %d</h1><div class='text'>" + long + "</div>",
    }
    rows = [(f"{name} {i}", f"https://{name}.example/{i}", f"<body><div class='logo'>The site of all news</div>{shape.replace('%d', str(i))}<div class='legal'>All rights reserved</div>")
            for name, shape in shapes.items() for i in range(3)]
    items = "".join(f"<li>Item {i} of the list</li>" for i in range(20))
    rows += [("list", "https://two.example/1", f"<body><div class='post'><p>Things</p><ul>{items}</ul></div>"),
             ("prose", "https://two.example/2", f"<body><div class='post'><p>{long.replace('%d', '1')}</p><ul><li>One more</ul></div>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    for i in range(3):
        first, second = (t.replace("%d", str(i)).strip() for t in (long, short))
        assert got[f"sections {i}"] == f"{first}\n{second}"
        assert got[f"header {i}"] == got[f"main {i}"] == got[f"beside {i}"] == f"Head {i}\n{first}"
    assert got["prose"] == long.replace("%d", "1").strip() + "\nOne more" and got["list"].startswith("Things\nItem 0")


def test_recurring_text_on_few_pages_of_a_large_host(spark):
    # Pages made up for the test: two of 300 share a box whose name tells nothing, one has a box of its own.
    boxes = {7: "<div class='x'>Prices from the fair</div>", 8: "<div class='x'>Prices from the fair</div>", 9: "<div class='y'>Only here</div>"}
    rows = [(i if i != 8 else None, "https://big.example", f"<body><div class='text'><p>{f'Long text {i}. ' * 20}</p></div>{boxes.get(i, '')}</body>") for i in range(300)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert len(got) == 300
    for i in range(300):
        assert got[i if i != 8 else None] == f"Long text {i}. ".strip() + f" Long text {i}." * 19 + ("\nOnly here" if i == 9 else "")


def test_self_closing_drawings_and_page_wide_forms():
    # Pages made up for the test.
    def text(page):
        return [b.text for b in main_text.blocks_of(page)]

    assert text("<body><p>One <svg/> two</p><p>three <svg class='x' />four <svg><text>no</text></svg></p>") == ["One two", "three four"]
    article = "<h1>Head</h1><p>One.</p><p>Two.</p><p>Three.</p>"
    assert text(f"<body><form id='page'><header>Site</header><article>{article}</article></form>") == ["Head", "One.", "Two.", "Three."]
    assert text(f"<body><form id='page'><div>{article}</div></form>") == ["Head", "One.", "Two.", "Three."]
    assert text(f"<body><div>{article}</div><form><p>Your name<p>Your letter</form>") == ["Head", "One.", "Two.", "Three."]
    assert text("<body><form><p>Name</p><p>Password</p></form>") == []


def test_pages_table(spark, medium_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    for r in main_text.main_text_report(spark, medium_dir).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in re.split("</?(?:p|h1|li|ul)>", article))
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_odd_and_empty_tables(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "odd")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    assert main_text.main_text_report(spark, folder).where("text IS NOT NULL").count() == pages.count()
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
