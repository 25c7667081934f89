"""Main text of pages that the test builds, with and without an article element."""

from storepulse.llm.main_text import align, main_texts, parse

AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/x">menu {n}</a></ul></nav><div class="cookie notice">We use cookies</div>{main}
<aside>side {n}</aside><div id="comments"><p>reader {n}</p></div><form><p>search</p></form><footer>&copy; foot {n}</footer></body></html>"""


def test_pages(spark):
    main = {
        1: ("<article><header><h1>Head &amp; more</h1><p>by me</p></header><p><b>One\n two<br>three<p>Four&nbsp;five<div class='ad'>buy</div>tail</article>", "Head & more\nOne two three\nFour five\ntail"),
        2: ("<article><h1>B</h1><ul><li>x<li>y</ul><!-- > no --><p>3 &lt; 4</article>", "B\nx\ny\n3 < 4"),
        3: ("<article></article>", ""),
    }
    plain = {n: (f"<div class=page><div class=tool>Print this</div><div class=body><h2>H{n}</h2><p>{'text %d ' % n * 30}</div></div>", f"H{n}\n{('text %d ' % n * 30).strip()}") for n in (11, 12, 13)}
    rows = [(n, "http://a.example/1", AROUND.format(n=n, main=x[0])) for n, x in main.items()]
    rows += [(n, "https://b.example:80/x?y", AROUND.format(n=n, main=x[0])) for n, x in plain.items()]
    want = {n: x[1] for n, x in (main | plain).items()}
    rows += [(20, None, None), (21, "no url", ""), (22, "http://a.example/2", "<article><p>cut <b>off</b> he<"), (23, "http://c.example", "only text"),
             (24, "http://a.example/3", "<article>" + "<p>long</p>" * 30000 + "</article><foo")]
    want |= {20: "", 21: "", 22: "cut off he<", 23: "only text", 24: "\n".join(["long"] * 30000)}
    pages = spark.createDataFrame(rows + [rows[0]], "page_id long, url string, html string").selectExpr("*", "'clash' AS text")
    got = main_texts(pages).collect()
    assert len(got) == len(rows) + 1
    assert {r.page_id: r.text for r in got} == want
    assert main_texts(pages.limit(0)).collect() == []


def test_alignment_is_the_largest():
    left, right = (parse(x) for x in ("<div><p>a</p><ul><li>b</ul><p>c</p></div>", "<div><ul><li>b<li>d</ul><p>c</p></div>"))
    assert align(left, right)[0] == 5  # root, div, ul, li and the last p


def test_long_lists_are_aligned_like_short_ones():
    for n in (5, 700):
        # Every fourth text is shared, one place later on the right.
        left = parse("<div>" + "".join(f"<p>{'same' if i % 4 == 0 else 'left'} {i}</p>" for i in range(n)) + "</div>")
        right = parse("<div><p>new</p>" + "".join(f"<p>{'same' if i % 4 == 0 else 'right'} {i}</p>" for i in range(n)) + "</div>")
        size, pairs = align(left, right)
        assert size == len(pairs) == n + 2
        assert sum(a.parts == b.parts for a, b in pairs) == (n + 3) // 4


def test_names_made_from_titles_stay(spark):
    parts = ['<h2 id="related-work">Related</h2>', '<section id="social-history"><p>History</p></section>', '<h2 id="share-prices">Prices</h2>',
             '<p class="notice">Notice</p>', '<div class="ad">buy</div>', '<div id="comments">reader</div>']
    rows = [(1, "http://a.example", "<article>" + "".join(parts) + "</article>"), (2, "http://b.example", "<div>" + "".join(parts[:3]) + "</div>")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Related\nHistory\nPrices\nNotice", 2: "Related\nHistory\nPrices"}


def test_template_text_between_heading_and_paragraphs(spark):
    page = "<body><div class=page><h1>Title {n}</h1><div class=tool>Print this</div><p>{text}</p><p>{also}</p></div></body>"
    rows = [(n, f"http://a.example/{n}", page.format(n=n, text=f"story {n} " * 9, also="same in two" if n < 3 else f"end {n}")) for n in range(1, 9)]
    got = {r.page_id: r.text.split("\n") for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: [f"Title {n}", ("story %d " % n * 9).strip(), "same in two" if n < 3 else f"end {n}"] for n in range(1, 9)}


def test_each_layout_of_a_host_is_learned(spark):
    stub = "<div class=error><p>Gone</p></div>"
    post = "<div class=top>Our site</div><div class=post><h1>Post {n}</h1><div>Read more</div><p>{text}</p></div>"
    item = "<div class=shop><div>Buy now</div><div class=item><h2>Item {n}</h2><div>In stock</div><p>{text}</p></div></div>"
    rows = [(n, "http://a.example", stub) for n in range(6)]
    rows += [(n, "http://a.example", (post if n % 2 else item).format(n=n, text=f"words {n} " * 20)) for n in range(10, 20)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: "Gone" for n in range(6)} | {n: f"{'Post' if n % 2 else 'Item'} {n}\n" + ("words %d " % n * 20).strip() for n in range(10, 20)}


def test_deep_nesting_and_stray_quotes_keep_the_text(spark):
    """The pages are deliberately broken."""
    deep = "<article>" + "".join(f"<font size=2>word{i} " for i in range(5000)) + "</article>"
    quotes = "<article><p title=it's>One.</p><p class=\"a\"\">Two.</p><p title='a > b' lang=en>Three.</p><p title=\"x>Four.</p></article>"
    pages = [(1, "http://a.example/1", deep), (2, "http://b.example/1", quotes), (3, "http://a.example/2", deep.replace("word7 ", "other "))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_texts(table).collect()}
    assert got[1].split() == [f"word{i}" for i in range(5000)]
    assert got[2].split("\n") == ["One.", "Two.", "Three.", "Four."]
    assert "other" in got[3]
