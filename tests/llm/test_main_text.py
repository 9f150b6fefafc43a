import random

from cinebias.llm.main_text import article, main_text, parse, subtrees, templates

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="page has-sidebar"><article><header><h1>A &amp; B</h1></header>
<p><b>One  two<br>three<p>Four&nbsp;&lt;five&gt; <i>s</i>ix</p><div class="ad-box">Buy</div><ul><li>x<li>y</ul><form>Name <input></form>
<section id="comments"><p>First!</p></section><footer>tags</footer></article></div><div class="cookieNotice">We use cookies</div><aside>more</aside><footer>&copy;"""


def test_article_without_furniture():
    assert article(parse(PAGE), set()) == "A & B\n\nOne two three\n\nFour <five> six\n\nx\n\ny"
    assert article(parse(None), set()) == article(parse("<p> "), set()) == ""
    assert article(parse("<div>" * 20000 + "deep"), set()) == "deep"
    assert article(parse("<p>a < b & c</p>tail"), set()) == "a < b & c\n\ntail"


def test_wrappers_of_the_article_stay():
    form = "<form id=aspnetForm><div class=menu>Home</div><label>Search</label><input><select><option>All</select>{}<button>Go</button></form>"
    assert article(parse(form.format("<article><p>Long story</p></article>")), set()) == "Long story"
    assert article(parse(form.format("<div><p>Long story</p></div>")), set()) == "Long story"
    comments = "<div id=comments>" + "<div class=comment><p>First!</p></div>" * 9 + "</div>"
    assert article(parse(f"<div class='content no-sidebar'><p>Long story</p><p>End</p>{comments}</div><div class=sidebar>More</div>"), set()) == "Long story\n\nEnd"
    assert article(parse("<div><p>Long story</p></div><form><p>Name</p></form>"), set()) == "Long story"


def test_site_template_goes_only_where_it_recurs(spark):
    body = "<div><p>Own text {0}</p><div><p>Read our magazine</p></div><p>Read our magazine</p></div>"
    rows = [(i, f"https://a.example/{i}", body.format(i), 1) for i in range(12)] + [(50 + i, f"https://b.example/{i}", body.format(i), 1) for i in range(3)]
    rows += [(90, None, body.format(90), 1), (91, "https://a.example/n", None, 1), (None, "x", "", None), (0, "https://a.example/0", body.format(0), 1)]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, host INT")
    got = sorted(((r.page_id, r.text) for r in main_text(pages).collect()), key=str)
    both = "\n\nRead our magazine\n\nRead our magazine"
    expected = [(i, f"Own text {i}") for i in range(12)] + [(0, "Own text 0")] + [(50 + i, f"Own text {i}{both}") for i in range(3)] + [(90, f"Own text 90{both}"), (91, ""), (None, "")]
    assert got == sorted(expected, key=str)
    assert main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    page = "<script>session = {0}</script><a href='?session={0}'></a><div><p>Read our magazine</p></div><article><p>{1}</p></article>"
    rows = [(i, f"https://a.example/story?session={i}", page.format(i, "Long story")) for i in range(30)]
    rows += [(100 + i, f"https://a.example/{i}", page.format(i, f"Story {i}")) for i in range(12)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()}
    assert got == {i: "Long story" for i in range(30)} | {100 + i: f"Story {i}" for i in range(12)}


def test_recurring_words_of_an_article_stay(spark):
    page = "<div><p>{2}</p></div><article><h2>Introduction</h2><p>Part {0} was <i>not</i> approved by council {0}.</p><h2>References</h2><p>None.</p></article>"
    loose = "<div><p>{2}</p></div><div><h2>Introduction</h2><p>Part {0} was <i>not</i> approved by council {0}.</p><h2>References</h2></div>"
    # A host with three layouts, each with a menu of its own.
    rows = [(i, f"https://{h}.example/{i}", html.format(i, h, f"Home News Sports {i % 3}")) for h, html in (("a", page), ("b", loose)) for i in range(36)]
    got = {(r.url[8], r.page_id): r.text for r in main_text(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()}
    text = "Introduction\n\nPart {0} was not approved by council {0}.\n\nReferences"
    assert got == {("a", i): text.format(i) + "\n\nNone." for i in range(36)} | {("b", i): text.format(i) for i in range(36)}


def test_template_counts_match_brute_force(spark):
    rng = random.Random(6)
    block = lambda i: rng.choice([f"<div><p>Block {i}</p></div>", f"<p>Block {i}</p>", f"<h2>Block {i}</h2>"])
    blocks = [block(i) for i in range(12)]
    pages = [(i, f"http://{rng.choice('ab')}.example/", f"<p>Own {i // 2}</p>" + "".join(rng.sample(blocks, rng.randrange(6)))) for i in range(120)]
    seen, sizes = {}, {}
    for _, url, html in pages:
        text = article(parse(html), set())
        sizes.setdefault(url[7], set()).add(text)
        for subtree, _ in subtrees(parse(html)):
            seen.setdefault((url[7] + ".example", subtree), set()).add(text)
    expected = {k for k, texts in seen.items() if len(texts) >= 10 and len(texts) >= 0.2 * len(sizes[k[0][0]])}
    got = templates(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"), min_share=0.2).collect()
    assert {tuple(r) for r in got} == expected and expected
