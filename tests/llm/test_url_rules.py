import random

from cinebias.llm.url_rules import RULES, judge, page_links

SCHEMA = "page_id LONG, url STRING, html STRING, host STRING, verdict STRING"
RULE_SCHEMA = "host STRING, path STRING, verdict STRING"


def parts(url):
    _, found, rest = (url or "").partition("://")
    host = rest
    for mark in "/?#":
        host = host.split(mark)[0]
    return host.lower(), rest[len(host):].split("?")[0].split("#")[0]


def rule_for(url, rules):
    host, path = parts(url)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def brute(rows, links, rules):
    group = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        group |= dict.fromkeys(joined, joined)
    out = []
    for page, url, *_ in rows:
        rule, verdict = rule_for(url, rules)
        others = {rule_for(u, rules)[1] for u in group.get(url, ())}
        out.append((page, *parts(url), rule, verdict or ("allow" if "allow" in others or "block" not in others else "block")))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    urls = [f"http://{s}example.{t}/{p}{i}" for s in ("", "a.", "b.a.") for t in ("net", "com", "org", "eu") for p in ("en/", "de/", "fr/", "") for i in range(3)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(40)]
    rows = [(i, u, None, "x", "y") for i, u in enumerate(urls)]
    rows += [(900, None, "<p>", None, None), (901, "", "", "", ""), (902, "no scheme/en/", None, None, None), (None, urls[0], None, None, None), (903, "HTTP://Example.NET/EN/?x=/en/", None, None, None),
             (904, "http://example.net", None, None, None), (905, "http://notexample.com/de/", None, None, None)]
    got = judge(spark.createDataFrame(rows + rows[:3], SCHEMA), spark.createDataFrame(RULES, RULE_SCHEMA), spark.createDataFrame(links, "source STRING, target STRING"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute(rows + rows[:3], links, RULES), key=str)


def test_links_of_pages(spark):
    # Made-up pages: each names another address of itself.
    rows = [(1, "http://a.eu/x/y?z=1#t", "<LINK href='/canon?a=1&amp;b=2' rel='alternate Canonical'>"),
            (2, "http://a.eu/x/y", '<meta http-equiv="Refresh" content="0; URL=\'next.html\'">'),
            (3, "http://a.eu", '<meta content="5;url=//b.eu/q" http-equiv=refresh>'),
            (4, "http://a.eu/4", "<!-- <link rel=canonical href=http://b.eu/> --><script>'<link rel=canonical href=/s>'</script>"),
            (5, "http://a.eu/5", "<link rel=stylesheet href=/s.css><meta http-equiv=refresh content=30><link rel=canonical>"),
            (6, None, "<link rel=canonical href=http://b.eu/>"), (7, "http://a.eu/7", None)]
    got = page_links(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING"))
    assert sorted(map(tuple, got.collect())) == [("http://a.eu", "http://b.eu/q"), ("http://a.eu/x/y", "http://a.eu/x/next.html"), ("http://a.eu/x/y?z=1#t", "http://a.eu/canon?a=1&b=2")]


def test_block_reaches_other_addresses_unless_allowed(spark):
    page = lambda i, url, to="": (i, url, f"<link rel=canonical href='{to}'>" if to else None, None, None)
    rows = [page(1, "http://mirror.eu/1", "http://bad.net/1"), page(2, "http://old.eu/1", "http://mirror.eu/1"), page(3, "http://fine.eu/"),
            page(4, "http://mirror.eu/2", "http://bad.net/2"), page(5, "http://mirror.eu/2#part", "http://www.example.net/en/2")]
    got = judge(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(RULES, RULE_SCHEMA))
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_long_rules_and_empty_tables(spark):
    long = "/" + "x" * 5000
    pages = spark.createDataFrame([(1, f"http://a.eu{long}/page", None, None, None), (2, "http://a.eu/x", None, None, None)], SCHEMA)
    rules = spark.createDataFrame([("a.eu", long, "block"), ("eu", "/", "allow"), ("a.eu", long, "allow"), (None, None, None), ("a.eu", long + "/", "block")], RULE_SCHEMA)
    assert sorted((r.page_id, len(r.rule), r.verdict) for r in judge(pages, rules).collect()) == [(1, 5006, "block"), (2, 3, "allow")]
    assert {r.verdict for r in judge(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge(pages.limit(0), rules).count() == 0
