"""URL parts and rules against a plain reading of them, and mined rules on made-up hosts."""

from keyedflow.llm import urls


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:cut], rest[cut:]
    path = rest[:min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), path


def decided(host, path):
    fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else None


URLS = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?y#z", "http://a.example.net/en", "http://net/", "http://net",
        "http://x.net/de/", "http://anet/x", "http://b.example.com/de/1", "http://example.com/DE/1", "http://É.org/fr/9", "http://x.org?fr/",
        "http://x.org#/fr/", "http://u@x.org:80/fr/", "a://b://c.net/", "http://x.net/a\nb?c", "http://example.org/fr/../en/"]


def test_parts_and_given_rules(spark, tables):
    rows = [(i, u, "h") for i, u in enumerate(URLS)] + [(0, None, "h"), (None, URLS[4], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = urls.page_verdicts(spark, tables(pages=pages)).collect()
    assert len(got) == len(rows)
    for r in got:
        url = URLS[4] if r.page_id is None else URLS[r.page_id]
        assert (r.host, r.path) == parts(url)
        rule = decided(r.host, r.path)
        assert r.rule == (rule and rule[0])
        assert r.verdict in ("allow", "block") and (not rule or r.verdict == rule[1])
    assert urls.page_verdicts(spark, tables(pages=pages.limit(0))).count() == 0


def test_a_mined_combination_judges_other_hosts(spark):
    # made up: "win" hosts with a "bonus" folder are blocked wherever a rule decides
    rows = [(f"http://win.a{i}.bad/bonus/{i}",) for i in range(40)] + [(f"http://win.a{i}.good/news/{i}",) for i in range(40)]
    rows += [(f"http://shop.a{i}.good/bonus/{i}",) for i in range(40)]
    other = [("http://win.new.site/bonus/1",), ("http://win.new.site/news/1",), ("http://unknown.site",)]
    rules = [("bad", "/", "block"), ("good", "/", "allow")]
    got = {r.url: r.verdict for r in urls.filter_urls(spark.createDataFrame(rows + other, "url string"), rules).collect()}
    assert [got[u] for u, in other] == ["block", "allow", "allow"]


def test_deeper_folders_and_query_names_are_learned(spark):
    # made up: a "bonus" folder below others, or a "promo" name in the query, is blocked wherever a rule decides
    rows = [(f"http://a{i}.bad/x/y/bonus/{i}",) for i in range(40)] + [(f"http://a{i}.good/x/y/news/{i}",) for i in range(40)]
    rows += [(f"http://a{i}.bad/z?id={i}&promo=1#top",) for i in range(40)] + [(f"http://a{i}.good/z?id={i}#promo",) for i in range(40)]
    other = {"http://new.site/x/y/bonus/1": "block", "http://new.site/x/y/news/1": "allow",
             "http://new.site/z?promo=2&id=7": "block", "http://new.site/z?id=7": "allow"}
    pages = spark.createDataFrame(rows + [(u,) for u in other], "url string")
    got = {r.url: r.verdict for r in urls.filter_urls(pages, [("bad", "/", "block"), ("good", "/", "allow")]).collect()}
    assert {u: got[u] for u in other} == other


def test_a_host_known_by_one_folder_is_not_blocked_whole(spark):
    pages = [f"http://example.{end}/{folder}/{i}" for end in ("com", "org") for folder in ("de", "fr", "es") for i in range(20)]
    rules = [("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    got = urls.filter_urls(spark.createDataFrame([(u,) for u in pages], "url string"), rules).collect()
    assert {r.url for r in got if r.verdict == "block"} == {u for u in pages if "example.com/de/" in u}


def test_parts_of_a_surer_rule_are_dropped(spark):
    labelled = spark.createDataFrame([(["a", "b"], "block")] * 9 + [(["b"], "allow")] * 3, "tokens array<string>, verdict string")
    got = sorted((r.needs, r.verdict) for r in urls.mine(labelled, 0.1, 0.9).collect())
    assert got == [(["a"], "block")]
