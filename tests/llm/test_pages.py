"""URL filters, page text and web archives on small made-up pages."""

from __future__ import annotations

import random
import re

import pytest

from eventmart.llm import page_text, url_filter, web_archive
from eventmart.session import new_run_dir

PAGES = "page_id long, url string, html string, host string, path string, page long, key string"


def pages(spark, rows):
    return spark.createDataFrame([(*row, None, None, None, None) for row in rows], PAGES)


def judged(url: str | None, rules: dict[str, str]) -> tuple:
    found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    if not found:
        return "", "", None, "allow"
    host, path = found[1].lower(), found[2]
    best = None
    for rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path)
        if fits and (best is None or (len(rule), len(rule_host)) > (len(best), best.index("/"))):
            best = rule
    return host, path, best, rules.get(best, "allow")


def test_cascade_judges_like_plain_matching(spark):
    draw = random.Random(9)
    urls = [f"{draw.choice(['http', 'HTTPS'])}://{draw.choice(['a.', 'B.', ''])}h{draw.randrange(60)}.{draw.choice(['org', 'net'])}"
            f"{draw.choice(['', '/', '/en/', '/en/x', '/de'])}{draw.choice(['', '?q=/', '#f'])}" for _ in range(600)] + [None, "", "no", "x://", "http://?"]
    rules = {f"{draw.choice(['a.', ''])}h{draw.randrange(60)}.org{draw.choice(['/', '/en/', '/de'])}": draw.choice(["allow", "block"]) for _ in range(150)}
    rules["net/"] = "block"
    frame = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    got = url_filter.judge_urls(pages(spark, [(i, u, None) for i, u in enumerate(urls)]), frame).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: judged(u, rules) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages(spark, [(1, "http://a/", None)]), frame.limit(0)).first().verdict == "allow"


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_cascade_is_exact_with_filters_of_any_size(spark, monkeypatch, bits):
    monkeypatch.setattr(url_filter, "MOST_BITS", max(bits, 1024))
    keys = spark.range(3000).selectExpr("xxhash64(id) AS hash", "id")
    cascade = url_filter.build_cascade(keys.where("id < 700").select("hash"), keys.where("id >= 700").select("hash"))
    import numpy as np
    rows = keys.collect()
    assert cascade.lists(np.array([r.hash for r in rows]).view(np.uint64)).tolist() == [r.id < 700 for r in rows]


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(10)
    for _ in range(200):
        a, b = ([draw.randrange(6) for _ in range(draw.randrange(10))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(page_text.common_lines(a, b)) == best[-1][-1]


def test_main_text_by_markup_and_by_neighbours(spark):
    marked = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li>Home</li></ul></nav><div class="ad">Buy'
              '</div><article><h1>Caf&eacute; &amp\n news</h1><p><b>One<br><p>two  three</p><div class="comments">me too</div></article><footer>&copy;</footer>')
    rows = [(i, f"http://a.org/x/{i}", f"<div>Site</div><div>Menu &lt;1></div><p>Story {i}<p>More {i * i}<div>all rights</div>") for i in range(40)]
    rows += [(100, "http://b.org/", marked), (101, None, "<p>x"), (102, "http://c/", None), (103, "http://c/", ""), (104, "u", "plain"), (104, "u", "plain")]
    got = sorted((r.page_id, r.text) for r in page_text.main_text(pages(spark, rows).repartition(7)).collect())
    assert got == sorted([(i, f"Story {i}\nMore {i * i}") for i in range(40)]
                         + [(100, "Café & news\nOne\ntwo three"), (101, "x"), (102, ""), (103, ""), (104, "plain"), (104, "plain")])
    assert page_text.main_text(pages(spark, rows).limit(0)).count() == 0


def test_what_marked_articles_share_goes_unless_it_is_text(spark):
    page = "<article><h1>News</h1><div>Follow us</div><p>Shared words<p>Story {}</article>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(9)]
    rows += [(10 + i, f"http://a.org/{i}b", f"<div>Site</div>Plain {i}") for i in range(9)]
    rows += [(20, "http://b.org/", page.format(20))] + [(30 + i, f"http://c.org/{i}", f"<article><div>Words</div><div>Story {i}</article>") for i in range(3)]
    got = {r.page_id: r.text for r in page_text.main_text(pages(spark, rows)).collect()}
    want = {i: f"News\nShared words\nStory {i}" for i in range(9)} | {10 + i: f"Plain {i}" for i in range(9)}
    assert got == want | {20: "News\nFollow us\nShared words\nStory 20"} | {30 + i: f"Words\nStory {i}" for i in range(3)}


def test_titles_as_ids_do_not_hide_article_text():
    page = ('<article><section id="related-work"><h2 id="search-methods">Search methods</h2><p class="notice-of-law">Law</p></section>'
            '<section id="search"><h2 id="search">Search</h2><div class="section" id="comments"><p id="notice">Found</div></section>'
            '<div class="ad-slot-2">Buy</div><ul class="share_buttons"><li>Send</ul><div id="comments">Me too</div><div role="search">Go</div></article>')
    assert page_text.page_lines(page) == (["Search methods", "Law", "Search", "Found"], True)
    assert page_text.page_lines('<h2 id="search">Search</h2><div id="sidebar">Menu</div>') == (["Search"], False)


@pytest.mark.parametrize("html, lines", [
    ('<article><p class="notice">Note<p>Story</p><p>More</p></article>', ["Story", "More"]),
    ('<article><div><p class="notice">Note</div>Story<h2>Title</h2></article>', ["Story", "Title"]),
    ('<article><ul><li class="ad">Buy<ul><li>now</ul><li>One<li>Two</ul><p>Story</article>', ["One", "Two", "Story"]),
    ('<article><ul><li>One<li class="ad">Buy</ul>Story</article>', ["One", "Story"]),
    ('<article><table><tr><td class="ad">Buy<td>One<tr><td>Two</table>Story</article>', ["One", "Two", "Story"]),
    ('<article><p>One <span class="ad"><b>Buy</span> two</b></p></div>Story</article><p>Site', ["One", "two", "Story"]),
    ('<head><title>t</title><body><p class="ad">Buy<button><p>now</p></button> here<p>Story', ["Story"]),
    ('<article><aside><p>Aside</aside><p>Story</article><nav>Menu', ["Story"]),
])
def test_elements_without_end_tags_hide_only_themselves(html, lines):
    assert page_text.page_lines(html)[0] == lines


@pytest.mark.parametrize("parts", [1, 9])
def test_long_templates_go_and_copies_are_passed_over(spark, parts):
    site = "".join(f"<p>Menu {i}" for i in range(20))
    def page(name):
        return site + "".join(f"<p>{name} {i}" for i in range(5))
    rows = [(i, f"http://a.org/{i:02}", page(f"Story {i}")) for i in range(10)]
    rows += [(10 + i, f"http://a.org/5/{i:02}", page("Copy")) for i in range(30)]
    rows += [(40 + i, "http://a.org/again", page("Again") + f"<p>Seen {i}") for i in range(30)]
    rows += [(70 + i, f"http://b.org/{i}", page("Only")) for i in range(3)]
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.page_id: r.text.split("\n") for r in page_text.main_text(pages(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    names = [f"Story {i}" for i in range(10)] + ["Copy"] * 30 + ["Again"] * 30
    for i, name in enumerate(names):
        assert got[i] == [f"{name} {k}" for k in range(5)] + [f"Seen {i - 40}"] * (i >= 40)
    assert all(len(got[i]) == 25 for i in (70, 71, 72))


def test_archive_round_trip_and_lookup(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    rows = [(i, f"http://h{i % 5}.org/{i % 7}", f"page {i % 9} é") for i in range(40)]
    rows += [(50, None, None), (51, "a\nb", ""), (52, "http://h1.org/1", "x" * 300_000), (52, "http://h1.org/1", "y")]
    table, folder = pages(spark, rows), new_run_dir(spark, "archive")
    web_archive.write_archive(table.repartition(4), folder)
    urls = table.select("url")
    got = web_archive.read_captures(web_archive.find_captures(urls, folder), folder).collect()
    payloads = {r.page_id: r.payload for r in got if r.record_type == "response"}
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    assert len(got) == len(rows)
    for r in got:
        options = [html or "" for i, _, html in rows if i == r.page_id]
        text = bytes(r.payload if r.payload is not None else payloads[r.refers_to]).decode()
        assert text in options and r.payload_bytes == len(text.encode()) and r.payload_digest == web_archive.payload_digest(text.encode())
        assert r.refers_to == (None if first[text] == r.page_id else first[text])
    one = web_archive.find_captures(urls.where("url = 'http://h1.org/1'"), folder).collect()
    assert sorted(r.page_id for r in one) == [i for i, u, _ in rows if u == "http://h1.org/1"]
    empty = new_run_dir(spark, "archive")
    web_archive.write_archive(table.limit(0), empty)
    assert web_archive.find_captures(urls, empty).count() == 0
