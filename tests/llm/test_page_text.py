"""Main text of small made-up pages."""

from __future__ import annotations

import random
from itertools import combinations

from rackline.llm.page_text import common_lines, extract_text, page_lines

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">{menu}</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy {menu}</div>
<article><header><h1>Head &amp; line</h1></header><p><b>First  part<br>goes on.<br><p>{body}</p><p class="notice">Note {menu}
<p>x &lt; y&nbsp;z</p><div id="comments"><p>Nice {menu}!</p></div></article><footer>&copy; {menu}</footer></body></html>"""
# Without an article only the comparison with a neighbour tells the template.
PLAIN = "<div>Site {site}</div><div>Home | News</div><p>{body}</p><div>All about us</div>"


def test_pages(spark):
    pages = [
        (1, "http://a.example/x/1", PAGE.format(menu="one", body="Same story.")),
        (2, "http://a.example/x/2", PAGE.format(menu="two", body="Same story.")),
        (3, "http://b.example/p/1?x=2", PLAIN.format(site="b", body="Blue.")),
        (4, "https://B.example/p/2", PLAIN.format(site="b", body="Red.")),
        (5, "http://c.example/p/2", PLAIN.format(site="c", body="Alone.")),
        (6, None, None), (7, "nonsense", ""), (7, "nonsense", ""), (8, None, "<article><p>cut &amp; of"),
        (9, None, "<p>" + "long text " * 30_000 + "<!-- open"), (None, "http://d.example", "<script>x<p>y</p>"),
    ]
    got = extract_text(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, text int")).collect()
    assert len(got) == len(pages)
    text = {r["page_id"]: r["text"] for r in got}
    assert text[1] == text[2] == "Head & line\nFirst part goes on.\nSame story.\nx < y z"
    assert (text[3], text[4]) == ("Blue.", "Red.")
    assert text[5] == "Site c\nHome | News\nAlone.\nAll about us"
    assert (text[6], text[7], text[8], text[None]) == ("", "", "cut & of", "")
    assert text[9] == ("long text " * 30_000).strip()
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert {r["page_id"]: r["url"] for r in got}[4] == "https://B.example/p/2"


def test_copies_are_compared_with_another_page(spark):
    texts = ["Blue."] * 3 + ["Red."] + ["Green."] * 2
    pages = [(i, f"http://a.example/{i}", PLAIN.format(site="a", body=t)) for i, t in enumerate(texts)]
    pages += [(10 + i, f"http://b.example/{i}", PLAIN.format(site="b", body="Only copies.")) for i in range(2)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(frame).collect()}
    assert [got[i] for i in range(6)] == texts
    assert got[10] == got[11] == "Site b\nHome | News\nOnly copies.\nAll about us"


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        one, other = (rng.sample("abcdefgh", rng.randint(0, 7)) for _ in range(2))
        best = max(n for n in range(len(one) + 1)
                   if {*combinations(one, n)} & {*combinations(other, n)})
        places = common_lines(one, other)
        assert len(places) == best
        assert tuple(one[i] for i in sorted(places)) in {*combinations(other, best)}


def test_markup_never_hides_the_rest():
    assert [x.text for x in page_lines('a <b title="1 > 0">b</b> c <unknown> d < e')] == ["a b c d < e"]
