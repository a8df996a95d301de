import random
import time

import pytest

from tickerlens.llm.pages import _features, extract, host, main_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav><a>Home</a></nav><article><h1>T</h1><p>a<b>b</b>\n c<p>d<br>e</article><footer>f</footer>", "T ab c d e"),
        ("<div id='main-menu'>m</div><div>x &lt;b&gt; y</div><script>var p='<p>no</p>'</script>", "x <b> y"),
        ("<ul><li>one<li>two</ul><form>q</form><!-- <p>gone</p> --><p title='a>b'>z", "one two z"),
        ("<article><header><h1>T</h1></header>a<div class=comments>c</div></article>", "T a"),
        ("<body class='has-sidebar'><div class='content no-sidebar'>a b<div class=sidebar>s</div></div>", "a b"),
        ("<article class='post comments-open'>a b<div class='comments-area'>c</div></article>", "a b"),
        ("<div class='page search'><main>all of the text</main></div><p>x</p>", "all of the text"),
        ("<main>all of the text</main><div class=related><article>card</article></div>", "all of the text"),
        ("<p><b>left open<br><p>next</b>", "left open next"),
        ("one <svg class='icon' viewBox='0 0 9 9'/> two<svg><text>x</text></svg> three", "one two three"),
        ("<div>the main text of the page</div><article>teaser</article>", "the main text of the page teaser"),
        ("<div class='market-share'>shares of the market</div><div class=share>Post</div>", "shares of the market"),
        ("<section class='social history'>a long history</section><div class=comments>many more words of readers</div>", "a long history"),
    ],
)
def test_main_text(html, text):
    assert main_text(html, set()) == text


def test_deeply_nested_pages_take_little_time():
    html = "<div>x<b>" * 5000 + "<p>end"
    began = time.process_time()
    assert main_text(html, {7}).endswith("x end") and len(list(_features(html))) == 2 * 10_001
    assert time.process_time() - began < 2


def test_host():
    assert [host(u) for u in (None, "https://Www.A.org:80/x?y", "a.org#z")] == ["", "www.a.org", "a.org"]


def test_what_a_site_repeats_is_removed_and_copies_stay(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts = [words(20) for _ in range(30)]
    page = "<div class=x>{}</div><div class=top>Welcome to our site</div><p>See all offers</p>"
    rows = [(k, "http://a.org/1", page.format(t), "v") for k, t in enumerate(texts)]
    same = [(100 + k, "http://b.org/", page.format(texts[0]), None) for k in range(20)]
    odd = [(None, None, None, None), (200, "http://c.org", page.format("x"), "w"), (200, "http://c.org", page.format("x"), "w")]
    pages = spark.createDataFrame([*rows, *same, *odd], "page_id int, url string, html string, text string")
    found = extract(pages).collect()
    assert len(found) == len(rows) + len(same) + len(odd)
    by_id = {r.page_id: r.text for r in found}
    assert all(by_id[k] == t for k, t in enumerate(texts))
    assert by_id[100] == f"{texts[0]} Welcome to our site See all offers" and by_id[None] == ""
    assert extract(pages.limit(0)).count() == 0


def test_small_sites_lose_what_they_repeat_too(spark):
    page = "<div class=x>{}</div><div class=top>Welcome to our site</div>"
    rows = [(10 * n + k, f"http://site{n}.org/{k}", page.format(f"text {k} of {n}")) for n in range(2, 10) for k in range(n)]
    found = extract(spark.createDataFrame([*rows, (1, "http://one.org", page.format("x"))], "page_id int, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {10 * n + k: f"text {k} of {n}" for n in range(2, 10) for k in range(n)} | {1: "x Welcome to our site"}
