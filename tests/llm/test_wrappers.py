"""Page text and wrappers on made-up pages."""

from __future__ import annotations

import random

from textyard.llm.wrappers import align, article_slots, extract_text, main_text, page_items, pattern, template_texts

ARTICLE = """<html><head><title>No</title><style>p{}</style><script>x="</p><article>no</article>"</script></head><body>
<nav><a href=/>Menu</a><article class="post"><header><h1>A &amp; B</h1></header>
<p>First <b>bold</b>ly<br>on&nbsp; now<p>Second &lt;p&gt; <i>one
<aside>Side</aside><form><p>Sign up</form><div class="share-bar">Share</div><ul><li>x<li><a href=#>y</a></ul>
<section id="comments"><article>Nice!</article></section></article>
<div class='cookie-notice'>Cookies</div><footer>Foot</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(ARTICLE) == "A & B\n\nFirst boldly on now\n\nSecond <p> one\n\nx\n\ny"
    for empty in (None, "", "<p>", "<nav>Menu</nav>", "<!-- never closed <p>x"):
        assert main_text(empty) == ""
    assert main_text('plain <a title="a > b">text</a> &eacute; <b') == "plain text é <b"
    assert len(main_text("<article>" + "<p>word</p>" * 50_000)) == 50_000 * 6 - 2
    assert main_text("<div>" * 3_000 + "deep") == "deep"


def test_only_hidden_elements_are_hidden_and_layout_words_do_not_cover_the_article():
    for shown in ('style="overflow:hidden"', "class=overflow-hidden", 'aria-hidden="false"', 'title="hidden"'):
        assert main_text(f"<article><p>a</p><div {shown}>b</div></article>") == "a\n\nb"
    for not_shown in ("hidden", 'hidden=""', "id=x hidden", 'aria-hidden="true"'):
        assert main_text(f"<article><p>a</p><div {not_shown}>b</div></article>") == "a"
    aside = "<div class=sidebar><p>Side</p></div>"
    for inner in ("main", "article"):
        page = f"<{inner}><p>Text</p>{aside}</{inner}>{aside}"
        assert main_text(f'<body class="sidebar right">{page}</body>') == "Text"
        for layout in ("right-sidebar", "content-sidebar-wrap"):
            assert main_text(f'<body><div class="{layout}"><div class="{layout}">{page}</div></div></body>') == "Text"
    assert main_text("<body class=sidebar><p>Text</p></body>") == "Text"
    assert main_text("<article>Text</article><div class=sidebar><article>Teaser</article></div>") == "Text"


def test_deeply_nested_elements_are_closed_and_recognised():
    deep = "<div>" * 200 + "<nav>Menu</nav>deep<aside>Side</aside>" + "</div>" * 200
    assert main_text(f"<body><div><article><p>a</p>{deep}<p>b</p></article></div><p>c</p></body>") == "a\n\ndeep\n\nb"
    assert main_text("<div>" * 200 + "no<article>yes</article>") == "yes"
    assert main_text("<div>" * 20_000 + "<li>x</p>" * 20_000).count("x") == 20_000


def test_wrapper_of_aligned_pages_has_slots_options_and_repetitions():
    pages = [
        "<div class=top>Site</div><h1>One</h1><p>a<p>b<p>c",
        "<div class=top>Site</div><h1>Two</h1><h2>Sub</h2><p>d",
        "<div class=top>Site</div><h1>Three</h1><dl><dt>k<dd>v<dt>k<dd>w</dl><p>e",
    ]
    wrapper = page_items(pages[0])
    for page in pages[1:]:
        wrapper = align(wrapper, page_items(page))
    assert pattern(wrapper) == "<div top> <h1> <h2>? (<dl>dt> <dl>dd>)* <p>+"
    assert template_texts(wrapper) == [page_items("<div class=top>Site")[0].text]


def test_the_wrapper_of_a_site_tells_where_its_articles_are():
    pages = ["<p>Welcome</p><main><h1>One</h1><p>a</main>", "<p>Hello</p><main><h1>Two</h1><p>b<p>c</main>"]
    slots = article_slots(align(*map(page_items, pages)))
    assert [main_text(p, slots) for p in pages] == ["One\n\na", "Two\n\nb\n\nc"]
    # A page that fills no slot of its site is read on its own.
    assert main_text("<nav>Menu</nav><p>No article here", slots) == "No article here"
    assert main_text("<h1>x</h1><ul><li><a>y</a></ul>", article_slots(page_items("<h1>a</h1>"))) == "x"


def test_template_texts_of_a_host_are_left_out(spark):
    page = "<div>Our Site</div><div><p>Story {0}</p><p>more {0}</p></div>"
    rows = [(f"http://h.com/{i}", page.format(i), i, "x") for i in range(40)]
    rows += [("http://other.com/", page.format("x"), -1, "x"), (None, None, -2, "x"), ("http://h.com/", "", -3, "x")]
    pages = spark.createDataFrame(rows, "url string, html string, id int, host string").repartition(5)
    found = extract_text(pages)
    assert found.columns == [*pages.columns, "text"]
    want = {i: f"Story {i}\n\nmore {i}" for i in range(40)} | {-1: "Our Site\n\nStory x\n\nmore x", -2: "", -3: ""}
    # The empty page of the host makes its every text optional, so it is left out here.
    got = {r.id: r.text for r in extract_text(pages.where("id != -3")).collect()}
    assert got == {i: t for i, t in want.items() if i != -3}
    assert found.where("id = -3").first().text == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_article_text_that_all_pages_of_a_host_share_is_kept(spark):
    copy = "<h1>One title</h1><p>The only paragraph of this article.</p><div>{} views</div>"
    recipe = "<div>Our Site</div><h1>Cake {0}</h1><p>About cake {0}</p><h2>Steps</h2><p>Bake cake {0}</p>"
    rows = [(f"http://copies.com/{i}", copy.format(i), i) for i in range(6)]
    rows += [(f"http://cakes.com/{i}", recipe.format(i), 10 + i) for i in range(6)]
    pages = spark.createDataFrame(rows, "url string, html string, id int").repartition(3)
    want = {i: f"One title\n\nThe only paragraph of this article.\n\n{i} views" for i in range(6)}
    want |= {10 + i: f"Cake {i}\n\nAbout cake {i}\n\nSteps\n\nBake cake {i}" for i in range(6)}
    assert {r.id: r.text for r in extract_text(pages).collect()} == want


def test_pages_filled_into_a_template_come_out_as_they_went_in(spark):
    rng = random.Random(11)
    words = "related search social notice banner header sidebar comments weather river stone Ärger".split()

    def text(n):
        return " ".join(rng.choices(words, k=n))

    rows, wanted = [], {}
    for i in range(60):
        parts, html = [], []
        for _ in range(rng.randint(1, 45)):
            tag, part = rng.choice(["h2", "p", "p", "li", "blockquote"]), text(rng.randint(1, 12))
            mark = rng.choice(["", f' id="{part.lower().replace(" ", "-")}"', ' class="notice-period"'])
            html.append(f"<{tag}{mark}>{part}</{tag}>")
            parts.append(part)
        title = text(4)
        wanted[i] = "\n\n".join([title, *parts])
        rows.append(
            (i, f"http://{rng.choice('ab')}.com/{i}",
             f'<body><nav><a href="/">Home</a></nav><div class="ad">{text(5)}</div><article><div class="post-header"><h1>{title}</h1></div>'
             f'{"".join(html)}<div class="comments"><p>{text(6)}</p></div></article><footer><p>{text(3)}</p></footer></body>')
        )
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == wanted
