import html
import re

from pointwatch.llm import html_text
from tests.support import sf_dir

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page1">
<header><a href="/">Site</a></header><ul class="main-menu"><li>Home<li>News</ul>
<div class="col post77"><h1>Head &amp; line</h1><p>First <b>bold</b>
 paragraph &#8211; long enough to matter here.<br>Next line<p>Second one with <a href="x">a link</a>, unclosed
<div class="advert">Buy now</div><script>if (a < b) "<p>no</p>"</script><table><tr><td>cell one<td>cell two</table>
<form>Name <input value=">"></form></div>
<section id="comments"><p>I disagree with this article very much, and at great length, again and again and again.</p></section>
<aside>More</aside><!-- <p>hidden</p> --><footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings():
    blocks = html_text.text_blocks(PAGE)
    assert html_text.text_at(blocks, html_text.best_container(blocks)) == "\n".join(
        ["Head & line", "First bold paragraph – long enough to matter here. Next line", "Second one with a link, unclosed", "cell one", "cell two"]
    )


def test_headline_and_introduction_outside_the_body_element():
    body = "<div class='body'><p>" + "A long story. " * 40 + "</p><p>Its end.</p></div>"
    menu = "<div><a href='/'>Start page of this site</a></div>"
    for page in (
        f"<body>{menu}<article><h1>Head</h1><p>intro</p>{body}</article></body>",
        f"<body>{menu}<div class='post'><h1 class='big'>Head</h1><p>intro</p>{body}</div></body>",
        f"<body>{menu}<div class='post'><div><p>Head</p><p>intro</p><p>by someone</p></div>{body}</div></body>",
    ):
        blocks = html_text.text_blocks(page)
        text = html_text.text_at(blocks, html_text.best_container(blocks))
        assert text.startswith("Head\nintro\n") and text.endswith("story.\nIts end.")


def test_marked_names_are_hints():
    story = "<h1>Head</h1><p>" + "A long story. " * 9 + "</p>"
    around = "<div class='site-footer'>All rights reserved</div><div id='cookieNotice2'>We use cookies</div>"
    remarks = "<ol class='comment-list'><li>" + "I disagree at length. " * 90 + "</ol>"
    for page in (
        f"<div class='content has-sidebar'>{story}<div class='sidebar'>More of this</div></div>{around}",
        f"<article class='post category-social'>{story}</article>{around}{remarks}",
        f"<div class='widget'><div class='widget-inner'>{story}</div></div>{around}",
        f"<div class='post category-social'>{story}</div>" * 3 + around,
        f"<article class='widget'>{story}</article>{around}{remarks}",
    ):
        blocks = html_text.text_blocks(f"<body>{page}</body>")
        text = html_text.text_at(blocks, html_text.best_container(blocks))
        assert set(text.split("\n")) == {"Head", ("A long story. " * 9).strip()}
    assert html_text.text_blocks("<div class='comments'><p>All there is</p></div>")


def test_odd_pages_do_not_break():
    for page in ("", "plain", "<", "<p", "<p>a<", "</div></p>x", "<b>" * 3000 + "deep", "<a href='x>y", "<script>", "&#xZZ; &amp"):
        blocks = html_text.text_blocks(page)
        html_text.text_at(blocks, html_text.best_container(blocks))
    assert html_text.text_at(html_text.text_blocks("plain &amp text"), None) == "plain & text"


def test_pages_give_their_articles(spark):
    folder = sf_dir("0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = html_text.page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"(?s)<article>(.*?)</article>", pages[r.page_id])[1]
        blocks = (html.unescape(re.sub(r"<[^>]*>", " ", b)) for b in re.split(r"</?(?:p|h1)>", article))
        expected = "\n".join(t for b in blocks if (t := " ".join(b.split())))
        assert r.text == expected and r.n_chars == len(expected)


def test_a_host_outvotes_a_misleading_page(spark):
    good = "<body><div class='story{i}'><p>{t}</p><p>{t}</p></div><div class='extra'><p>x</p><p>y</p></div></body>"
    rows = [(i, "http://a.org/1", good.format(i=i, t="some text of a story"), "q") for i in range(5)]
    rows.append((9, "http://a.org/2", "<body><div class='story9'><p>short</p></div><div class='extra'><p>much longer text than that</p><p>and more of it</p></div></body>", "q"))
    rows += [(10, None, None, "q"), (None, "x", "", None), (None, "x", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    out = html_text.extract_text(pages)
    assert {r.page_id: r.text for r in out.collect()} | {None: ""} == {i: "some text of a story\nsome text of a story" for i in range(5)} | {9: "short", 10: "", None: ""}
    assert set(out.columns) == {"page_id", "url", "html", "path", "text"} and html_text.extract_text(pages.limit(0)).count() == 0


def extracted(page, templates=None):
    blocks = html_text.text_blocks(page)
    return html_text.text_at(blocks, templates or html_text.best_container(blocks))


def test_page_within_a_form():
    story = "<h1>Head</h1><p>" + "A long story. " * 9 + "</p>"
    small = "<form>Your name <input> Send this to us</form>"
    page = f"<body><form id='aspnet'><div class='menu'>Home</div><div class='post'>{story}{small}</div></form></body>"
    assert extracted(page) == "Head\n" + ("A long story. " * 9).strip()


def test_headline_in_the_header_of_an_article():
    page = "<header><h1>Site</h1></header><article><header><h1>Head</h1><p>By someone</p></header><p>" + "A story. " * 20 + "</p></article>"
    assert extracted(page) == "Head\n" + ("A story. " * 20).strip()


def test_host_with_two_templates(spark):
    story = "A long story of its own. " * 30
    one = f"<body><div class='story'><p>{story}</p><p>end</p></div></body>"
    two = f"<body><div class='story'><p><a href='/'>Read more of it</a></p><p>soon</p></div><div class='report'><p>{story}</p><p>end</p></div></body>"
    rows = [(i, f"http://a.org/{i}", one if i < 6 else two) for i in range(9)] + [(9, "http://b.org/", one), (10, "http://b.org/", one), (11, "http://b.org/", two)]
    out = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in out} == {story.strip() + "\nend"}


def test_deep_and_unclosed_pages_take_no_longer():
    import time

    deep = "".join(f"<div class='{c}'>some text {i} " for i, c in zip(range(20_000), ["widget", "x"] * 10_000))
    pages = [deep, "<div>some text " * 20_000, "<div>some text</b></i></p>" * 20_000, "<a>x" * 20_000]
    start = time.process_time()
    for page in pages:
        assert extracted(page)
    assert time.process_time() - start < 8  # four pages, each read up to three times
