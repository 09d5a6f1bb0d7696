"""Main text of web pages, found where the pages of a host agree that it is.

Every page is read into text blocks, each under the path of its enclosing elements: tag
names with their classes, digits taken out, so that pages of one template share paths.
A page scores its containers by the text they hold outside links and votes for the
nearest one that holds the whole article, headline and introduction included.  Spark adds
up the votes of each host, and every page is then read again at its host's winning path.
Other paths with two votes and `TEMPLATE_SHARE` of all votes are templates of the host, too:
a page that holds twice as much text at one of them is read there.  A page with next to
nothing at any of them uses its own best container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out wherever they stand, by their element or by a name in their class
or id.  Such a name is a hint only: an article or main element, and one that holds most
of the page's text outside links, is read all the same.  So is a form around most of the
page.  Of a header within an article only the headlines are read.  Character references are decoded, white space in a block becomes one space, and
blocks are joined by line breaks.

Null pages are empty, and so is their text.  Pages without a host vote among themselves.
Other columns pass through; existing columns with an output's name are replaced.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pointwatch.llm.tables import read_table
from pointwatch.session import job_dir, materialize

BROADCAST_HOSTS = 200_000
TEMPLATE_SHARE = 0.05  # so a host has twenty templates at most
TEASER = 10  # a page with one part in so many of its own best text at the host's paths isn't read there

LEFT_OUT = set(
    "aside button canvas dialog footer head header iframe menu nav noscript object script select style svg template textarea title".split()
)
# Names in a class or id that mark something other than the article.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Reader comments can be longer than the article, so they count as it only if there is no other text.
COMMENTS = set("comment comments disqus replies reply respond".split())
# Words that say nothing of their own: "main-menu" is a menu, but "has-sidebar" is no sidebar.
PLAIN = set(
    "area bar block bottom box button buttons center container count first form global group inner item items last left link links list main outer "
    "page primary right secondary section site slot text title top unit wrap wrapper".split()
)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title".split())
_CLOSES_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_REPEATABLE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

WHOLE = {"article", "main"}  # elements that hold an article and nothing else

HEADLINES = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PHRASE = re.compile(r"\S\s\S|\S{10}")  # more than a single short word
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _step(tag: str, attributes: str) -> tuple[str, set[str]]:
    """The element's part of a path, and the marks among its names."""
    if not attributes.strip():
        return tag, set()
    names = " ".join("".join(m) for m in _NAMES.findall(attributes))
    classes = " ".join("".join(m) for m in _CLASS.findall(attributes))
    marks: set[str] = set()
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words <= MARKS | PLAIN:
            marks |= words & MARKS
    general = sorted({re.sub(r"\d+", "", c) for c in classes.split()} - {""})
    return ".".join([tag, *general]), marks


class Page:
    """The text blocks of a page and the tree of their paths.

    Elements whose paths agree share a node.  Node 0 is the page; every other one comes
    after its parent, so one pass over the nodes adds up or hands down what they hold.
    """

    def __init__(self):
        self.parents, self.steps, self.depths = [0], [""], [0]
        self.nodes: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str, int]] = []  # node, text, characters within links

    def __len__(self) -> int:
        return len(self.blocks)

    def node(self, parent: int, step: str) -> int:
        found = self.nodes.setdefault((parent, step), len(self.parents))
        if found == len(self.parents):
            self.parents.append(parent)
            self.steps.append(step)
            self.depths.append(self.depths[parent] + 1)
        return found

    def tag(self, node: int) -> str:
        return self.steps[node].split(".")[0]

    def summed(self, own: list[int]) -> list[int]:
        """What every node holds together with all below it."""
        for node in range(len(own) - 1, 0, -1):
            own[self.parents[node]] += own[node]
        return own

    def path(self, node: int) -> str:
        steps = []
        while node:
            steps.append(self.steps[node])
            node = self.parents[node]
        return "/".join(["", *reversed(steps)])

    def find(self, path: str) -> int | None:
        node: int | None = 0
        for step in path.split("/")[1:]:
            node = self.nodes.get((node, step))
            if node is None:
                return None
        return node

    def texts(self, container: int) -> list[str]:
        """The blocks below a node, in order."""
        inside = [k == container for k in range(len(self.parents))]
        for k in range(1, len(inside)):
            inside[k] = inside[k] or inside[self.parents[k]]
        return [text for node, text, _ in self.blocks if inside[node]]


def text_blocks(html_text: str) -> Page:
    """The page's blocks that aren't left out."""
    page, total, marked = _read(html_text, frozenset())
    article = frozenset(at for at, (held, comments, _) in marked.items() if held and (held == total if comments else 2 * held > total))
    return _read(html_text, article)[0] if article else page


NOWHERE, LEFT, HEADER = -1, -2, -3  # around a tag: nothing marked; left out; the header of an article


def _read(page: str, article: frozenset[int]) -> tuple[Page, int, dict[int, list]]:
    """The blocks, the characters outside links, and how many of them each marked element holds.

    Marked elements are known by their place in the page and left out unless in `article`.
    With each goes whether its marks are those of reader comments, and the one around it.
    """
    out = Page()
    total, marked = 0, {}
    # Tag, node of blocks, the nearest marked element around, whether within a link.
    stack: list[tuple[str, int, int, bool]] = [("", 0, NOWHERE, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = 0

    def end_block(node: int) -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.blocks.append((node, text, linked))
        parts.clear()
        linked = 0

    def close(i: int) -> None:
        opened.subtract(s[0] for s in stack[i:])
        del stack[i:]

    at, n = 0, len(page)
    while at < n:
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else n]
        _, node, around, in_link = stack[-1]
        if text and around not in (LEFT, HEADER):
            text = html.unescape(text)
            length = len(text.strip())
            if not in_link:
                total += length
                if around != NOWHERE:
                    marked[around][0] += length
            if around == NOWHERE:
                parts.append(text)
                linked += length * in_link
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in EMPTY:
            if name in INLINE:
                parts.append(" " if name in ("br", "wbr") else "")
            else:
                end_block(node)
            continue
        if name not in INLINE:
            end_block(node)
        if tag[1]:
            if opened[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        if name in _CLOSES_PARAGRAPH or name in _REPEATABLE:
            closed = _REPEATABLE.get(name, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in closed:
                    close(i)
                    break
                if stack[i][0] not in INLINE and stack[i][0] != "p":
                    break
        _, node, around, in_link = stack[-1]
        step, marks = _step(name, tag[3])
        if name in LEFT_OUT:
            around = HEADER if name == "header" and around == NOWHERE and opened["article"] else LEFT
        elif around == HEADER and name in HEADLINES:
            around = NOWHERE
        elif (marks or name == "form") and around not in (LEFT, HEADER) and name not in ("html", "body", *WHOLE) and at not in article:
            marked[at] = [0, not marks.isdisjoint(COMMENTS), around]
            around = at
        stack.append((name, node if name in INLINE else out.node(node, step), around, in_link or name == "a"))
        opened[name] += 1
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.I).search(page, at)
            at = end.start() if end else n
    end_block(stack[-1][1])
    for held, _, around in reversed(marked.values()):
        if around != NOWHERE:
            marked[around][0] += held
    return out, total, marked


def best_container(page: Page) -> str:
    """The nearest path that holds the whole article.

    The search starts from the deepest path with most of the page's text outside links.
    An article or main element around it is taken whole, and the path is shortened until
    headlines and running text beside it are inside, too.
    """
    return page.path(_best_node(page))


def _best_node(page: Page) -> int:
    worth, running = [0] * len(page.parents), [0] * len(page.parents)
    for node, text, linked in page.blocks:
        worth[page.parents[node]] += max(0, len(text) - 2 * linked) * (node > 0)  # a block's own element is never its container
        running[node] += 2 * linked <= len(text) and (page.tag(node) in HEADLINES or _PHRASE.search(text) is not None)
    worth, running = page.summed(worth), page.summed(running)
    good = [k for k, w in enumerate(worth) if w and w >= 0.7 * worth[0]]
    best = max(good, key=lambda k: page.depths[k], default=0)
    node = best
    while node and page.tag(node) not in WHOLE:
        node = page.parents[node]
    best = node or best
    while running[best] < running[0]:
        best = page.parents[best]
    return best


def text_at(page: Page, templates: str | list[str] | None) -> str:
    """The text below the first of the host's paths, or below one that fits this page better."""
    found: list[str] = []
    for path in [templates] if isinstance(templates, str) else templates or []:
        node = page.find(path)
        inside = page.texts(node) if node is not None else []
        if sum(map(len, inside)) > 2 * sum(map(len, found)):
            found = inside
    if TEASER * sum(map(len, found)) < sum(len(text) for _, text, _ in page.blocks):
        own = page.texts(_best_node(page))
        if TEASER * sum(map(len, found)) < sum(map(len, own)):
            found = own
    return "\n".join(found)


@F.arrow_udf(StringType())
def _vote(pages: pa.Array) -> pa.Array:
    return pa.array([best_container(text_blocks(x.as_py() or "")) for x in pages], pa.string())


@F.arrow_udf(StringType())
def _extract(pages: pa.Array, containers: pa.Array) -> pa.Array:
    found = [text_at(text_blocks(x.as_py() or ""), c.as_py()) for x, c in zip(pages, containers)]
    return pa.array(found, pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """`pages` (url, html, ...) with the main `text` of each."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    ballots = pages.select(host.alias("_host"), _vote("html").alias("path")).where("path <> ''")
    counted = ballots.groupBy("_host", "path").agg(F.count("*").alias("n"))
    votes = materialize(counted, job_dir(pages.sparkSession, "html_text"))
    totals = votes.groupBy("_host").agg(F.sum("n").alias("_all"), F.max(F.struct("n", "path")).alias("_first"))
    template = (F.col("path") == F.col("_first.path")) | ((F.col("n") > 1) & (F.col("n") >= TEMPLATE_SHARE * F.col("_all")))
    ranked = F.sort_array(F.collect_list(F.struct("n", "path")), asc=False)
    winners = votes.join(totals, "_host").where(template).groupBy("_host").agg(ranked["path"].alias("_path"))
    if votes.select("_host").distinct().count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    return pages.withColumn("_host", host).join(winners, "_host", "left").withColumn("text", _extract("html", "_path")).drop("_host", "_path")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
