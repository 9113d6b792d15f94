"""Main text of web pages, found with the style tree of each site.

All pages of a host are merged into one tree: a node is a branch of the page (the
labels on the way to it), and the pages show it with some presentation (the
labels inside it) and some content (its text). Both are measured by their entropy
over the pages: a menu that is the same everywhere has none, an article that is new on
every page has the most. In branches with low importance, the contents that many pages
share are templates and are removed; what only a few pages say there stays.

An article that many pages copy is no template. Pages with the same longer texts count as
one page, and a branch that holds nearly all text of its page stays in any case.

Every page takes part in the tree of its host and loses its templates by it. What a
page says about itself is checked afterwards: elements made for navigation, forms,
adverts, notices or comments go, also when they differ on every page, unless they hold the
page's only marked article or nearly all its text, and where a page marks its article,
all else around it goes. The tree then decides which of several
marked articles are templates, such as cards that lead to other pages, and which branches
inside an article are, such as a promotion that every page repeats. One article always
stays, and if all are common, nothing inside them is removed, since articles may be copies.

Defined results: a null or empty page has an empty text; unclosed and stray tags are
repaired as browsers do, and elements nested deeper than ``DEEPEST`` count as text of
the one around them; a host with fewer than ``min_pages`` different pages shows no template;
a null address counts as a host of its own; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices, stored

TAG = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/>]*+)|[!?/])")
#: The rest of a tag. A quote counts after "=" only, and only if it is closed.
REST = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>")
ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*+(?:=\s*+(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
NAMES = {"class", "id", "role"}
#: Elements without content, with raw text up to their end tag, without text of the page, inside a line of text, and made for something else than the article.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style title textarea noscript iframe noembed noframes xmp".split())
HIDDEN = set("template object svg math select canvas audio video".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
HEAD = set("base basefont bgsound link meta noscript script style template title".split())
ARTICLE = {"article", "main"}
ASIDE = set("nav header footer aside form button dialog menu".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*"
    r"|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?:$|[\s_-])",
    re.I,
)
COMMENTS = re.compile(r"(?:^|[\s_.-])(?:comments?|disqus)(?:$|[\s_-])", re.I)
#: Which open elements a start tag ends.
ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
SCOPES = set("html body article main section div table ul ol dl nav aside header footer form blockquote".split())
PARAGRAPH_ENDS = SCOPES | set("p h1 h2 h3 h4 h5 h6 hr pre fieldset figure address details".split())
DEEPEST = 256
#: Texts that are this many times shorter than the main text of a page do not make it another page.
MINOR = 5


class Node:
    __slots__ = ("tag", "label", "aside", "children", "content", "words")

    def __init__(self, tag: str, attributes: str = ""):
        names = " ".join(a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes) if name.lower() in NAMES) if "=" in attributes else ""
        self.tag = tag
        self.label = tag + "." + re.sub(r"\d+", "0", names) if names else tag
        self.aside = tag in ASIDE or bool(names and ASIDE_NAMES.search(names))
        self.children: list[Node | str] = []
        self.content: int | None = None  # names the branch together with its text
        self.words = 0  # outside links and asides


def _markup(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Every piece of markup as (start, end, "/" of an end tag, tag, attributes), in time linear in the page's length.

    Raw text belongs to the start tag before it.
    """
    at, whole, endless = 0, True, set()
    while m := TAG.search(page, at):
        close, tag, attributes = m[1] or "", (m[2] or "").lower(), ""
        if m[0] == "<!--":
            end = page.find("-->", m.start() + 2)
            at = len(page) if end < 0 else end + 3
        else:
            rest = REST.match(page, m.end()) if tag and whole else None
            whole = whole and bool(rest or not tag)  # without a ">" outside quotes they no longer count
            end = rest.end() - 1 if rest else page.find(">", m.end())
            if end < 0:
                return
            attributes, at = page[m.end() : end], end + 1
            if tag in RAW and not close and not attributes.endswith("/") and tag not in endless:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
                if end:
                    at = page.find(">", end.end()) + 1 or len(page)
                elif tag in ("script", "style"):
                    at = len(page)
                else:
                    endless.add(tag)
        yield m.start(), at, close, tag, attributes


def parse(page: str) -> Node:
    """The element tree of a page, less elements without text of their own."""
    root = Node("page")
    open_, at = [(root.tag, root)], 0
    articles: list[list[Node]] = []  # each marked article after the elements around it
    for start, end, close, tag, attributes in _markup(page):
        if start > at:
            between = page[at:start]
            if open_[-1][0] == "head" and not between.isspace():
                open_.pop()
            open_[-1][1].children.append(between)
        at = end
        if not tag:
            continue
        if close:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
                if open_[i][0] in SCOPES and tag not in SCOPES:
                    break
            continue
        if open_[-1][0] == "head" and tag not in HEAD:  # its end tag may be left out
            open_.pop()
        if tag in RAW:
            continue
        if ends := ENDS.get(tag) or ({"p"} if tag in PARAGRAPH_ENDS else None):
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] in ends:
                    del open_[i:]
                    break
                if open_[i][0] in SCOPES:
                    break
        node = Node(tag, attributes)
        around = open_[-1][1]
        if tag not in HIDDEN:
            around.children.append(node)
        if tag in ARTICLE:
            articles.append([*(n for _, n in open_), node])
        if tag not in VOID and not attributes.endswith("/"):
            # too deep: the empty node still ends a block, and its text goes to the element around it
            open_.append((tag, node if len(open_) < DEEPEST or tag in HIDDEN or node.aside and not around.aside else around))
    if at < len(page):
        if open_[-1][0] == "head":
            open_.pop()
        open_[-1][1].children.append(page[at:])
    _take_back(root, articles)
    return root


def _take_back(root: Node, articles: list[list[Node]]) -> None:
    """Names and tags are hints: what holds a page's only article, or nearly all its text, is no aside."""
    if any(not any(n.aside for n in way) for way in articles):
        return
    _count(root)
    if articles:
        way = max(articles, key=lambda way: (not any(COMMENTS.search(n.label) for n in way), way[-1].words))
    else:
        way, inner = [], root
        while inner:
            way.append(inner)
            inner = next((c for c in inner.children if isinstance(c, Node) and c.words * MINOR > root.words * (MINOR - 1)), None)
        way = [n for n in way if not COMMENTS.search(n.label)]
    for node in way:
        node.aside = False


def _count(node: Node) -> int:
    """Set ``words`` to the number of words outside links."""
    node.words = 0 if node.tag == "a" else sum(len(c.split()) if isinstance(c, str) else _count(c) for c in node.children)
    return node.words


def _blocks(node: Node, blocks: list[list[str]]) -> None:
    """Append the text below ``node`` to ``blocks``; an element that is not inline starts and ends a block."""
    for child in node.children:
        if isinstance(child, str):
            blocks[-1].append(child)
        elif child.tag in INLINE and not child.aside:
            blocks[-1].append(" " if child.tag == "br" else "")
            _blocks(child, blocks)
        else:
            blocks.append([])
            if not child.aside and child.tag not in ("head", "hr"):
                _blocks(child, blocks)
                blocks.append([])


def _text(blocks: list[list[str]]) -> str:
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks if b)
    return "\n".join(t for t in texts if t)


def _articles(node: Node, noise: frozenset[int], common: bool = False) -> Iterator[tuple[Node, bool]]:
    """The marked articles of a page, and whether each lies in a template."""
    for child in node.children:
        if isinstance(child, Node) and not child.aside:
            if child.tag in ARTICLE:
                yield child, common or child.content in noise
            else:
                yield from _articles(child, noise, common or child.content in noise)


def _templates(node: Node, noise: frozenset[int]) -> Iterator[Node]:
    """The outermost templates below ``node``."""
    for child in node.children:
        if isinstance(child, Node) and not child.aside:
            if child.content in noise:
                yield child
            else:
                yield from _templates(child, noise)


def _set_aside(node: Node, noise: frozenset[int]) -> None:
    """Mark the templates below ``node`` as asides, but not those that hold nearly all of its text."""
    found, sizes = list(_templates(node, noise)), Counter()
    for template in found:
        sizes[template.label] += template.words
    label, most = max(sizes.items(), key=lambda x: x[1], default=("", 0))
    main = label if most >= (MINOR - 1) * max(1, node.words - sizes.total()) else None
    for template in found:
        template.aside = template.label != main


def main_text(page: str | None, noise: frozenset[int] = frozenset()) -> str:
    """The article of a page as blocks joined by line breaks; ``noise`` names the templates of its host."""
    if not page:
        return ""
    root = parse(page)
    if noise:
        _measure(root)
    blocks: list[list[str]] = [[]]
    marked = list(_articles(root, noise)) or [(root, False)]
    own = [a for a, common in marked if not common]
    for article in own:
        _set_aside(article, noise)
    for article in own or [a for a, _ in marked]:
        _blocks(article, blocks)
        blocks.append([])
    return _text(blocks)


def _digest(parts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("/".join(parts)) - (1 << 63)


def _measure(root: Node) -> tuple[int, list[tuple[int, int, int]]]:
    """Set ``content`` and ``words`` below ``root``; returns what ``branches`` does."""
    found: list[tuple[int, int, int]] = []
    texts: list[list[str]] = [[]]

    def measure(node: Node, path: str, text: list[str] | None) -> tuple[int, int]:
        shown, content, node.words = [], [], 0
        for child in node.children:
            if isinstance(child, str):
                words = child.split()
                content += words
                if text is not None:
                    text += words
                    node.words += len(words)
            elif child.tag != "head":
                inline = child.tag in INLINE and not child.aside
                below = path if inline else f"{path}/{child.label}"
                own = None if text is None or child.aside or child.tag == "a" else text if inline else []
                look, said = measure(child, below, own)
                node.words += child.words
                shown.append(child.label)
                content.append(str(said))
                if not inline:
                    child.content = _digest([below, str(said)])
                    if own:
                        texts.append(own)
                    found.append((_digest([below]), look, child.content))
        return _digest(shown), _digest(content)

    _, everything = measure(root, "", texts[0])
    longest = max(map(len, texts))
    return _digest([" ".join(t) for t in texts if len(t) * MINOR >= longest]) if longest else everything, found


def branches(page: str | None) -> tuple[int, list[tuple[int, int, int]]]:
    """The longer texts of a page, and (path, presentation, content) of every branch, all as hashes."""
    return _measure(parse(page)) if page else (0, [])


def _host() -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1)), F.lit(""))


def templates(pages: DataFrame, min_pages: int = 5, least: float = 0.3) -> DataFrame:
    """(host, noise): the common contents of those branches of each host's style tree whose importance is below ``least``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "html"):
            rows = []
            for host, page in zip(b.column("host").to_pylist(), b.column("html").to_pylist()):
                story, found = branches(page)
                rows += [(host, story, *branch) for branch in set(found)]
            types, names = [pa.string(), *[pa.int64()] * 4], ["host", "story", "path", "presentation", "content"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    seen = pages.select(_host().alias("host"), "html").mapInArrow(each, "host string, story long, path long, presentation long, content long")
    seen = stored(seen.groupBy("host", "path", "presentation", "content").agg(F.count_distinct("story").alias("n")), "branches")
    importance = None
    for kind in ("presentation", "content"):
        shown = seen.groupBy("host", "path", kind).agg(F.sum("n").alias("n"))
        # entropy over the branch's appearances: log N - sum(n log n) / N, as a share of the most it can be
        part = shown.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
        part = part.select("host", "path", F.col("pages").alias(f"{kind}_pages"), F.when(F.col("pages") > 1, 1 - F.col("s") / (F.col("pages") * F.log("pages"))).otherwise(1.0).alias(kind))
        importance = part if importance is None else importance.join(part, ["host", "path"])
    low = importance.where((F.col("content_pages") >= min_pages) & (F.greatest("presentation", "content") < least))
    # a single content's part in that entropy tells whether it is common
    noise = shown.join(low.select("host", "path", "content_pages"), ["host", "path"]).where(1 - F.log("n") / F.log("content_pages") < least)
    return stored(noise.groupBy("host").agg(F.collect_set("content").alias("noise")), "templates")


def extract_text(pages: DataFrame, min_pages: int = 5, least: float = 0.3) -> DataFrame:
    """One row per page: page_id, url, text (the article's blocks joined by line breaks) and n_chars."""
    noise = templates(pages, min_pages, least)
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", _host().alias("host")).join(noise, "host", "left")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "html"):
            texts = [main_text(page, frozenset(noise or ())) for page, noise in zip(b.column("html").to_pylist(), b.column("noise").to_pylist())]
            columns = [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return rows.select("page_id", "url", "html", "noise").mapInArrow(each, "page_id long, url string, text string, n_chars long")
