"""Extract the main text of web pages with templates learned per site.

Pages of one site are filled into a few layouts. All pages of each site are grouped by simple
tree matching, a group for each layout. Text that stands at the same place on nearly all pages
of a group belongs to the template; all other text is what the site fills in. Every page of the
site is then read without the template's text. Sites with few pages, and pages that would have
nothing left, are judged by their own text.

Menus, forms, adverts, notices and reader comments vary too, so elements that say what they are
(by tag, role, class or id) are never content. Names of layouts sound alike ("has-sidebar"), so
a class or id doesn't count against an element that holds the article itself.

NULL and empty pages give an empty text. Repeated pages give equal texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.storage import stored

#: Elements that never hold text of the article.
NOT_CONTENT = set(
    "head script style noscript template svg math iframe object canvas audio video map nav footer aside form "
    "button select option textarea input label fieldset dialog menu".split()
)
#: Words in a class, id or role that mark the same.
NOT_CONTENT_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar "
    "navigation menu menubar breadcrumb breadcrumbs sidebar aside complementary footer contentinfo masthead topbar "
    "toolbar comment comments respond reply replies disqus discussion cookie cookies consent gdpr notice alert popup "
    "modal dialog overlay newsletter subscribe subscription signup login search share sharing social related "
    "recommended pagination pager widget copyright skip".split()
)
#: Those of them that name what others wrote or another page, however long it is.
FOREIGN_WORDS = set("comment comments respond reply replies disqus discussion related recommended".split())
#: An element with this share of a page's text holds its article.
DOMINANT = 0.75
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a block of their own.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: An opening tag ends an open element of these kinds, up to the nearest container.
_BLOCKS = "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul"
CLOSES = {tag: {"p"} for tag in _BLOCKS.split()} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"},
}
_CONTAINERS = set("html body div article section main table ul ol dl blockquote nav aside footer header form".split())
#: Comments, elements that hold no markup, declarations, tags. A quote counts only after an equals sign, as
#: in browsers, and what the page's end cuts off is a token too: no character is read again and again.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)",
    re.S | re.I,
)
_MARK = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING = re.compile("h[1-6]")
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


@dataclass
class Node:
    """An element: its kind (tag and first class or id), and its children in page order."""

    kind: str
    tag: str
    content: bool = True
    children: list[Node | str] = field(default_factory=list)
    #: Words of its class, id and role that speak against it.
    against: set[str] = field(default_factory=set)


def parse(html: str) -> Node:
    """Tree of a page as it comes: tags left open, closed twice or never opened do no harm."""
    root = Node("", "")
    stack, at = [root], 0
    opened: Counter[str] = Counter()
    doubtful = False

    def close(first: int) -> None:
        opened.subtract(node.tag for node in stack[first:])
        del stack[first:]

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].children.append(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:
            if opened[tag] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
            continue
        closes = CLOSES.get(tag, ())
        for k in range(len(stack) - 1, 0, -1) if any(opened[c] > 0 for c in closes) else ():
            if stack[k].tag in closes:
                close(k)
                break
            if stack[k].tag in _CONTAINERS:
                break
        marks = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _MARK.finditer(token[4])} if token[4] else {}
        words = {w.lower() for value in marks.values() for w in _WORD.findall(value)}
        name = (marks.get("class") or marks.get("id") or "").split()
        if tag == "header" or ("header" in words and not _HEADING.fullmatch(tag)):
            # The header of the site, not that of an article.
            ok = bool(words & {"article", "entry", "post"}) or opened["article"] + opened["main"] > 0
        else:
            ok = tag not in NOT_CONTENT
        node = Node(tag + "." + name[0] if name else tag, tag, ok, against=words & NOT_CONTENT_WORDS)
        doubtful = doubtful or bool(node.against)
        stack[-1].children.append(node)
        if tag not in VOID and not token[4].endswith("/"):
            stack.append(node)
            opened[tag] += 1
    if at < len(html):
        stack[-1].children.append(html[at:])
    if doubtful:
        _judge_names(root)
    return root


def _inside_sentence(node: Node, parent: Node) -> bool:
    """Whether an element of a line has text right before and after it, as a link in a sentence does."""
    at = next(k for k, c in enumerate(parent.children) if c is node)
    around = parent.children[max(0, at - 1) : at], parent.children[at + 1 : at + 2]
    return node.tag in INLINE and all(c and isinstance(c[0], str) and c[0].strip() for c in around)


def _judge_names(root: Node) -> None:
    """Exclude elements by their class, id or role, unless they hold the article of the page or stand in a sentence."""
    order: list[tuple[Node, int]] = [(root, 0)]
    for k, (node, _) in enumerate(order):
        order.extend((c, k) for c in node.children if isinstance(c, Node) and c.content)
    # Of each element with all it holds: characters, main elements, articles.
    holds = [
        [sum(len(c.strip()) for c in n.children if isinstance(c, str)), n.tag == "main", n.tag == "article" and not n.against]
        for n, _ in order
    ]
    for k in range(len(order) - 1, 0, -1):
        above = holds[order[k][1]]
        for i, n in enumerate(holds[k]):
            above[i] += n
    chars, mains, articles = holds[0]
    for (node, above), (own_chars, own_mains, own_articles) in zip(order, holds):
        if node.against and node.tag not in ("html", "body", "article", "main") and not _inside_sentence(node, order[above][0]):
            whole = own_mains == mains and own_articles == articles and own_chars >= DOMINANT * chars
            node.content = own_mains > 0 or (whole and (own_articles > 0 or not node.against & FOREIGN_WORDS))


def text_blocks(page: Node) -> list[tuple[str, str]]:
    """Place and text of each block, without what is never content.

    The place is the path of kinds from the root to the element that holds the text.
    """
    blocks: list[tuple[str, list[str]]] = [("", [])]
    work: list[tuple[Node | str | None, str]] = [(c, "") for c in reversed(page.children)]
    while work:
        item, place = work.pop()
        if item is None:
            blocks.append((place, []))
        elif isinstance(item, str):
            blocks[-1][1].append(item)
        elif item.tag == "br":
            blocks[-1][1].append(" ")
        elif item.content:
            inside = place
            if item.tag not in INLINE:
                # Deep places are told apart by their last elements.
                inside = f"{place}/{item.kind}"[-200:]
                blocks.append((inside, []))
                work.append((None, place))
            work.extend((c, inside) for c in reversed(item.children))
    lines = ((place, " ".join(unescape("".join(b)).split())) for place, b in blocks)
    return [(place, line) for place, line in lines if line]


def _key(block: tuple[str, str]) -> int:
    """A block as a number that is the same in every process."""
    return int.from_bytes(blake2b("\n".join(block).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@dataclass
class Slot:
    """Equal neighbours of a tree as one place of the template, with the slots in them."""

    kind: str
    inner: list[Slot]

    def size(self) -> int:
        return 1 + sum(s.size() for s in self.inner)


def _slots(nodes: list[Node], depth: int = 30) -> list[Slot]:
    """Merge neighbours of one kind, so that pages with more paragraphs have the same slots."""
    runs: list[list[Node]] = []
    for node in nodes:
        if node.content and node.tag not in INLINE:
            if runs and runs[-1][0].kind == node.kind:
                runs[-1].append(node)
            else:
                runs.append([node])
    return [
        Slot(run[0].kind, _slots([c for n in run for c in n.children if isinstance(c, Node)], depth - 1) if depth else [])
        for run in runs
    ]


def match(a: list[Slot], b: list[Slot]) -> int:
    """Simple tree matching: the most slots that can be paired in order, parents with parents."""
    before = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            paired = before[j] + 1 + match(x.inner, y.inner) if x.kind == y.kind else 0
            row.append(max(before[j + 1], row[j], paired))
        before = row
    return before[-1]


def alike(a: list[Slot], b: list[Slot], share: float = 0.6) -> bool:
    """Whether two trees match in most of their slots, so that their pages have one layout."""
    sizes = [sum(s.size() for s in slots) for slots in (a, b)]
    least = share * sum(sizes)
    return 2 * min(sizes) >= least and (a == b or 2 * match(a, b) >= least)


def outline(page: Node) -> str:
    """The slots of a page in page order, a line for each: its depth and kind."""
    lines: list[str] = []
    work = [(slot, 0) for slot in reversed(_slots([c for c in page.children if isinstance(c, Node)]))]
    while work:
        slot, depth = work.pop()
        lines.append(f"{depth} {slot.kind}")
        work.extend((s, depth + 1) for s in reversed(slot.inner))
    return "\n".join(lines)


@lru_cache(maxsize=256)
def slots_of(lines: str) -> list[Slot]:
    """The slots that an outline describes."""
    path = [Slot("", [])]
    for line in lines.split("\n") if lines else ():
        depth, kind = line.split(" ", 1)
        del path[int(depth) + 1 :]
        path.append(Slot(kind, []))
        path[-2].inner.append(path[-1])
    return path[0].inner


def article(page: Node, template: set[int]) -> str:
    """All text of the page that isn't its template's, a line for each block."""
    blocks = text_blocks(page)
    own = [b for b in blocks if _key(b) not in template] if template else blocks
    return "\n".join(text for _, text in own or blocks)


def _read_pages(pages: DataFrame) -> DataFrame:
    """``site``, ``outline`` and ``blocks`` (key and length of each different one) of every page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [parse(html.as_py()) for html in batch.column("html")]
            blocks = [sorted({_key(b): len(b[1]) for b in text_blocks(tree)}.items()) for tree in trees]
            blocks = [[{"key": k, "chars": n} for k, n in page] for page in blocks]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("site"), pa.array([outline(t) for t in trees], pa.string()),
                    pa.array(blocks, pa.list_(pa.struct([("key", pa.int64()), ("chars", pa.int64())]))),
                ],
                names=["site", "outline", "blocks"],
            )

    schema = "site string, outline string, blocks array<struct<key: long, chars: long>>"
    return pages.select("site", "html").mapInArrow(read, schema)


def find_layouts(outlines: DataFrame, at_once: int = 16) -> DataFrame:
    """``site``, ``outline`` and ``layout`` for each different ``site`` and ``outline``.

    A few outlines of each site begin a layout, unless they are like one another. All others join
    the first that they are like, and those like none go on to the next round, until none is left.
    """

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, str]] = []
            for site, drawn in zip(batch.column("site").to_pylist(), batch.column("drawn").to_pylist()):
                firsts: list[str] = []
                for own in drawn:
                    if not any(alike(slots_of(first), slots_of(own)) for first in firsts):
                        firsts.append(own)
                found.extend((site, first) for first in firsts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], names=["site", "first"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("first").to_pylist(), batch.column("outline").to_pylist())
            layout = [first if alike(slots_of(first), slots_of(own)) else None for first, own in pairs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("site"), batch.column("outline"), pa.array(layout, pa.string())], names=["site", "outline", "layout"]
            )

    rounds: list[DataFrame] = []
    left = outlines
    while not rounds or not left.isEmpty():
        part = F.pmod(F.xxhash64("outline", F.lit(len(rounds))), F.lit(at_once))
        drawn = left.groupBy("site", part.alias("part")).agg(F.min("outline").alias("outline"))
        drawn = drawn.groupBy("site").agg(F.array_sort(F.collect_list("outline")).alias("drawn"))
        firsts = stored(drawn.mapInArrow(begin, "site string, first string"), "layouts")
        compared = left.join(firsts, "site").select("site", "outline", "first").mapInArrow(
            compare, "site string, outline string, layout string"
        )
        rounds.append(stored(compared.groupBy("site", "outline").agg(F.min("layout").alias("layout")), "layouts-of-pages"))
        left = rounds[-1].where("layout is null").select("site", "outline")
        at_once = min(2 * at_once, 1024)
    return reduce(DataFrame.union, [r.where("layout is not null") for r in rounds])


def site_templates(pages: DataFrame, least: int = 3, share: float = 0.75) -> DataFrame:
    """``site`` and ``template``, the keys of the blocks that pages of one layout have in common.

    All pages count. A block of the template stands on ``share`` of the layout's pages and on
    ``least`` at least: two pages may have a heading in common by chance. Equal pages count
    once, and so do all pages with hardly any text but what most pages have: they are copies.
    """
    read = stored(_read_pages(pages.where(F.col("site").isNotNull() & F.col("html").isNotNull())), "page-blocks")
    layouts = find_layouts(read.select("site", "outline").distinct())
    of_layout = ["site", "layout"]
    placed = stored(
        read.distinct().join(layouts, ["site", "outline"]).select("site", F.xxhash64("layout").alias("layout"), "blocks"),
        "pages-by-layout",
    )

    def frequent(rows: DataFrame) -> DataFrame:
        """Keys on enough pages of each layout. Rows that are ``copy`` count as one page."""
        n = (F.count_if(~F.col("copy")) + F.max(F.col("copy").cast("int"))).alias("n")
        blocks = rows.select(*of_layout, "copy", F.explode("blocks.key").alias("key")).groupBy(*of_layout, "key").agg(n)
        # Written first, so that Spark knows how small it is and leaves the blocks of a large site where they are.
        whole = stored(rows.groupBy(*of_layout).agg(n).withColumnRenamed("n", "pages"), "layout-sizes")
        enough = F.col("n") >= F.greatest(F.lit(least), share * F.col("pages"))
        return blocks.join(whole, of_layout).where(enough).select(*of_layout, "key")

    first = frequent(placed.withColumn("copy", F.lit(False))).groupBy(*of_layout).agg(F.collect_set("key").alias("common"))

    def chars(blocks: F.Column) -> F.Column:
        return F.aggregate(blocks, F.lit(0).cast("long"), lambda n, b: n + b["chars"])

    common = F.filter("blocks", lambda b: F.array_contains("common", b["key"]))
    copy = F.coalesce(chars(common) > 0.8 * chars(F.col("blocks")), F.lit(False))
    judged = placed.join(stored(first, "common-blocks"), of_layout, "left").select(*of_layout, "blocks", copy.alias("copy"))
    return frequent(judged).groupBy("site").agg(F.collect_set("key").alias("template"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its article, a line for each block."""
    known = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", _HOST, 1)).alias("site"))
    known = known.withColumn("site", F.when(F.col("site") != "", F.col("site")))
    templates = stored(site_templates(known), "site-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                article(parse(html.as_py() or ""), set(template.as_py() or ()))
                for html, template in zip(batch.column("html"), batch.column("template"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    return known.join(templates, "site", "left").select("page_id", "url", "html", "template").mapInArrow(extract, schema)
