"""Main text of web pages, found with a wrapper induced for each layout of a host.

Pages of one host with the same structure come from the same template.  A few
of them are aligned by simple tree matching: the largest set of node pairs
that keeps parents and order.  Text that varies in aligned nodes is content,
and the node that holds it is where pages are read.  Text that is equal in
aligned nodes there may belong to the template; it does if nearly all
different pages of the layout have it at that place, and is then left out.
What its own markup declares to be a menu, an advert or the like is never
content.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from itertools import combinations, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.shared import in_small_batches, settle

#: A quote only opens a value right after an equals sign; elsewhere it is a character like others.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z", re.S
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that end an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOT_CONTENT = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "svg"}
#: Words in a class, id or role that mark what surrounds an article.
NOT_CONTENT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "promoted", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
#: Classes that are no part of an article even inside it.  The other words can also name a part of its subject.
NEVER_CONTENT = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "disqus", "sponsored"}
#: Text is the template's if so many different pages of a layout, and this share of them, have it at the same place.
LEAST_PAGES, LEAST_SHARE = 3, 0.9
#: What an aligned node counts; an equal text counts 1, so it only decides between matches of as many nodes.
NODE = 1 << 31

#: Elements nested deeper than this lie side by side, as browsers lay them.
DEEPEST = 150


class Node:
    """An element: its tag, the words of its class, id and role, and its elements and texts in order."""

    __slots__ = ("tag", "names", "marks", "parts")

    def __init__(self, tag: str, rest: str = ""):
        self.tag, self.parts = tag, []
        found = [(name.lower(), " ".join((a or b or c).lower().split())) for name, a, b, c in NAMES.findall(rest)] if "=" in rest else []
        self.names = re.sub(r"\d+", "", " ".join(value for _, value in found)) if found else ""
        #: Words of class and role, and the whole id: ids of headings and sections are often made from their titles.
        self.marks = {word for name, value in found for word in ([value] if name == "id" else re.split(r"[^a-z0-9]+", value))}

    @property
    def sign(self) -> str:
        return f"{self.tag}.{self.names}" if self.names else self.tag

    def nodes(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node)]

    def content(self, inside: bool = False) -> bool:
        """Whether the markup lets this be content; ``inside`` an article fewer names speak against it."""
        if self.tag in NOT_CONTENT:
            return False
        if inside or self.tag in HEADINGS or self.tag == "section":
            return not self.marks & (NEVER_CONTENT if inside else NOT_CONTENT_NAMES)
        return self.tag in ("html", "body", "article", "main") and "comment" not in self.names or not (
            self.names and NOT_CONTENT_NAMES.intersection(re.split(r"[^a-z0-9]+", self.names))
        )


def parse(page: str) -> Node:
    """The tree of a page.  Missing end tags are implied as browsers do; a tag cut off at the end is dropped."""
    root = Node("")
    open_, at = [root], 0
    while found := TOKEN.search(page, at):
        if found.start() > at:
            open_[-1].parts.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if depth:
                del open_[depth:]
            continue
        ends = {"p"} if tag in BLOCKS else set()
        ends |= SIBLINGS.get(tag, set())
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in ends:
                del open_[i:]
                break
            if open_[i].tag in BLOCKS and open_[i].tag not in ("p", "li", "dd", "dt", "td", "th"):
                break
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>|\Z", re.I).search(page, at)
            at = end.end()
            continue
        del open_[DEEPEST:]
        node = Node(tag, found["rest"])
        open_[-1].parts.append(node)
        if tag not in VOID and not found["rest"].endswith("/"):
            open_.append(node)
    open_[-1].parts.append(page[at:])
    return root


def text_blocks(top: Node, all_: bool = False, template: frozenset[str] | set[str] = frozenset(), places: dict[int, set[str]] | None = None) -> list[str]:
    """Texts of the blocks below ``top`` in page order, with single spaces; ``all_`` keeps what is not content.

    A place is the path from ``top`` to a block, and its text.  Those in
    ``template`` are left out; a place without text leaves out all below it.
    ``places`` receives the places of each node.
    """
    done, line = [], []

    def known(node: Node, place: str) -> bool:
        if places is not None:
            places.setdefault(id(node), set()).add(place)
        return place in template

    def flush(node: Node, path: str):
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text and not known(node, f"{path}\t{text}"):
            done.append(text)

    def walk(node: Node, block: Node, path: str, inside: bool, heading_only: bool):
        for part in node.parts:
            if isinstance(part, str):
                if not heading_only:
                    line.append(part)
                continue
            if part.tag in ("br", "wbr"):
                line.append(" " if part.tag == "br" else "")
                continue
            below = f"{path}\n{part.sign}"
            if not all_ and (not part.content(inside) or inside and not part.content() and known(part, below + "\t")):
                flush(block, path)
                continue
            own = part.tag in BLOCKS
            if own:
                flush(block, path)
            # A page header is not content; that of an article gives its headings.
            header = part.tag == "header" and not all_
            if not header or inside:
                at = (part, below) if own else (block, path)
                walk(part, *at, inside or part.tag in ("article", "main"), header or heading_only and part.tag not in HEADINGS)
            if own:
                flush(part, below)

    walk(top, top, "", top.tag in ("article", "main"), False)
    flush(top, "")
    return done


class Kinds:
    """Subtrees of two trees, numbered so that equal ones have one number.

    A text that only one of the trees has equals no other, so it is left out.
    ``plain`` is the number of a subtree without its ``rare`` texts too, those
    that few nodes of the two trees share: for the size of a match, subtrees
    without a rare text in common are like their plain ones.
    """

    def __init__(self, *trees: Node):
        self.numbers: dict[tuple, int] = {}
        self.signs, self.texts, self.below, self.plain, self.rare = [], [], [], [], []
        self.sizes: dict[tuple[int, int], int] = {}
        self.of: dict[int, int] = {}
        self.counts = [Counter(), Counter()]
        for tree, count in zip(trees, self.counts):
            waiting = [tree]
            while waiting:
                node = waiting.pop()
                count[own_texts(node)] += 1
                waiting += node.nodes()
        for tree in trees:
            self.add(tree)

    def number(self, sign: str, text: tuple | None, below: tuple[int, ...], plain: int | None = None, rare: frozenset = frozenset()) -> int:
        new = len(self.signs)
        found = self.numbers.setdefault((sign, text, below), new)
        if found == new:
            self.signs.append(sign)
            self.texts.append(text)
            self.below.append(below)
            self.plain.append(new if plain is None else plain)
            self.rare.append(rare)
        return found

    def add(self, node: Node) -> int:
        below = tuple([self.add(x) for x in node.nodes()])
        text = own_texts(node)
        mine, others = (count[text] for count in self.counts)
        few = 0 < mine * others <= 8 * (mine + others)
        rare = [self.rare[x] for x in below if self.rare[x]] + [frozenset([text])] * few
        label = text if mine and others else None
        plain = self.number(node.sign, None if few else label, tuple([self.plain[x] for x in below]))
        self.of[id(node)] = self.number(node.sign, label, below, plain, rare[0] if len(rare) == 1 else frozenset().union(*rare))
        return self.of[id(node)]

    def size(self, left: int, right: int) -> int:
        """Size of the largest match of two subtrees, in units of ``NODE``; equal texts add 1 each."""
        if self.signs[left] != self.signs[right]:
            return 0
        if (left, right) not in self.sizes:
            size = NODE + (self.texts[left] is not None and self.texts[left] == self.texts[right])
            if self.below[left] and self.below[right]:
                *_, last = self.rows(left, right)
                size += int(last[-1])
            self.sizes[left, right] = size
        return self.sizes[left, right]

    def rows(self, left: int, right: int, first: int = 0, row: np.ndarray | None = None):
        """For the first 0, 1, 2 ... children of ``left``: sizes of their largest matches with the first 0, 1, 2 ... of ``right``.

        Starts after the child ``first``, for which ``row`` is known.
        """
        others = self.below[right]
        plain, place = np.unique([self.plain[x] for x in others], return_inverse=True)
        holders = defaultdict(list)
        for j, x in enumerate(others):
            for text in self.rare[x]:
                holders[text].append(j)
        alike: dict[int, np.ndarray] = {}
        row = np.zeros(len(others) + 1, np.int64) if row is None else row
        yield row
        for x in self.below[left][first:]:
            if self.plain[x] not in alike:
                alike[self.plain[x]] = np.array([self.size(self.plain[x], int(y)) for y in plain], np.int64)
            more = alike[self.plain[x]][place]
            for j in {j for text in self.rare[x] for j in holders.get(text, ())}:
                more[j] = self.size(x, others[j])
            row = np.append(0, np.maximum.accumulate(np.maximum(row[1:], row[:-1] + more)))
            yield row

    def children(self, left: int, right: int) -> list[tuple[int, int]]:
        """Positions of the children that the largest match of two subtrees pairs."""
        i, j = len(self.below[left]), len(self.below[right])
        if not i or not j:
            return []
        # Only some rows are kept; those between them are made again on the way back.
        step = isqrt(i) + 1
        kept = [row for k, row in enumerate(self.rows(left, right)) if k % step == 0]
        found = []
        while i and j:
            first = (i - 1) // step * step
            rows = list(islice(self.rows(left, right, first, kept[first // step]), i - first + 1))
            while i > first and j:
                row, before = rows[i - first], rows[i - first - 1]
                if before[j] == row[j]:
                    i -= 1
                elif row[j - 1] == row[j]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    found.append((i, j))
        return found


def own_texts(node: Node) -> tuple[str, ...]:
    return tuple([x for x in node.parts if isinstance(x, str)])


def align(left: Node, right: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: size and pairs of the largest order-preserving match of two trees.

    Of matches with the same size, one with the most equal texts is taken.
    """
    if left.sign != right.sign:
        return 0, []
    kinds = Kinds(left, right)
    found, done = [(left, right)], 0
    while done < len(found):
        a, b = found[done]
        mine, others = a.nodes(), b.nodes()
        found += [(mine[i], others[j]) for i, j in kinds.children(kinds.of[id(a)], kinds.of[id(b)])]
        done += 1
    return len(found), found


def induce(trees: list[Node]) -> str | None:
    """Path to the node with the varying text, from pages of one layout; None if nothing varies."""
    first, constant = trees[0], None
    for other in trees[1:]:
        same = {id(a) for a, b in align(first, other)[1] if text_blocks(a, True) == text_blocks(b, True)}
        constant = same if constant is None else constant & same

    def varying(node: Node) -> int:
        if constant and id(node) in constant or node.tag and not node.content():
            return 0
        own = sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        return own + sum(map(varying, node.nodes()))

    node, path, total = first, [], varying(first)
    while total and node.tag not in ("article", "main"):
        inner = max((x for x in node.nodes() if x.tag in BLOCKS - HEADINGS - {"p"}), key=varying, default=None)
        if inner is None or varying(inner) < 0.9 * total or any(x.tag in HEADINGS for x in node.nodes()):
            break
        node = inner
        path.append(node.sign)
    return "\n".join(path) if total else None


def locate(root: Node, wrapper: str | None) -> Node:
    """The node of a page that is read: the wrapper's, or its article, or the page."""
    node, steps = root, [x for x in (wrapper or "").split("\n") if x not in ("", "html", "body")]
    while node and steps:
        inner = [x for x in node.nodes() if x.sign == steps[0]]
        if inner:
            node, steps = max(inner, key=lambda x: len(x.parts)), steps[1:]
        else:
            node = next((x for x in node.nodes() if x.tag in ("html", "body")), None)
    if node is None or node is root:
        found, waiting = [], [root]
        while waiting:
            x = waiting.pop()
            (found if x.tag in ("article", "main") else waiting).extend([x] if x.tag in ("article", "main") else [y for y in x.nodes() if y.content()])
        node = found[0] if len(found) == 1 else max(found, key=lambda x: sum(map(len, text_blocks(x))), default=root)
    return node


def equal_places(trees: list[Node]) -> list[str]:
    """Places with equal text, or with a name that speaks against content, in aligned nodes of two of the trees."""
    seen = []
    for tree in trees:
        places: dict[int, set[str]] = {}
        text_blocks(tree, places=places)
        top = Node("")
        top.parts = tree.parts
        seen.append((top, places | {id(top): places.get(id(tree), set())}))
    found = set()
    for (left, mine), (right, others) in combinations(seen, 2):
        for a, b in align(left, right)[1]:
            found |= mine.get(id(a), set()) & others.get(id(b), set())
    return sorted(found)


def extract(page: str, wrapper: str | None, template: list[str] | None = None) -> str:
    """Main text of a page: what the node that ``wrapper`` leads to holds besides the template's places."""
    return "\n".join(text_blocks(locate(parse(page), wrapper), template=frozenset(template or ())))


def layout(page):
    """Hash of a page's structure: the kinds of its containers, outside its article if it has one."""
    around = F.substring_index(page, "<article", 1)
    opened = F.regexp_extract_all(around, F.lit(r"(?i)<(?:aside|div|footer|form|header|main|nav|section|table)\b[^>]*"), F.lit(0))
    # Of the attributes only the first class counts, without numbers.
    kinds = F.transform(opened, lambda x: F.regexp_replace(F.lower(x), r"(?s)\s.*?(?=\bclass\s*=|$)|\d+", ""))
    return F.xxhash64(F.array_distinct(kinds), F.contains(page, F.lit("<article")))


def main_texts(pages: DataFrame, pages_per_layout: int = 4) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each page (empty if none).

    Pages of a host with the same layout share a wrapper.  It is proposed by
    aligning ``pages_per_layout`` different pages; all pages of the layout
    decide what text is the template's.  Pages without a url share a host.  A
    null page is empty.  Repeated rows are returned each, other columns
    ignored; an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = in_small_batches(pages).select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("layout", layout(F.col("html")))
    different = pages.filter("html != ''").groupBy("host", "layout", F.xxhash64("html").alias("content")).agg(F.min("page_id").alias("id"))
    place = F.row_number().over(Window.partitionBy("host", "layout").orderBy("content"))
    chosen = settle(different.withColumn("place", place).filter(F.col("place") <= pages_per_layout).select("id", "content"), "sample-pages")
    sample = pages.join(chosen, (F.col("page_id") == F.col("id")) & (F.xxhash64("html") == F.col("content")), "left_semi")
    grouped = sample.groupBy("host", "layout").agg(F.array_sort(F.collect_set("html")).alias("pages"))

    def learn(batches):
        for batch in batches:
            wrappers, places = [], []
            for group in batch.column("pages").to_pylist():
                trees = [parse(page) for page in group]
                wrappers.append(induce(trees))
                places.append(equal_places([locate(tree, wrappers[-1]) for tree in trees]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("layout"), pa.array(wrappers, pa.string()), pa.array(places, pa.list_(pa.string()))],
                ["of", "like", "wrapper", "places"],
            )

    wrappers = settle(grouped.mapInArrow(learn, "of string, like long, wrapper string, places array<string>"), "wrappers")
    same = (F.col("host") == F.col("of")) & (F.col("layout") == F.col("like"))

    def vote(batches):
        for batch in batches:
            rows = []
            for of, like, page, wrapper, places in zip(*(x.to_pylist() for x in batch.columns)):
                seen: dict[int, set[str]] = {}
                text = text_blocks(locate(parse(page), wrapper), template=frozenset(x for x in places if not x.endswith("\t")), places=seen)
                content = int.from_bytes(hashlib.blake2b("\n".join(text).encode(), digest_size=8).digest(), "big", signed=True)
                has = set().union(*seen.values())
                rows += [(of, like, content, i) for i, x in enumerate(places) if x in has] + [(of, like, content, -1)]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int64(), pa.int64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["of", "like", "content", "place"])

    # Pages with the same text besides these places are one page with many addresses.
    open_ = pages.join(wrappers.filter(F.size("places") > 0), same).select("of", "like", "html", "wrapper", "places")
    votes = open_.mapInArrow(vote, "of string, like long, content long, place int").distinct().groupBy("of", "like", "place").count()
    votes = votes.groupBy("of", "like").agg(F.map_from_entries(F.collect_list(F.struct("place", "count"))).alias("votes"))
    enough = lambda x, i: (F.col("votes")[i] >= LEAST_PAGES) & (F.col("votes")[i] >= LEAST_SHARE * F.col("votes")[F.lit(-1)])
    wrappers = settle(wrappers.join(votes, ["of", "like"], "left").select("of", "like", "wrapper", F.filter("places", enough).alias("template")), "templates")

    def read(batches):
        for batch in batches:
            texts = [extract(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("html", "wrapper", "template")))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    wrapped = pages.join(wrappers, same, "left").select("page_id", "url", "html", "wrapper", "template")
    return wrapped.mapInArrow(read, "page_id long, url string, text string")
