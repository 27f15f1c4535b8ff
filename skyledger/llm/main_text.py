"""The main text of web pages, by wrapper induction.

Pages of one host share a template. The trees of a few of them are aligned by
simple tree matching: nodes with the same text on all pages are template, slots
whose text varies are content. The smallest element that holds all of them on
every page becomes the host's wrapper, and every page of the host is read
through it, without the blocks that all of them repeat. Parts that vary but are no article, such as menus and adverts, are
told by their elements and class names.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import balanced, hashed_sample
from skyledger.session import stored
from skyledger.sources.tables import read_table

SAMPLE_PAGES = 6
REPEATING_PAGES = 3  # two pages may share text because one is a copy of the other
MOST = 0.9  # share of the varying text by which an element holds the article
_HIDDEN = "script style template noscript iframe object svg math textarea select title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({'|'.join(_HIDDEN.split())})\b[^>]*>.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>|</?[a-z][^<>]*$""",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that can hold a whole article, unlike headings, paragraphs, lists and tables.
_CONTAINERS = set("article div main section".split())
#: Items that belong to their list or table even when every page has them.
_ITEMS = set("caption dd dt figcaption li tbody tfoot thead tr".split())
#: An element that ends when the same or another of its group begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_BOUNDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
#: Elements, and words in class names, ids and roles, of parts that are not the article.
_OTHER_TAGS = set("nav footer aside form button menu dialog head".split())
_OTHER_MARKS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing about what a part is.
_PLAIN_MARKS = set(
    "area bar block body box button buttons container content form group icons inner item items link links list "
    "message outer panel post posts row section signup slot text title top bottom wrap wrapper".split()
)


@dataclass(frozen=True)
class Wrapper:
    """How to read the pages of a host."""

    path: str = "html"
    holder: str = ""  # path of the innermost element with most of the varying text; none down to it is a part beside the article
    repeated: tuple[int, ...] = ()  # keys of blocks that all pages have

    @staticmethod
    @lru_cache(1000)
    def of(text: str) -> Wrapper:
        return Wrapper(**{k: tuple(v) if isinstance(v, list) else v for k, v in json.loads(text).items()})


@dataclass
class Node:
    tag: str
    classes: str = ""
    marks: str = ""  # classes, id and role
    holds_article: bool = False
    repeated: bool = False
    parts: list[Node | str] = field(default_factory=list)

    @property
    def name(self) -> str:
        """Tag and class names, by which the same node is known on other pages."""
        return f"{self.tag}.{self.classes}" if self.classes else self.tag

    @property
    def nodes(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def parse(page: str) -> Node:
    """The page's elements as a tree; missing and stray end tags are put right as browsers do."""
    root = Node("html")
    stack, last = [root], 0
    open_: Counter[str] = Counter()  # open elements by tag: most end tags that match nothing need no search
    found_tags: set[str] = set()

    def close(tags: set[str], bounds: Container[str] = ()) -> None:
        """End the innermost open element of ``tags``, unless one of ``bounds`` lies within it."""
        if any(open_[t] for t in tags):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in tags:
                    open_.subtract(n.tag for n in stack[i:])
                    del stack[i:]
                    return
                if stack[i].tag in bounds:
                    return

    for found in _TOKEN.finditer(page):
        if found.start() > last:
            stack[-1].parts.append(html.unescape(page[last : found.start()]))
        last = found.end()
        end, tag, rest = found.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if end:
            close({tag})
            continue
        if tag in ("html", "body"):
            continue
        if tag in _BLOCKS:
            close({"p"}, {"table", "td", "th", "div", "article", "section", "li", "blockquote"})
        if tag in _ENDED_BY:
            close(_ENDED_BY[tag], _BOUNDS[tag])
        marks = [(m[0].lower(), "".join(m[1:]).lower().replace("/", " ")) for m in _MARKS.findall(rest)] if rest else []
        classes = " ".join(sorted({w for kind, value in marks if kind == "class" for w in value.split()}))
        node = Node(tag, classes, " ".join(value for _, value in marks))
        stack[-1].parts.append(node)
        if tag in ("article", "main") and tag not in found_tags and not any(n.tag in _OTHER_TAGS for n in stack):
            found_tags.add(tag)
            for holder in (*stack, node):
                holder.holds_article = True
        if tag not in _VOID and not rest.endswith("/"):
            stack.append(node)
            open_[tag] += 1
    stack[-1].parts.append(html.unescape(page[last:]))
    return root


@lru_cache(10_000)
def _names_other(marks: str, whole: bool) -> bool:
    """Whether a class name, id or role has a word of a part beside the article, or with ``whole`` says nothing else."""
    names = [{w for w in re.split(r"[^a-z]+", name) if w} for name in marks.split()]
    return any(words & _OTHER_MARKS and (not whole or words <= _OTHER_MARKS | _PLAIN_MARKS) for words in names)


def is_other(node: Node, in_article: bool) -> bool:
    """Whether an element is a part beside the article; an article's own header belongs to it.

    Class names such as ``has-sidebar`` also stand on what holds the article, so they do not count there. Within
    an article a single word does not decide: ``share-buttons`` are another part, a ``share-price`` is not.
    """
    if node.repeated or node.tag in _OTHER_TAGS or node.tag == "header" and not in_article:
        return True
    return bool(node.marks) and not node.holds_article and _names_other(node.marks, in_article)


def blocks(node: Node) -> list[str]:
    """Text of each block below ``node`` in page order, white space collapsed, without other parts."""
    out: list[str] = []
    line: list[str] = []

    def end() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            out.append(text)

    work: list[tuple[Node | str | None, bool]] = [(node, False)]
    while work:
        part, inside = work.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif part is node or not is_other(part, inside):
            inside = inside or part.tag in ("article", "main")
            if part.tag in _BLOCKS:
                end()
                work.append((None, inside))
            elif part.tag in ("br", "td", "th"):
                line.append(" ")
            work.extend((p, inside) for p in reversed(part.parts))
        elif part.tag in _BLOCKS:
            end()
    end()
    return out


def _slots(node: Node) -> list[list[Node]]:
    """Children by name, in order of appearance: siblings of one name are items of one slot."""
    slots: dict[str, list[Node]] = {}
    for child in node.nodes:
        slots.setdefault(child.name, []).append(child)
    return list(slots.values())


def matched(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes in a largest top-down alignment of two trees that keeps the order of slots."""
    pairs, work = [(a, b)], [(a, b)]
    while work:
        left, right = (_slots(x) for x in work.pop())
        size = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                same = min(len(x), len(y)) if x[0].name == y[0].name else 0
                size[i + 1][j + 1] = max(size[i][j + 1], size[i + 1][j], size[i][j] + same)
        i, j = len(left), len(right)
        while i and j:
            if size[i][j] == size[i - 1][j]:
                i -= 1
            elif size[i][j] == size[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                items = list(zip(left[i], right[j], strict=False))
                pairs += items
                work += items
    return pairs


class _Places:
    """The places of nodes, numbered; nodes of several pages share one if the names down to them are equal."""

    def __init__(self, root: str):
        self._numbers: dict[tuple[int, str], int] = {}
        self.names, self.parents = [root], [0]

    def below(self, parent: int, name: str) -> int:
        found = self._numbers.setdefault((parent, name), len(self.names))
        if found == len(self.names):
            self.names.append(name)
            self.parents.append(parent)
        return found

    def innermost(self, amounts: Counter[int], share: float) -> list[str]:
        """Names down to the innermost place that, with all below it, has ``share`` of the amounts."""
        total = Counter(amounts)
        for place in range(len(self.names) - 1, 0, -1):  # parents have smaller numbers
            total[self.parents[place]] += total[place]
        place = max((i for i in range(len(self.names)) if total[0] and total[i] >= share * total[0]), default=0)
        path = [self.names[place]]
        while place:
            place = self.parents[place]
            path.append(self.names[place])
        return path[::-1]


def induced_wrapper(pages: list[str]) -> Wrapper:
    """The smallest element that holds all text that varies between the pages.

    Within an article it is the whole article, for the sampled pages need not have all of its parts.
    """
    trees = [parse(p) for p in dict.fromkeys(pages)]
    if not trees:
        return Wrapper()
    first = trees[0]
    seen: dict[int, set[str]] = {}
    same: dict[int, int] = {}  # a node of another page to its counterpart on the first
    for other in trees[1:]:
        for a, b in matched(first, other):
            seen.setdefault(id(a), {_own_text(a)}).add(_own_text(b))
            same[id(b)] = id(a)

    def varies(node: Node) -> bool:
        # A slot without a counterpart on other pages varies as well.
        return len(seen.get(same.get(id(node), id(node)), ())) != 1

    places, sizes = _Places(first.name), Counter[int]()
    for tree in trees:
        work = [(tree, 0)]
        while work:
            node, place = work.pop()
            if (size := len(_own_text(node))) and varies(node):
                sizes[place] += size
            work.extend((n, places.below(place, n.name)) for n in node.nodes if n.tag not in _OTHER_TAGS)
    holder = "/".join(places.innermost(sizes, MOST)) if sizes else ""
    slots = Counter[int]()
    for tree in trees:
        _mark_holders(tree, holder)
        work = [(tree, 0, False)]
        while work:
            node, place, inside = work.pop()
            inside = inside or node.tag in ("article", "main")
            if _own_text(node) and varies(node):
                slots[place] += 1
            work.extend((n, places.below(place, n.name), inside) for n in node.nodes if not is_other(n, inside))
    shared = places.innermost(slots, 1)
    tags = [name.split(".")[0] for name in shared]
    articles = [i for i, tag in enumerate(tags) if tag in ("article", "main")]
    last = articles[-1:] or [i for i, tag in enumerate(tags) if tag in _CONTAINERS][-1:] or [0]
    path = "/".join(shared[: last[0] + 1])
    if len(trees) < REPEATING_PAGES:
        return Wrapper(path, holder)
    return Wrapper(path, holder, tuple(sorted(set.intersection(*({key for _, key in _block_keys(t, path)} for t in trees)))))


def _digest(*parts: bytes) -> bytes:
    return blake2b(b"".join(parts), digest_size=8).digest()


def _block_keys(root: Node, wrapper: str) -> Iterator[tuple[Node, int]]:
    """Every block element with text inside the wrapper, with a key of its place and text; lists and tables count as a whole."""
    article = any(name.split(".")[0] in ("article", "main") for name in wrapper.split("/"))
    for top in _at(root, wrapper):
        order = [(top, b"", article, False)]  # node, key of its place, within an article, within a list or table
        for node, place, inside, item in order:  # grows as it is read
            inside = inside or node.tag in ("article", "main")
            order.extend((n, _digest(place, n.name.encode()), inside, item or n.tag in _ITEMS) for n in node.nodes if not is_other(n, inside))
        texts: dict[int, bytes] = {}  # from the leaves up, so that no text is read twice
        for node, place, _, item in reversed(order):
            own = (" ".join(p.split()).encode() if isinstance(p, str) else texts.get(id(p), b"") for p in node.parts)
            if found := b"\0".join(filter(None, own)):
                texts[id(node)] = _digest(found)
                if node is not top and node.tag in _BLOCKS and not item:
                    yield node, int.from_bytes(_digest(place, found))


def _at(root: Node, path: str) -> list[Node]:
    found = [root]
    for name in path.split("/")[1:]:
        found = [n for f in found for n in f.nodes if n.name == name]
    return found


def _mark_holders(root: Node, path: str) -> None:
    """Mark what can hold an article on the way down ``path``."""
    found = [root] if path else []
    for name in [*path.split("/")[1:], ""]:
        for node in found:
            node.holds_article = node.holds_article or node.tag in _CONTAINERS
        found = [n for f in found for n in f.nodes if n.name == name]


def _own_text(node: Node) -> str:
    return " ".join("".join(p for p in node.parts if isinstance(p, str)).split())


def main_text(page: str, wrapper: Wrapper) -> str:
    """The page's blocks inside the wrapper, one a line; of the whole page where the wrapper finds no text."""
    root = parse(page)
    _mark_holders(root, wrapper.holder)
    if wrapper.repeated:
        for node in [n for n, key in _block_keys(root, wrapper.path) if key in wrapper.repeated]:
            node.repeated = True
    text = "\n".join(b for f in _at(root, wrapper.path) for b in blocks(f))
    return text or "\n".join(blocks(root))


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _induced(table: pa.Table) -> pa.Table:
    return pa.table({"host": table["host"][:1], "wrapper": [json.dumps(asdict(induced_wrapper(table["html"].to_pylist())))]})


def _read(page: Column, wrapper: Column) -> Column:
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, wrappers in batches:
            whole = pa.RecordBatch.from_arrays([pages.fill_null(""), wrappers.fill_null("{}")], ["page", "wrapper"])
            yield pa.array(
                [main_text(x, Wrapper.of(w)) for part in balanced(whole, "page") for x, w in zip(*(c.to_pylist() for c in part.columns), strict=True)],
                pa.string(),
            )

    read.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "string")(page, wrapper)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Rows ``(page_id, url, text)``, one for each row of ``pages(page_id, url, html)``.

    A wrapper is learned for each host from SAMPLE_PAGES pages picked by a hash;
    pages without a usable URL share one. Blocks that all sampled pages of a host
    repeat are left out if there are REPEATING_PAGES different ones at least, as
    fewer may be copies of each other. A null page has an empty text. Repeated
    rows come back repeated, other columns are left out, and an empty table gives
    no row. Time grows with a page's length, however deep its elements are nested.
    """
    pages = pages.select("page_id", "url", "html").withColumn("host", _host("url"))
    sample = hashed_sample(pages.where("html is not null"), "host", ["page_id", "url"], SAMPLE_PAGES)
    wrappers = stored(
        sample.select("host", "html").groupBy("host").applyInArrow(_induced, "host string, wrapper string"), "wrappers"
    )
    return pages.join(wrappers, "host", "left").select("page_id", "url", _read(F.col("html"), F.col("wrapper")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.length("text").cast("long"))
