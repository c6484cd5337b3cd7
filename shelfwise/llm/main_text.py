"""Main text of web pages by paths that the pages of a host agree on.

Each page is read into containers (elements such as ``div`` or ``article``) and
blocks of text. Menus, footers, adverts and the like are left out by their tag, role
or class; a class alone does not leave out what holds the page's article. Every page scores its containers and votes for the path of the best
one: tags and classes from the root, with digits generalised. Votes are counted
per host in Spark. In a second reading each page gives the text of all
containers at its host's winning path, or of its own best one if those hold none.

A page is a row, so very large hosts need no special care: votes are partly
counted before they are shuffled, and the winning paths are joined back as a small table.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: White space or a slash between attributes, but not the slash that closes a tag.
GAP = r"(?:\s|/(?!>))"
#: Attributes as browsers read them: a quote opens a value only after ``=``, and any other is an ordinary character.
#: The end of the page ends them too. Nothing is read twice, so the time grows with the length of the page alone.
NAME = r"[^\s/>][^\s/>=]*+"
VALUE = r"""(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)"""
ATTRIBUTES = rf"(?:{GAP}++|{NAME}(?:\s*+=\s*+{VALUE}?+)?+)*+"
TOKENS = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?:svg|math)(?=[\s/]){ATTRIBUTES}/>"
    r"|<(script|style|template|textarea|title|iframe|noscript|svg|math|select|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)((?:[^>=]*+(?=>)|{ATTRIBUTES}))/?(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: The attributes of a tag, each with its whole value.
ATTRIBUTE = re.compile(rf"({NAME})(?:\s*+=\s*+({VALUE}))?")

#: Elements that a page's main text can be the content of, and how much they speak for it.
CONTAINERS = {"body": 0.7, "div": 1.0, "section": 1.0, "td": 1.0, "main": 1.6, "article": 2.0}
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Starting one of these ends an open paragraph; a new item, row or cell ends the one before.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

SIDE_TAGS = {"nav", "footer", "aside", "form", "header", "button", "menu", "dialog", "head"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog"}
SIDE_WORDS = re.compile(
    r"(?:\b|_)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|subscription|toolbar|widgets?)(?:\b|_)",
    re.IGNORECASE,
)
#: What side parts are made of. In an article a side word counts only alone or beside these: a box with the
#: class ``share-buttons`` is a side part, one with ``share-price`` is not.
FRAME_WORDS = set(
    "area bar block body bottom box button buttons card container content footer form group header holder icon icons "
    "inline inner item items layer left link links list main module overlay panel post posts right row section signup "
    "site slot stories story strip text title toggle tools top unit view wrap wrapper".split()
)
#: Readers' comments can be longer than the article, so their length does not speak for them.
COMMENTS = re.compile(r"comments?(?:\b|_)|disqus", re.IGNORECASE)
#: Elements whose text shows that the one around them is no side part; of articles, the longest does.
MAIN_TAGS = {"main", "h1", "article"}
#: Classes of an element that mark it as the article itself.
MAIN_WORDS = re.compile(r"(?:\b|_)(?:article|content|entry|main|post|story|text)(?:\b|_)", re.IGNORECASE)


def side_name(names: str, in_article: bool) -> str | None:
    """The first of an element's classes and ids that calls it a side part."""
    for name in names.split() if SIDE_WORDS.search(names) else ():
        words = [word for word in re.split(r"[\W_\d]+", name) if word]
        others = [word for word in words if not SIDE_WORDS.fullmatch(word)]
        if len(others) < len(words) and not (in_article and set(map(str.lower, others)) - FRAME_WORDS):
            return name
    return None


#: Containers inside one another that have paths of their own; what lies deeper belongs to the last of them.
MOST_NESTED = 500


@dataclass
class SidePart:
    """An element that its class or id ``name`` calls a side part, the one around it, and where its blocks begin and end."""

    name: str
    outer: SidePart | None
    first: int
    last: int = 0
    has_main: bool = False
    dropped: bool = False


@dataclass
class Container:
    """An element with its path, its weight, the side part it lies in, and where its blocks begin and end."""

    path: str
    weight: float
    part: SidePart | None
    first: int
    last: int = 0


def united(elements: Iterable[SidePart | Container]) -> Iterator[slice]:
    """The blocks of elements given in page order, those of nested ones once."""
    at = 0
    for element in elements:
        yield slice(max(at, element.first), max(at, element.last))
        at = max(at, element.last)


@dataclass
class Page:
    """The kept blocks of a page, in order, and its containers."""

    blocks: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    parts: list[SidePart | None] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def unlinked(self) -> list[int]:
        """The length of each block without its links."""
        return [len(block) - linked for block, linked in zip(self.blocks, self.linked)]

    def drop_side_parts(self, named: list[SidePart]) -> None:
        """Drop the elements ``named`` as side parts, in page order, unless they hold the article.

        They do if they have its heading or element, or if those of the same name have
        most of the page's unlinked text. Comments are dropped first if other text is left.
        """
        own = self.unlinked()
        comments = [part for part in named if COMMENTS.match(part.name) and not part.has_main]
        others = list(own)
        for blocks in united(comments):
            others[blocks] = [0] * (blocks.stop - blocks.start)
        if any(others):
            own = others
            for part in comments:
                part.dropped = True
        sizes = [0, *accumulate(own)]
        by_name: dict[str, list[SidePart]] = {}
        for part in named:
            by_name.setdefault(part.name, []).append(part)
        for alike in by_name.values():
            if 2 * sum(sizes[blocks.stop] - sizes[blocks.start] for blocks in united(alike)) <= sizes[-1]:
                for part in alike:
                    part.dropped = part.dropped or not part.has_main
        for part in named:
            part.dropped = part.dropped or (part.outer is not None and part.outer.dropped)
        keep = [part is None or not part.dropped for part in self.parts]
        places = [0, *accumulate(keep)]
        self.blocks, self.linked, self.parts = (
            [x for x, kept in zip(column, keep) if kept] for column in (self.blocks, self.linked, self.parts)
        )
        self.containers = [c for c in self.containers if c.part is None or not c.part.dropped]
        for container in self.containers:
            container.first, container.last = places[container.first], places[container.last]

    def best(self) -> Container | None:
        """The container with the highest score."""
        sizes = [0, *accumulate(self.unlinked())]
        return max(
            self.containers, key=lambda c: (c.weight * (sizes[c.last] - sizes[c.first]), c.path.count(">")), default=None
        )

    def text(self, path: str | None = None) -> str:
        """The blocks of all containers at ``path``, one per line; without any, those of the best container."""
        at_path = united(c for c in self.containers if c.path == path)
        found = [block for blocks in at_path for block in self.blocks[blocks]]
        if not found:
            best = self.best()
            found = self.blocks if best is None else self.blocks[best.first : best.last]
        return "\n".join(found)


def read_page(source: str) -> Page:
    """Read a page; unclosed, misplaced and cut-off tags are tolerated."""
    page = Page()
    # Open elements: tag, its container, whether its text is left out, the side part it is or lies in, and
    # for main elements the unlinked text before them.
    open_elements: list[tuple[str, Container | None, bool, SidePart | None, int | None]] = []
    named_parts: list[SidePart] = []
    part: SidePart | None = None
    unlinked = 0
    longest: tuple[int, SidePart | None] = (0, None)
    parts: list[str] = []
    links = in_article = 0
    linked = 0
    side = False
    path = ""
    nested = 0
    is_open: dict[str, int] = defaultdict(int)

    def flush() -> None:
        nonlocal linked, unlinked
        if parts:
            block = " ".join(html.unescape("".join(parts)).split())
            if block:
                page.blocks.append(block)
                page.linked.append(min(linked, len(block)))
                page.parts.append(part)
                unlinked += len(block) - page.linked[-1]
            parts.clear()
        linked = 0

    def holds_main(part: SidePart | None) -> None:
        while part and not part.has_main:
            part.has_main = True
            part = part.outer

    def close(to: int) -> None:
        nonlocal side, path, nested, links, in_article, part, longest
        after = open_elements[to - 1][3] if to else None
        flush_needed = part is not after or any(element[0] in BLOCKS for element in open_elements[to:])
        if flush_needed:
            flush()
        for tag, container, _, within, before in reversed(open_elements[to:]):
            if within:
                within.last = len(page.blocks)
            if before is not None and unlinked > before:
                if tag != "article":
                    holds_main(within)
                elif unlinked - before > longest[0]:
                    longest = (unlinked - before, within)
            links -= tag == "a"
            in_article -= tag == "article"
            is_open[tag] -= 1
            if container:
                nested -= 1
                container.last = len(page.blocks)
                path = container.path.rpartition(">")[0]
        del open_elements[to:]
        side = open_elements[-1][2] if open_elements else False
        part = after

    at = 0
    for token in TOKENS.finditer(source):
        if token.start() > at and not side:
            parts.append(source[at : token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if token[2]:
            if is_open[tag]:
                close(next(i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == tag))
            continue
        if tag in BLOCKS:
            flush()
            ended = ENDS.get(tag, ()) or {"p"}
            may_end = is_open["p"] or any(map(is_open.__getitem__, ended))
            for i in range(len(open_elements) - 1, -1, -1) if may_end else ():
                name = open_elements[i][0]
                if name in ended or name == "p":
                    close(i)
                    break
                if name in BLOCKS:
                    break
        if tag in VOID:
            parts.append(" " if tag == "br" and not side else "")
            continue
        # Of attributes with the same name the first one counts.
        marks = {k.lower(): v.strip("\"'") for k, v in reversed(ATTRIBUTE.findall(token[4]))} if token[4].strip() else {}
        named = f"{marks.get('class', '')} {marks.get('id', '')}"
        own = tag in SIDE_TAGS and not (tag == "header" and in_article)
        own = own or "hidden" in marks or marks.get("role", "").lower() in SIDE_ROLES
        if own and not side:
            flush()
        side = side or own
        name = None if side or tag in ("body", "html", "article", "main") else side_name(named, in_article > 0)
        if name:
            flush()
            part = SidePart(re.sub(r"\d+", "0", name), part, len(page.blocks))
            named_parts.append(part)
        container = None
        if tag in CONTAINERS and not side and nested < MOST_NESTED:
            nested += 1
            classes = ".".join(sorted(re.sub(r"\d+", "0", marks.get("class", "")).split()))
            path = f"{path}>{tag}.{classes}" if classes else f"{path}>{tag}"
            weight = CONTAINERS[tag] * (1.4 if tag not in ("body", "article") and MAIN_WORDS.search(named) else 1)
            container = Container(path, weight, part, len(page.blocks))
            page.containers.append(container)
        links += tag == "a"
        in_article += tag == "article"
        is_open[tag] += 1
        is_main = tag in MAIN_TAGS and not any(map(COMMENTS.match, named.split()))
        open_elements.append((tag, container, side, part, unlinked if is_main else None))
    if not side:
        parts.append(source[at:])
    flush()
    close(0)
    holds_main(longest[1])
    if named_parts:
        page.drop_side_parts(named_parts)
    return page


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``text`` and ``n_chars`` (code points) of every page.

    White space inside a block becomes one space and blocks are joined by a line
    feed. A null or empty page has an empty text. Pages without a readable host in
    their address use their own best container. Repeated rows and null ids are
    kept; other columns of ``pages`` are ignored.
    """
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"))
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
    rows = rows.withColumn("_host", F.lower(F.regexp_extract("_url", address, 1)))

    @F.arrow_udf("string")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            best = (read_page(source or "").best() for source in batch.to_pylist())
            yield pa.array([c.path if c else "" for c in best], pa.string())

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sources, paths in batches:
            texts = (read_page(s or "").text(p) for s, p in zip(sources.to_pylist(), paths.to_pylist()))
            yield pa.array(list(texts), pa.string())

    votes = rows.filter("_host != ''").select("_host", vote("_html").alias("_path")).groupBy("_host", "_path").count()
    winners = votes.groupBy("_host").agg(F.max(F.struct("count", "_path")).getField("_path").alias("_path"))
    found = rows.join(materialize(winners), "_host", "left").select("_id", "_url", extract("_html", "_path").alias("text"))
    return found.select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), "text").withColumn(
        "n_chars", F.length("text").cast("long")
    )
