"""Main text of web pages with a site style tree.

The pages of a host are merged into one tree: a node is an element's path, and
holds how often each presentation (its sequence of child elements) and content
(its own text) occurs there.  Nodes that look alike on every page have low
entropy, hence low importance; a branch of a page whose nodes are all
unimportant is template and is removed.  Elements that name their role, such as
``nav`` or a class ``cookie-banner``, are removed by it, unless they are wrapped
around the page's main text.  Standing in an ``article`` or ``main`` element
raises a node's importance.
"""

from __future__ import annotations

import html
import math
import re

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.frames import broadcast_if_small, map_values, read, stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"""
    r"""(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""",
    re.DOTALL,
)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time u var wbr".split())
#: Their content is not markup.
RAW = {"script", "style", "textarea", "title"}
#: What a head may hold; any other element ends it, as its end tag is optional.
IN_HEAD = set("title meta link script style base noscript template".split())
#: They stand or fall with what follows them.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt"}
#: Elements that are never main text.
CHROME = set("head title script style noscript template textarea nav footer button select iframe svg canvas object menu".split())
#: Elements that are not main text unless they are wrapped around it.
WRAPPERS = {"aside", "form", "dialog"}
#: Words in classes, ids and roles of elements that are not main text unless they are wrapped around it.
CHROME_ROLES = set(
    "ad ads adverts advert advertisement sponsored promo banner cookie cookies consent notice alert popup modal menu nav "
    "navigation navbar breadcrumb breadcrumbs sidebar footer header masthead comment comments discussion related "
    "recommended share sharing social newsletter subscribe signup login search pagination pager complementary".split()
)
#: Beside one of these, ``header`` means the head of the main text.
TEXT_ROLES = {"article", "post", "entry", "story", "content"}
MAIN = {"article", "main"}
#: Elements that end an open paragraph or list item of the same name when they start.
REPEATING = {"p", "li", "tr", "td", "th", "dt", "dd", "option"}

#: The more ways of presentation a node has, the more it counts itself against its children.
DAMPING = 0.9
#: Branches less important than this are template.
THRESHOLD = 0.3
#: What standing in an article or main element adds to importance; less than the threshold, as templates stand there too.
MAIN_EVIDENCE = 0.2
#: A host's node is judged once it stands on this many of its pages.
MIN_PAGES = 5


class Page:
    """A page's elements in document order, and its text pieces with the element each stands in."""

    def __init__(self, source: str):
        self.parents, self.names, self.paths, self.chrome, self.main = [-1], [""], [0], [False], [False]
        self.named = [False]
        self.pieces: list[tuple[int, str]] = []
        open_elements, at = [0], 0
        while match := TOKEN.search(source, at):
            self._text(open_elements[-1], source[at : match.start()])
            at = match.end()
            if not match["name"]:
                continue
            name = match["name"].lower()
            if name not in INLINE:
                self.pieces.append((open_elements[-1], " "))
            if match["end"]:
                for depth in range(len(open_elements) - 1, 0, -1):
                    if self.names[open_elements[depth]] == name:
                        del open_elements[depth:]
                        break
                continue
            if self.names[open_elements[-1]] == "head" and name not in IN_HEAD:
                open_elements.pop()
            if name in REPEATING and self.names[open_elements[-1]] == name:
                open_elements.pop()
            if name in VOID:
                continue
            self._open(open_elements[-1], name, match["attributes"])
            if name in RAW:
                end = re.compile(rf"</{name}\b", re.IGNORECASE).search(source, at)
                at = end.start() if end else len(source)
            open_elements.append(len(self.names) - 1)
        self._text(open_elements[-1], source[at:])
        self._drop_named()

    def _text(self, element: int, piece: str) -> None:
        if piece and not self.chrome[element]:
            self.pieces.append((element, html.unescape(piece)))

    def _open(self, parent: int, name: str, attributes: str) -> None:
        roles = " ".join("".join(found) for found in ROLE.findall(attributes)).lower() if "=" in attributes else ""
        main = self.main[parent] or name in MAIN
        named = name in WRAPPERS or name == "header" and not main
        if roles and name not in MAIN and name not in ("html", "body"):
            for role in roles.split():
                words = set(re.split(r"[^a-z0-9]+", role))
                if main or words & TEXT_ROLES:
                    words.discard("header")
                named = named or not words.isdisjoint(CHROME_ROLES)
        self.parents.append(parent)
        self.names.append(name)
        self.paths.append(xxhash.xxh64_intdigest(f"{self.paths[parent]} {name} {roles}") >> 1)
        self.chrome.append(self.chrome[parent] or name in CHROME)
        self.named.append(named)
        self.main.append(main)

    def _drop_named(self) -> None:
        """Drop elements by their role, except those around the largest ``article`` or ``main`` or most of the text."""
        if any(self.named):
            sizes = [0] * len(self.names)
            for element, piece in self.pieces:
                sizes[element] += len(piece.strip())
            for element in range(len(sizes) - 1, 0, -1):  # children come after their parents
                sizes[self.parents[element]] += sizes[element]
            in_main = sum(sizes[e] for e in range(1, len(sizes)) if self.main[e] and not self.main[self.parents[e]])
            around = [name in MAIN and 2 * size > in_main for name, size in zip(self.names, sizes)]
            for element in range(len(sizes) - 1, 0, -1):
                around[self.parents[element]] |= around[element]
            in_article = [False] * len(sizes)
            for element in range(1, len(sizes)):
                parent = self.parents[element]
                in_article[element] = in_article[parent] or self.names[element] == "article"
                wrapper = around[element] or 2 * sizes[element] > sizes[0] and not in_article[element]
                self.chrome[element] |= self.chrome[parent] or self.named[element] and not wrapper
        self.main = [main and not chrome for main, chrome in zip(self.main, self.chrome)]
        self.pieces = [(element, piece) for element, piece in self.pieces if not self.chrome[element]]

    def nodes(self) -> list[tuple[int, int]]:
        """Each path once, with a hash of how its elements are presented and what text they hold themselves."""
        looks: dict[int, list[str]] = {path: [] for path in self.paths}
        for parent, name in zip(self.parents[1:], self.names[1:]):
            looks[self.paths[parent]].append(name)
        for element, piece in self.pieces:
            looks[self.paths[element]].append(f" {piece.strip()}")
        return [(path, xxhash.xxh64_intdigest("\n".join(look)) >> 1) for path, look in looks.items()]

    def text(self, importance: dict[int, tuple[float, int]]) -> str:
        """Main text, given the site's importance and number of looks for some paths; others are important."""
        template = self._template(importance)
        kept = (piece for element, piece in self.pieces if not template[element])
        return " ".join("".join(kept).split())

    def _template(self, importance: dict[int, tuple[float, int]]) -> list[bool]:
        """Whether each element stands in a branch whose elements all have a low composite importance.

        A heading is as important as the element behind it: "Ingredients" on every recipe is no template.
        """
        below, children = [0.0] * len(self.names), [0] * len(self.names)
        composite, following = [1.0] * len(self.names), [0] * len(self.names)
        for element in range(len(self.names) - 1, -1, -1):  # children come after their parents
            own, looks = importance.get(self.paths[element], (1.0, 1))
            own += MAIN_EVIDENCE * self.main[element]
            if children[element]:
                weight = DAMPING**looks
                own = (1 - weight) * own + weight * below[element] / children[element]
            parent = self.parents[element]
            if self.names[element] in HEADINGS:
                own = max(own, composite[following[parent]] if following[parent] else importance.get(self.paths[parent], (1.0, 1))[0])
            composite[element] = own
            if element:
                following[parent] = element
                below[self.parents[element]] += own
                children[self.parents[element]] += 1
        low = [value < THRESHOLD for value in composite]
        for element in range(len(low) - 1, 0, -1):
            low[self.parents[element]] &= low[element]
        return low


def node_importance(pages: DataFrame) -> DataFrame:
    """``site, page_key, nodes``: importance of each page's nodes that its site shares, for ``pages`` of ``site, page_key, html``.

    A list holds nodes of its own page only, however many the site has.  Equal
    pages of a site count as one, so copies do not make their text a template.
    """
    parsed = stored(map_values(pages, "html", _page_nodes, "path array<long>, look array<long>", ["site", "page_key"]))
    nodes = parsed.select("site", "page_key", F.explode(F.arrays_zip("path", "look")).alias("n")).select("site", "page_key", "n.*")
    copies = stored(parsed.groupBy("site", "page_key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    shared = nodes.join(broadcast_if_small(copies), ["site", "page_key"], "left")
    n = F.col("n")
    looks = shared.groupBy("site", "path", "look").agg(F.round(F.sum(1 / F.coalesce("copies", F.lit(1))), 3).alias("n"))
    # Entropy of the looks in units of that of pages which all differ.
    entropy = F.greatest(F.lit(0.0), 1 - F.col("repeats") / (F.col("pages") * F.log("pages")))
    judged = stored(
        looks.groupBy("site", "path")
        .agg(F.sum("n").alias("pages"), F.count(n).cast("int").alias("looks"), F.sum(n * F.log(n)).alias("repeats"))
        .where(F.col("pages") >= MIN_PAGES)
        .select("site", "path", entropy.alias("importance"), "looks")
    )
    return (
        nodes.select("site", "page_key", "path")
        .join(broadcast_if_small(judged), ["site", "path"])
        .groupBy("site", "page_key")
        .agg(F.collect_set(F.struct("path", "importance", "looks")).alias("nodes"))
    )


def _page_nodes():
    return lambda sources: (tuple(zip(*Page(source or "").nodes())) for source in sources)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url, html`` and others) with ``text``, the main text of the whole page, instead of ``html``.

    Null and empty pages have an empty text.  Pages without a host in their
    URL count as one site.  Repeated pages keep their text, each in its row.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    kept = [c for c in pages.columns if c not in ("html", "text")]
    row = F.struct(F.lit(0).alias("__"), *kept).alias("row")
    hosted = pages.select(F.xxhash64(host).alias("site"), F.xxhash64("html").alias("page_key"), "html", row)
    importance = node_importance(hosted.select("site", "page_key", "html"))
    joined = hosted.join(importance, ["site", "page_key"], "left").select("row", F.struct("html", "nodes").alias("page"))

    def make():
        def compute(rows):
            for row in rows:
                importance = {n["path"]: (n["importance"], n["looks"]) for n in row["nodes"] or ()}
                yield (Page(row["html"] or "").text(importance),)

        return compute

    return map_values(joined, "page", make, "text string", ["row"]).select(*[F.col("row")[c].alias(c) for c in kept], "text")


def page_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
