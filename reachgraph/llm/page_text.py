"""The main text of web pages through wrappers learnt for each host.

Pages of one host come from one template. Each page is a stream of tags and
texts; pages are aligned with each other, and where they differ the wrapper
generalises: a part that only some pages have becomes optional, a part that
comes several times a repeated group, differing texts a slot. The wrapper is a
regular expression without alternatives, so it reads in one way only.

Tasks align the pages they hold, one wrapper for each host, and wrappers are
aligned with each other in the same way, in parts and then the parts. So no task
ever needs all pages of a host. The wrapper tells where the hosts' pages carry
the same words everywhere, which is template text, and which part of a page has
nearly all of what is written for that page, which is the article. Tag names,
classes and ids are hints to this: they rule out menus and the like, and an
article tag says where to look first. How many pages carry a text is told by a
sample of the host's pages in which copies are one page.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgraph.llm import corpus
from reachgraph.llm.url_rules import host_of

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"""
                   r"""|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"""
                   r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Tags within a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Tags that never have an end.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end when the same or a neighbouring tag begins.
OPTIONAL_END = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
#: Tags whose content is never part of an article.
OUTSIDE = frozenset("nav header footer aside form button dialog menu head".split())
#: Words in a class, id or role that mark content around an article.
AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header"
                    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing"
                    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Classes of adverts within a paragraph.
ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|sponsor\w*)(?:$|[\s_-])", re.I)
#: Classes that only say whether a page has such a part.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S+", re.I)
ARTICLE = frozenset(("article", "main"))
PARTS = 16  # per host, in the first of the two steps
PAGES = 3  # different ones that must carry the same text before it counts as the template's
NEARLY_ALL = 0.9  # the share of the host's different pages that must carry it, too, and of its text that the article has
SAMPLE = 64  # pages of a host by which that share is measured; of fewer pages it is exact


def named(attributes: str) -> str:
    """The classes, id and role of a tag."""
    return " ".join(value.strip("\"'") for _, value in ATTRIBUTE.findall(attributes))


@dataclass
class Block:
    path: str  # the block tags down to the text, with their classes and ids
    text: str
    zone: int  # 1 in an article, -1 in a menu, form, advert or the like, -2 in an article within these, 0 elsewhere


def blocks_of(page: str, hints: bool = True) -> list[Block]:
    """The page's texts by block tag, character references decoded, white space as one space.

    Scripts, styles, comments and other raw text are left out, and so are adverts
    within a paragraph. Tags may lack their end; a page that breaks off ends all
    that is open. Without ``hints`` all texts are in zone 0.
    """
    found: list[Block] = []
    path: list[tuple[str, str, int]] = []
    held: list[str] = []
    advert: list[str] = []  # the open tags of an advert within a paragraph, and the text's length before it
    before = at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        advert.clear()
        if text:
            found.append(Block("/".join(step for _, step, _ in path), text, path[-1][2] if path else 0))

    for token in TOKEN.finditer(page):
        held.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            held.append(" " * (tag == "br"))
            if token["close"]:
                if advert and tag == advert[-1]:
                    advert.pop()
                    if not advert:
                        del held[before:]
            elif hints and tag not in EMPTY and (tag == advert[-1] if advert else ADVERT.search(named(token["rest"]))):
                before = before if advert else len(held)
                advert.append(tag)
            continue
        end_block()
        if token["close"]:
            names = [name for name, *_ in path]
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag):]
            continue
        if path and path[-1][0] in OPTIONAL_END.get(tag, "").split():
            path.pop()
        if tag in EMPTY:
            continue
        names = named(token["rest"])
        zone = path[-1][2] if path else 0
        if hints and tag in ARTICLE and not any(name in ARTICLE for name, *_ in path):
            zone = 1 if zone == 0 else -2
        elif hints and (tag in OUTSIDE or (tag not in ("html", "body") and AROUND.search(LAYOUT.sub("", names)))):
            zone = -1
        step = tag + re.sub(r"\d+", "0", f".{names}".replace("/", " ") if names else "")
        path.append((tag, step, zone))
    held.append(page[at:])
    end_block()
    return found


def sampled(pages: list[int], more: list[int]) -> list[int]:
    """The smallest digests of both lists, each once."""
    if pages == more or (len(pages) == SAMPLE and more[0] > pages[-1]):
        return pages
    return sorted({*pages, *more})[:SAMPLE]


@dataclass
class Part:
    """One place of a wrapper. ``text`` is None for a slot.

    ``weight`` sums the squared lengths of all texts that stood there, so that a few
    paragraphs outweigh many short entries of a menu.
    ``pages`` has the digests of the pages with this place, the smallest ``SAMPLE`` of them in order.
    """
    path: str
    text: str | None
    zone: int
    pages: list[int]
    weight: int = 0
    optional: bool = False
    repeated: bool = False

    def joined(self, other: Part, repeated: bool = False) -> Part:
        return Part(self.path, self.text if self.text == other.text else None, self.zone,
                    sampled(self.pages, other.pages), self.weight + other.weight,
                    self.optional or other.optional, repeated or self.repeated or other.repeated)


def folded(parts: list[Part]) -> list[Part]:
    """Neighbouring repeats of up to four places as one repeated group."""
    for size in range(1, 5):
        out: list[Part] = []
        for part in parts:
            out.append(part)
            last, before = out[-size:], out[-2 * size:-size]
            if len(before) == size and [p.path for p in last] == [p.path for p in before]:
                out[-2 * size:] = [a.joined(b, repeated=True) for a, b in zip(before, last, strict=True)]
        parts = out
    return parts


def aligned(wrapper: list[Part], other: list[Part]) -> list[Part]:
    """The least general wrapper of both: a place that only one of them has is optional."""
    paths = [[p.path for p in side] for side in (wrapper, other)]
    if paths[0] == paths[1]:
        return [a.joined(b) for a, b in zip(wrapper, other, strict=True)]
    out: list[Part] = []
    for kind, a, b, c, d in SequenceMatcher(None, *paths, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [x.joined(y) for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            out += [replace(p, optional=True) for p in wrapper[a:b] + other[c:d]]
    return folded(out)


def wrapper_of(page: str, hints: bool = True) -> list[Part]:
    """The page as a wrapper; pages that differ only in menus, adverts and the like have one digest."""
    blocks = blocks_of(page, hints)
    words = "\n".join(b.text for b in blocks if b.zone >= 0).encode("utf-8", "replace")
    digest = [int.from_bytes(hashlib.blake2b(words, digest_size=5).digest())]
    return folded([Part(b.path, b.text, b.zone, digest, weight=len(b.text) ** 2) for b in blocks])


WRAPPER = "host string, part int, wrapper string"


def align_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host and part of the pages of a task."""
    yield from merged((host, part, wrapper_of(page)) for batch in batches
                      for host, part, page in zip(batch["host"], batch["part"], batch["html"], strict=True))


def align_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host and part of the wrappers of a task."""
    yield from merged((host, part, [Part(*p) for p in json.loads(wrapper)]) for batch in batches
                      for host, part, wrapper in zip(batch["host"], batch["part"], batch["wrapper"], strict=True))


def merged(forms: Iterable[tuple[str, int, list[Part]]]) -> Iterator[pd.DataFrame]:
    held: dict[tuple[str, int], list[Part]] = {}
    for host, part, form in forms:
        held[host, part] = aligned(held[host, part], form) if (host, part) in held else form
    for (host, part), wrapper in held.items():
        yield pd.DataFrame([(host, part, json.dumps([astuple(p) for p in wrapper]))], columns=["host", "part", "wrapper"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` for every host of ``pages`` (host, html)."""
    parts = pages.select("host", F.pmod(F.xxhash64("html"), F.lit(PARTS)).cast("int").alias("part"), "html")
    first = parts.mapInPandas(align_pages, WRAPPER).repartition("host", "part").mapInPandas(align_wrappers, WRAPPER)
    return (first.withColumn("part", F.lit(0)).repartition("host").mapInPandas(align_wrappers, WRAPPER)
            .select("host", "wrapper"))


def within(path: str, container: str) -> bool:
    return not container or path == container or path.startswith(f"{container}/")


def layout(wrapper: list[Part]) -> dict:
    """What a reader needs of a wrapper: its template texts, and the container of the article.

    Text counts as the template's only outside articles, on nearly all different
    pages of the host, and where other text varies; else the pages are copies of
    each other. The article's container is the innermost one with nearly all
    other text. Where no tag names an article, it has the pages' titles, too.
    """
    everywhere: list[int] = []
    carriers: dict[tuple[str, str], list[int]] = {}
    for p in wrapper:
        everywhere = sampled(p.pages, everywhere) if everywhere else p.pages
        if p.zone == 0 and p.text is not None:
            carriers[p.path, p.text] = sampled(carriers.get((p.path, p.text), p.pages), p.pages)
    varied = any(p.zone == 0 and p.text is None for p in wrapper)
    fixed = {place for place, pages in carriers.items()
             if varied and len(pages) >= PAGES and len({*pages} & {*everywhere}) >= NEARLY_ALL * len(everywhere)}

    zone = max((p.zone for p in wrapper if p.zone >= 0), default=0)
    own = [p for p in wrapper if p.zone == zone and (p.path, p.text) not in fixed]
    weight: dict[str, int] = {"": 0}
    for p in own:
        steps = p.path.split("/")
        for depth in range(len(steps)):
            container = "/".join(steps[:depth])
            weight[container] = weight.get(container, 0) + p.weight
    titles = [p.path for p in own if zone == 0 and re.match(r"h1\b", p.path.rpartition("/")[2])]
    body = max((c for c, w in weight.items() if w >= NEARLY_ALL * weight[""] and all(within(t, c) for t in titles)),
               key=lambda c: (c.count("/") + bool(c), c))
    return {"fixed": sorted(fixed), "body": body}


def article_of(page: str, fixed: set[tuple[str, str]], body: str, hints: bool = True) -> str:
    """The page's blocks in the article's container, one a line; a page without it is read by its tags alone."""
    found = blocks_of(page, hints)
    inside = [b for b in found if b.zone >= 0 and within(b.path, body)]
    for zone in (1, 0, -2):
        inside = inside or [b for b in found if b.zone == zone]
    return "\n".join(b.text for b in inside if (b.path, b.text) not in fixed)


@F.pandas_udf(T.StringType())
def layout_of(wrappers: pd.Series) -> pd.Series:
    return wrappers.map(lambda w: json.dumps(layout([Part(*p) for p in json.loads(w)])))


@F.pandas_udf(T.StringType())
def article_text(pages: pd.Series, layouts: pd.Series) -> pd.Series:
    """The article's blocks in page order, one a line."""
    known: dict[str, dict] = {}

    def read(page: str, plan: str) -> str:
        if plan not in known:
            known[plan] = json.loads(plan)
            known[plan]["fixed"] = {tuple(place) for place in known[plan]["fixed"]}
        return article_of(page, **known[plan])
    return pd.Series([read(p, w) for p, w in zip(pages, layouts, strict=True)], dtype=object)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    Needs ``url`` and ``html``. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and readers' comments are left out, and so is text
    outside article tags that the host puts on nearly every page. Null or empty pages give an empty text; pages
    without a host share one wrapper. An own column ``text`` is replaced, other
    columns pass through.
    """
    page = F.coalesce("html", F.lit(""))
    host, plan = corpus.unused("_host", pages), corpus.unused("_layout", pages)
    layouts = corpus.store(learn_wrappers(pages.select(host_of(F.col("url")).alias("host"), page.alias("html")))
                           .select(F.col("host").alias(host), layout_of("wrapper").alias(plan)), "page-layouts")
    return (pages.withColumn(host, host_of(F.col("url"))).join(layouts, host, "left")
            .withColumn("text", article_text(page, F.coalesce(plan, F.lit('{"fixed": [], "body": ""}'))))
            .drop(host, plan))


def article_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = corpus.read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
