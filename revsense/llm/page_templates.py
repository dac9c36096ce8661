"""Main text of web pages by deducing the template that pages of a host share.

Tags that occur equally often on each page of a group of same-host pages form
an equivalence class. A class is valid if its tags occur once and keep their
order on every page; of a class that doesn't, the tags that keep their rank do. The gaps between the tags of valid classes are slots. What
repeats inside a slot is a list; its items are compared in the same way, which
gives the classes nested in the slot, and so on.

What slots say on all pages decides which hold the main text: those that
repeat themselves while the pages differ belong to the template. Names of tags
and classes are a hint, which the amount of text can overrule.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pages of one host are dealt out to groups of about this many.
GROUP = 100
BROADCAST_HOSTS = 1_000_000
# Pages with different texts that it takes to tell a slot's role from what it says.
ENOUGH = 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title|head\s*/)(?![\w-])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i img kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_LOOSE = {"p", "br", "hr", "meta", "link", "input", "source", "col", "html", "body", "head"} | _INLINE
_APART = set("nav header footer aside form menu dialog button select".split())
_APART_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " header login menu modal nav navbar navigation newsletter notice notices popup promo related respond search share"
    " sidebar social sponsor sponsored subscribe toolbar widget cookie-banner cookie-notice main-menu main-nav"
    " nav-menu related-posts share-buttons site-footer site-header site-nav social-links".split()
)
# Names of what holds the text itself, whatever else it is called.
_TEXT_NAMES = set("article content entry post story".split())


class _Page:
    """Tags of a page with their places, and its blocks of text with the tag before and what they lie in."""

    def __init__(self, source: str) -> None:
        self.tags: list[str] = []
        self.blocks: list[tuple[int, str, bool, bool]] = []  # tags before, text, apart, in an article
        open_tags: list[tuple[str, bool, bool]] = []
        apart = article = False
        parts: list[str] = []
        slot = at = 0

        def close() -> None:
            if text := " ".join(html.unescape("".join(parts)).split()):
                self.blocks.append((slot, text, apart, article))
            parts.clear()

        for m in _MARKUP.finditer(source):
            parts.append(source[at : m.start()])
            at = m.end()
            if not m[3]:
                continue
            name = m[3].lower()
            if name == "br":
                parts.append(" ")
                continue
            named = " ".join(x or y or z for x, y, z in _NAMES.findall(m[4])).lower() if m[4] else ""
            if name in _INLINE and not named:
                continue
            if name not in _INLINE:
                close()
            if name not in _LOOSE:
                if m[2]:
                    found = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
                    if found is not None:
                        _, apart, article = open_tags[found]
                        del open_tags[found:]
                elif not m[4].endswith("/"):
                    open_tags.append((name, apart, article))
                    names = set(named.split())
                    hints = {name} & _APART | (set() if names & _TEXT_NAMES else names & _APART_NAMES)
                    apart = apart or bool(hints - {"header"} if article else hints)  # an article's header has its title
                    article = article or name in ("article", "main")
            if name not in _INLINE:
                self.tags.append(f"{m[2]}{name} {named}")
                slot = len(self.tags)
        parts.append(source[at:])
        close()


def template(pages: Sequence[Sequence[str]]) -> set[str]:
    """The tags of the valid equivalence classes of pages, each given as its tags in order."""
    seen = defaultdict(list)
    for i, tags in enumerate(pages):
        for tag, n in Counter(tags).items():
            seen[tag].append((i, n))
    kind = {
        tag: tuple(i for i, _ in found)
        for tag, found in seen.items()
        if 2 * len(found) >= len(pages) and all(n == 1 for _, n in found)  # repeated tags make up lists inside a slot
    }
    numbers = {pages_with: k for k, pages_with in enumerate(dict.fromkeys(kind.values()))}
    kind = {tag: numbers[pages_with] for tag, pages_with in kind.items()}
    ranks: dict[str, int] = {}
    moved = set()
    for tags in pages:
        reached: Counter[int] = Counter()
        for tag in tags:
            if tag in kind:
                rank = reached[kind[tag]]
                reached[kind[tag]] += 1
                if ranks.setdefault(tag, rank) != rank:
                    moved.add(tag)
    return kind.keys() - moved


def nested_slots(pages: Sequence[Sequence[str]]) -> list[list[int]]:
    """For each page, the slot of the nested template before its first tag and after each of its tags."""
    slots = [[0] * (len(tags) + 1) for tags in pages]
    numbers: dict[tuple, int] = {}
    todo = [(0, [(i, 0, len(tags)) for i, tags in enumerate(pages)])]
    while todo:
        outer, regions = todo.pop()
        own = template([pages[i][a:b] for i, a, b in regions])
        lists = defaultdict(list)
        for i, a, b in regions:
            slot, head, begin = outer, None, a
            for at in range(a, b):
                tag = pages[i][at]
                if tag in own or tag == head or head is None:
                    if head is not None:
                        lists[slot, head].append((i, begin, at))
                    begin = at
                    if tag in own:
                        slot, head = numbers.setdefault((outer, tag), len(numbers) + 1), None
                    else:
                        head = tag
                slots[i][at + 1] = slot
            if head is not None:
                lists[slot, head].append((i, begin, b))
        # What isn't parted any further is a leaf.
        parted = [(key, items) for key, items in lists.items() if items != regions]
        todo += [(numbers.setdefault((*key, "item"), len(numbers) + 1), items) for key, items in parted]
    return slots


def main_texts(sources: Sequence[str | None]) -> list[str]:
    """The main text of each page of one group: blocks in page order, joined by an empty line."""
    pages = [_Page(source or "") for source in sources]
    slots = nested_slots([p.tags for p in pages])
    # A slot that holds both hinted and other text counts as several.
    blocks = [
        [((names[at], apart, article), text) for at, text, apart, article in page.blocks]
        for page, names in zip(pages, slots, strict=True)
    ]
    said, bodies, size = defaultdict(set), defaultdict(set), Counter()
    for slot, text in (block for page in blocks for block in page):
        said[slot].add(text)
        size[slot] += len(text)
    for page in blocks:  # copies of a page say the same everywhere, so they count as one
        body = max((text for slot, text in page if len(said[slot]) > 1), key=len, default="")
        for slot, _ in page:
            bodies[slot].add(body)
    dropped = {slot for slot, texts in said.items() if len(texts) == 1 and len(bodies[slot]) >= ENOUGH}
    amount = Counter()
    for slot in size.keys() - dropped:
        amount[slot[1:]] += size[slot]
    plain = amount[False, False] + amount[False, True]
    dropped |= {slot for slot in size if slot[1] and (size[slot] <= plain or len(bodies[slot]) < ENOUGH)}
    prefer_article = amount[False, True] >= amount[False, False] or len(pages) < ENOUGH
    results = []
    for page in blocks:
        varied = [i for i, (slot, _) in enumerate(page) if slot not in dropped]
        # What all pages say between blocks of the text, such as a heading, is part of it.
        between = range(varied[0], varied[-1]) if varied else ()
        kept = [(slot[2], text) for i, (slot, text) in enumerate(page) if slot not in dropped or (i in between and not slot[1])]
        inside = prefer_article and any(article for article, _ in kept)
        results.append("\n\n".join(text for article, text in kept if article or not inside))
    return results


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; ``pages`` has page_id, url and html.

    Pages are grouped by host, those of large hosts by a hash of their id as
    well, so that no task holds a whole host. A null, empty or broken page has
    the text that can be read from it, at least an empty one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    hosts = rows.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    small = hosts.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    rows = rows.join(F.broadcast(hosts) if small else hosts, "host")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id"), F.col("groups"))).drop("groups")
    kinds = dict(pages.dtypes)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        return group[["page_id", "url"]].assign(text=main_texts(group["html"].tolist()))

    return rows.groupBy("host", "part").applyInPandas(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
