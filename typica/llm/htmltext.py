"""Main text of web pages by consensus on where a host keeps its articles.

Each page's containers are scored by the running text they hold, and the best one's path, made of
tags and classes without numbers, is the page's vote.  Spark counts the votes per host.  Every page
is then extracted again from the containers on the path that most of its host's pages agree on;
only a page that has none of its host's winning paths, or too little text there, uses its own best.
Either is widened to the article around it, so headings, leads and further sections stay.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typica.session import run_dir, write_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']*(?:"[^"<]*"[^>"']*|'[^'<]*'[^>"']*)*)|[^>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is not text; it ends only at their own end tag.
RAW = frozenset("script style textarea title noscript template iframe object svg annotation select xmp noembed noframes".split())
CONTAINERS = frozenset("html body main article section div td th table center blockquote figure ul ol dl".split())
BOILERPLATE = frozenset("nav header footer aside form menu dialog button fieldset head".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output q "
                   "ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr img br input "
                   "math semantics mi mn mo ms mtext mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover".split())
#: Words in class, id or role that mark page furniture rather than the article.
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice notices "
                      "alert popup modal overlay newsletter subscribe subscription signup login menu nav navbar navigation breadcrumb breadcrumbs "
                      "sidebar aside footer masthead header topbar toolbar widget widgets related recommended share sharing social comment comments "
                      "commentlist respond disqus replies pagination pager search skip hidden complementary contentinfo".split())
#: Words that turn such a name into the state of what else the element is, as in no-sidebar or comments-open.
STATES = frozenset("no has with without open closed enabled disabled".split())
#: Furniture that stays out even where it holds most of a page's text.
COMMENTS = frozenset("comment comments commentlist respond disqus replies".split())
#: Words in class, id or role that mark a container of a whole article, as the tags article and main do.
ARTICLE = frozenset("article post hentry entry story main content".split())
#: Blocks that are no link lists, even if all of their text is a link.
TOLD = frozenset("h1 h2 h3 h4 h5 h6 p".split())
WORDS = re.compile(r"[a-z]+")
#: Path votes below this share of a host's pages don't win, so a host has 50 winning paths at most.
MIN_VOTE_SHARE = 0.02
#: A winning path must hold this share of the text under the page's own best container.
MIN_TEXT_SHARE = 0.25
#: And this share where it lies within that container, as the rest is then left out.
MIN_INNER_SHARE = 0.5


@lru_cache(maxsize=4096)
def _marks(attributes: str) -> tuple[frozenset, bool]:
    """Furniture words in an element's class, id and role, and whether they mark an article."""
    names = [set(WORDS.findall(name)) for name in " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split()]
    furniture = [words & FURNITURE for words in names if STATES.isdisjoint(words)]
    return frozenset().union(*furniture), any(not ARTICLE.isdisjoint(words) for words in names)


def _step(tag: str, attributes: str) -> str:
    """A tag with its classes, numbers left out so that generated names agree."""
    found = CLASS.search(attributes) if attributes else None
    names = sorted(set(re.sub(r"\d+", "", "".join(x or "" for x in found.groups())).lower().split())) if found else []
    return ".".join([tag, *names])


class Page:
    """Text blocks of a page in order, each with the innermost container around it.

    Containers know the one around them.  So do pieces of furniture, whose blocks are left out once
    the whole page is read: a form, or an element around an article, stays if it holds most of the text.
    """

    def __init__(self, source: str):
        self.paths: list[str] = []              # of each container, a digest of the tags and classes that lead to it
        self.parents: list[int] = []
        self.articles: set[int] = set()         # containers of a whole article
        self.tagged: set[int] = set()           # those with the tag article
        self.blocks: list[tuple[str, int, int, bool]] = []      # text, container, characters in links, whether it is told
        covers: list[int] = []                  # of each block, the innermost furniture around it
        self.around_furniture, self.always_out = [], []
        stack: list[tuple[str, int, int, bool]] = []            # tag, container and furniture that it closes (or -1), furniture by its tag
        opened: dict[str, int] = defaultdict(int)
        container = cover = -1
        links, run, linked, told, missing = 0, [], 0, False, set()
        at, end, last = 0, len(source), source.rfind(">")

        def flush():
            nonlocal run, linked
            if run:
                text = "".join(run)
                text = " ".join((html.unescape(text) if "&" in text else text).split())
                if text:
                    self.blocks.append((text, container, linked, told))
                    covers.append(cover)
                run, linked = [], 0

        def push(tag: str, is_container: bool, furniture: bool, by_tag: bool, stays_out: bool):
            nonlocal container, cover
            stack.append((tag, container if is_container else -2, cover if furniture else -2, by_tag))
            opened[tag] += 1
            opened["furniture by tag"] += by_tag
            if is_container:
                self.parents.append(container)
                container = len(self.parents) - 1
            if furniture:
                self.around_furniture.append(cover)
                self.always_out.append(stays_out)
                cover = len(self.always_out) - 1

        def pop(to: int):
            nonlocal container, cover
            flush()
            while len(stack) > to:
                tag, outer, around, by_tag = stack.pop()
                opened[tag] -= 1
                opened["furniture by tag"] -= by_tag
                container = container if outer == -2 else outer
                cover = cover if around == -2 else around

        while at < end:
            mark = MARKUP.search(source, at) if at <= last or "<!" in source[at:] else None
            text = source[at:mark.start() if mark else end]
            if text:
                run.append(text)
                linked += len(text) if links else 0
            if not mark:
                break
            at = mark.end()
            if mark[2] is None:
                continue
            tag, attributes = mark[2].lower(), mark[3]
            if tag in INLINE:
                if tag == "a":
                    links = 0 if mark[1] else 1
                elif tag == "br":
                    run.append(" ")
                continue
            if mark[1]:
                if opened[tag]:
                    pop(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
                flush()
                told = False
                continue
            if tag in RAW:
                if not attributes.endswith("/"):
                    close = None if tag in missing else re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(source, at)
                    if not close:
                        missing.add(tag)
                    at = close.end() if close else end if tag in ("script", "style") else at
                continue
            flush()
            if stack and stack[-1][0] not in CONTAINERS and stack[-1][0] not in BOILERPLATE and stack[-1][0] in ("p", tag):
                pop(len(stack) - 1)             # a paragraph ends where another block starts, an item at the next one
            links, told = 0, tag in TOLD
            whole = tag in ("article", "main")
            if (whole or tag == "body") and (opened["furniture by tag"] or opened["head"]):
                # An article can't stand in a menu: the menu was never closed.
                open_ = next((i for i, x in enumerate(stack) if x[3] or tag == "body" and x[0] == "head"), None)
                if open_ is not None:
                    pop(open_)
            found, article = _marks(attributes) if attributes else (frozenset(), False)
            if whole:
                around = cover
                while around >= 0 and self.always_out[around] is True:
                    self.always_out[around], around = None, self.around_furniture[around]
            inside = opened["article"] or opened["main"]
            by_tag = tag in BOILERPLATE and not (tag == "header" and inside)
            furniture = by_tag or tag not in ("html", "body", "main", "header") and bool(found) and not (inside and found <= {"header"})
            if tag in CONTAINERS:
                above = self.paths[container] if container >= 0 else ""
                self.paths.append(blake2b(f"{above}>{_step(tag, attributes)}".encode(), digest_size=12).hexdigest())
                number = len(self.paths) - 1
                if whole or article and tag not in ("html", "body"):
                    self.articles.add(number)
                if tag == "article":
                    self.tagged.add(number)
            if tag in CONTAINERS or tag in BOILERPLATE or furniture:
                may_stay = tag == "form" or (whole or article) and COMMENTS.isdisjoint(found)
                push(tag, tag in CONTAINERS, furniture, by_tag and tag in ("nav", "header", "footer", "aside", "head"), not may_stay)
        flush()
        self._leave_out(covers)

    def _leave_out(self, covers: list[int]) -> None:
        """Keep the blocks that no furniture covers; what may stay isn't furniture if it holds half of the text or more."""
        never = list(self.always_out)
        for i, around in enumerate(self.around_furniture):
            never[i] = bool(never[i]) or around >= 0 and never[around]
        sizes, total = [0] * len(never), 0
        for (text, *_), cover in zip(self.blocks, covers):
            if cover < 0 or not never[cover]:
                total += len(text)
                if cover >= 0:
                    sizes[cover] += len(text)
        for i in range(len(sizes) - 1, -1, -1):
            if self.around_furniture[i] >= 0:
                sizes[self.around_furniture[i]] += sizes[i]
        out = [never[i] or 2 * sizes[i] < total for i in range(len(sizes))]
        for i, around in enumerate(self.around_furniture):
            out[i] = out[i] or around >= 0 and out[around]
        self.blocks = [block for block, cover in zip(self.blocks, covers) if cover < 0 or not out[cover]]

    def best_path(self) -> str | None:
        """The container with most running text; what deeper containers hold counts less the deeper they are."""
        scores: dict[int, float] = defaultdict(float)
        for text, number, linked, _ in self.blocks:
            worth = max(0, len(text) - 2 * linked)
            for depth in range(4):
                if number < 0:
                    break
                scores[number] += worth * 0.6 ** depth
                number = self.parents[number]
        return self.paths[max(scores, key=lambda n: (scores[n], n))] if scores else None

    def _below(self, roots: set[int]) -> list[bool]:
        """Of each container, whether it is one of the roots or lies in one; the last entry is for text in none."""
        found = [False] * (len(self.parents) + 1)
        for number, parent in enumerate(self.parents):
            found[number] = number in roots or found[parent]
        return found

    def under(self, path: str) -> list[str]:
        """Blocks in the containers on a path and, without lists of links and other articles, in the whole article around them."""
        inside = {n for n, p in enumerate(self.paths) if p == path}
        outermost = [-1] * (len(self.parents) + 1)
        for number, parent in enumerate(self.parents):
            outermost[number] = outermost[parent] if outermost[parent] >= 0 else number if number in self.articles else -1
        around: set[int] = set()
        for number in inside:
            while number >= 0 and number not in around:
                around.add(number)
                number = self.parents[number]
        own = self._below(inside)
        whole = self._below({outermost[n] if outermost[n] >= 0 else n for n in inside})
        others = self._below(self.tagged - around)
        return [text for text, n, linked, told in self.blocks
                if own[n] or whole[n] and not others[n] and (told or 2 * linked < len(text))]

    def _within(self, path: str, outer: str) -> bool:
        """Whether containers on a path lie in one on another path."""
        number = self.paths.index(path) if path in self.paths else -1
        number = self.parents[number] if number >= 0 else -1
        while number >= 0 and self.paths[number] != outer:
            number = self.parents[number]
        return number >= 0

    def text(self, winners: list[str]) -> str:
        """Blocks under the first winning path that holds enough of the page's text, joined by newlines."""
        best = self.best_path()
        if best is None:
            return "\n".join(block[0] for block in self.blocks)
        own = self.under(best)
        size = sum(map(len, own))
        for path in winners:
            found = own if path == best else self.under(path)
            enough = MIN_INNER_SHARE if self._within(path, best) else MIN_TEXT_SHARE
            if found and sum(map(len, found)) >= enough * size:
                return "\n".join(found)
        return "\n".join(own)


def _votes(batches):
    for batch in batches:
        paths = [Page(source or "").best_path() for source in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])


def _texts(batches):
    for batch in batches:
        texts = [Page(source or "").text(winners or []) for source, winners in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """All columns of ``pages`` but the source, with ``text``: the article's blocks joined by newlines.

    Null and empty sources give an empty text.  Pages with a null URL or one without a host form one
    group.  A column named ``text`` is replaced.  Repeated pages are repeated in the result, and an empty
    table gives an empty one.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    votes = pages.select(host.alias("host"), F.col(source).alias("source")).mapInArrow(_votes, "host string, path string")
    counted = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes"))
    # The counts are written as they are used twice and their true size decides how Spark joins them.
    folder = run_dir(pages.sparkSession, "page-paths")
    counted = write_table(counted, f"{folder}/votes")
    totals = counted.groupBy("host").agg(F.sum("votes").alias("pages"))
    winners = counted.join(totals, "host").where(F.col("votes") >= MIN_VOTE_SHARE * F.col("pages")).groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path"))).alias("ranked"))
    winners = write_table(winners.select("host", F.col("ranked.path").alias("winners")), f"{folder}/winners")
    kept = [c for c in pages.columns if c not in (source, "text")]
    row = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)])
    known = pages.select(host.alias("host"), row.alias("row"), F.col(source).alias("source")).join(winners, "host", "left")
    kind = known.schema["row"].dataType.simpleString()
    texts = known.select("row", "source", "winners").mapInArrow(_texts, f"row {kind}, text string")
    return texts.select(*[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(kept)], "text")
