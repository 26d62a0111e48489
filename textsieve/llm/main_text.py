"""Extract the article from web pages.

Markup tells most of it: menus, footers, forms, adverts and the like are marked as such, and many
pages mark their article. What a page leaves unmarked is compared within its host. The blocks of
a host's pages make one stream of words; two suffixes of that stream that begin with a block and
share their first words are neighbours in its suffix array. Where such neighbours lie on pages of
different content, the block is boilerplate if it stands between differing blocks, or on many of the
host's pages; only the blocks between remain. Copied pages and reprinted stories of several blocks
keep their text, as do passages that marked articles share.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import hashing
from textsieve.llm.sizes import broadcast_if_small
from textsieve.session import materialize

#: Words that two suffixes must share.
SHARED_WORDS = 8
#: Boilerplate of several blocks stands on so many pages of a host at least, and on this share of them.
LEAST_PAGES, LEAST_SHARE = 3, 0.1

_DROPPED = frozenset("head title script style template noscript nav footer aside button select textarea svg iframe object dialog menu".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_NOISE_NAMES = frozenset(
    "advertisement advertising breadcrumb breadcrumbs consent cookie cookies disclaimer menu modal nav navbar navigation newsletter popup".split()
)
# Names that also occur on wrappers of a whole page or article ("has-sidebar", "social science").
_DOUBTFUL_NAMES = frozenset("ad ads advert banner footer notice promo related share sidebar social sponsor sponsored subscribe widget".split())
_NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())


class _Blocks(HTMLParser):
    """Collects (text, whether in a marked article, doubtful elements around it) for each block outside of dropped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, tuple[int, ...]]] = []
        self.whole: set[int] = set()  # doubtful elements around a main element
        self._open: list[tuple[str, bool, bool, tuple[int, ...]]] = []
        self._dropped, self._marked, self._doubts, self._count = False, False, (), 0
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._marked, self._doubts))
        self._text = []

    def _close(self, at: int) -> None:
        del self._open[at:]
        self._dropped, self._marked, self._doubts = self._open[-1][1:] if self._open else (False, False, ())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
            if self._open and self._open[-1][0] == "p":
                self._close(len(self._open) - 1)
        elif tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        told = dict(attrs)
        names = {x for k in ("class", "id") for x in (told.get(k) or "").lower().replace("-", " ").replace("_", " ").split()}
        noise = tag in _DROPPED or tag == "header" and not self._marked or told.get("role") in _NOISE_ROLES
        if tag not in _ARTICLE and tag not in ("html", "body"):
            noise = noise or bool(names & _NOISE_NAMES) or any(x.startswith("comment") for x in names)
            if tag == "form" or names & _DOUBTFUL_NAMES:
                self._count += 1
                self._doubts = (*self._doubts, self._count)
        elif tag == "main":
            self.whole.update(self._doubts)
        self._dropped, self._marked = self._dropped or noise, self._marked or tag in _ARTICLE
        self._open.append((tag, self._dropped, self._marked, self._doubts))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                self._close(i)
                break
            if tag in _INLINE and self._open[i][0] not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self._dropped:
            self._text.append(data)


def blocks_of(html: str) -> tuple[list[str], bool]:
    """The blocks of a page that may be its article, and whether the page marks them as that.

    A form, or an element whose name may mean an advert or a sidebar, goes unless it holds a main element or
    most of the page's text.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    held: Counter[int] = Counter()
    for text, _, doubts in parser.blocks:
        held.update(dict.fromkeys(doubts, len(text)))
    most = sum(len(text) for text, _, _ in parser.blocks) / 2
    blocks = [(text, inside) for text, inside, doubts in parser.blocks if all(x in parser.whole or held[x] > most for x in doubts)]
    marked = [text for text, inside in blocks if inside]
    return (marked, True) if marked else ([text for text, _ in blocks], False)


def _suffix_heads(pages: list[list[str]]) -> list[np.ndarray]:
    """For each page, a hash of the first words of the suffix that begins with each of its blocks."""
    end_of_page = "\0 " * SHARED_WORDS
    texts = [b.encode() for blocks in pages for b in [*blocks, end_of_page]]
    words = hashing.words_of(texts)
    hashes = np.concatenate((words.hashes, np.zeros(SHARED_WORDS, np.uint64)))
    heads = hashing.window_hashes(hashes, SHARED_WORDS)[words.first[:-1]].view(np.int64)
    ends = np.cumsum([len(blocks) + 1 for blocks in pages])
    return [heads[end - len(blocks) - 1 : end - 1] for blocks, end in zip(pages, ends, strict=True)]


def _content_hash(blocks: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(blocks).encode(), digest_size=8).digest(), "little", signed=True)


def _parsed(with_text: bool):
    """Blocks of each page, or the heads of its suffixes and a hash of its blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, part in hashing.slices(batch["html"]):
                pages = [blocks_of(x.decode("utf-8", "replace")) for x in part]
                blocks = [b for b, _ in pages]
                told = {"blocks": blocks} if with_text else {"marked": [m for _, m in pages], "heads": _suffix_heads(blocks), "content": [_content_hash(b) for b in blocks]}
                yield batch.iloc[at : at + len(part)].drop(columns="html").assign(**told)

    return run


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every row of pages (page_id, url, html): page_id, url, text and n_chars.

    Character references are decoded, white space within a block becomes one space, blocks are
    joined by an empty line. Null and empty pages, and those without an article, have empty text.
    Pages of the same content count as one page.
    """
    keyed = pages.select("page_id", "url", F.xxhash64("page_id", "url", "html").alias("key"), hashing.utf8("html"))
    ids = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.drop("html").schema)
    parsed = keyed.mapInPandas(_parsed(True), f"{ids}, blocks array<string>")

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit(""))).alias("host")
    headed = keyed.select("key", host, "html").mapInPandas(_parsed(False), "key long, host string, marked boolean, heads array<long>, content long")
    suffixes = headed.select("key", "host", "marked", "content", "heads", F.posexplode("heads").alias("n", "head"))
    before, behind = F.get("heads", F.col("n") - 1), F.get("heads", F.col("n") + 1)
    sides = F.coalesce(before, behind).alias("before"), F.coalesce(behind, before).alias("behind")
    suffixes = materialize(suffixes.select("key", "host", "marked", "content", "n", "head", *sides))
    found = suffixes.groupBy("host", "head").agg(
        F.count_distinct("content").alias("pages"),
        ((F.min("before") < F.max("before")) & (F.min("behind") < F.max("behind"))).alias("between"),
    )
    hosts = materialize(suffixes.where("n = 0").groupBy("host").agg(F.count_distinct("content").alias("host_pages")))
    many = (F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= LEAST_SHARE * F.col("host_pages"))
    neighbours = found.where("pages > 1").join(broadcast_if_small(hosts), "host").where(F.coalesce("between", F.lit(False)) | many).select("host", "head")
    repeated = (
        suffixes.where("not marked").join(neighbours, ["host", "head"])
        .groupBy("key").agg(F.collect_set("n").alias("repeated"))
    )
    told = parsed.join(broadcast_if_small(materialize(repeated)), "key", "left")
    kept = F.filter("blocks", lambda block, i: ~F.coalesce(F.array_contains("repeated", i), F.lit(False)))
    text = F.array_join(kept, "\n\n")
    return told.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
