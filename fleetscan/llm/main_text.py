"""Main text of web pages.

A page is cut into blocks of text. Blocks inside an article are its main text,
except menus, notices and the like. For text outside any article the pages of a
host decide: the words of their blocks form one stream, a suffix array sorts all
its suffixes, and runs of words that stand on several pages are boilerplate.
Blocks covered by such runs go; the rest stays.

The pages of a large host are compared in groups of bounded size. Runs of words
that several of its groups hold are found by their hashes and sent back to these
groups, so that a host's size does not change what counts as repeated.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm.repeats import run_names
from fleetscan.llm.text import arrow_map, read_table, strings
from fleetscan.session import checkpoint_root

#: Words in the shortest run that counts as repeated.
RUN = 6
#: Bytes of html whose pages are compared at once.
GROUP_BYTES = 8_000_000
#: Up to so many hosts with several groups are broadcast; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000

_PART = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|select|iframe)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^<>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
             "time tt u var wbr".split())
MAIN = {"article", "main"}
#: Elements, and words in class, id or role, that hold no main text.
ASIDE = set("nav footer aside form dialog button head menu".split())
ASIDE_NAMES = set("ad ads adverts advert advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies footer menu modal nav navbar navigation newsletter notice notices popup promo related reply replies "
                  "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_main:
        return True
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return tag not in ("body", "html", *MAIN) and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def page_blocks(page: str) -> list[tuple[str, str]]:
    """Blocks of text in page order with their place: main, aside or other."""
    blocks, parts, stack, place, end = [], [], [], "other", 0

    def close() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append((text, place))
        parts.clear()

    for m in _PART.finditer(page):
        if m.start() > end:
            parts.append(html.unescape(page[end:m.start()]))
        end, tag = m.end(), (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in VOID - {"hr"}:
            continue
        if tag not in INLINE:
            close()
        if m[2]:
            if any(tag == t for t, _ in stack):
                while True:
                    name, outer = stack.pop()
                    if outer != place:
                        close()
                    place = outer
                    if name == tag:
                        break
        elif tag != "hr":
            inner = "aside" if place == "aside" or _is_aside(tag, m[4], place == "main") else "main" if tag in MAIN else place
            stack.append((tag, place))
            if inner != place:
                close()
            place = inner
    parts.append(html.unescape(page[end:]))
    close()
    return blocks


def repeated_words(pages: np.ndarray, words: np.ndarray, run: int) -> np.ndarray:
    """Which words lie in runs of ``run`` words that stand on several pages.

    ``pages`` numbers the page of each word and never falls. The suffix array is
    sorted by doubling, as deep as ``run`` words; no run crosses two pages.
    """
    covered = np.zeros(len(words), bool)
    if len(words) < run:
        return covered
    rank, depth = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while depth < run:
        # Suffixes sorted by 2 * depth words: by the rank of their first and their next ``depth`` words.
        step = min(depth, run - depth)
        rank = np.unique(rank[:-step] * (len(words) + 1) + rank[step:], return_inverse=True)[1]
        depth += step
    start = np.flatnonzero(pages[:len(rank)] == pages[run - 1:])
    suffixes = start[np.argsort(rank[start], kind="stable")]
    if not len(suffixes):
        return covered
    groups = np.flatnonzero(np.append(True, np.diff(rank[suffixes]) != 0))
    several = np.minimum.reduceat(pages[suffixes], groups) < np.maximum.reduceat(pages[suffixes], groups)
    shared = suffixes[np.repeat(several, np.diff(np.append(groups, len(suffixes))))]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, shared, 1)
    np.add.at(change, shared + run, -1)
    return np.cumsum(change[:-1]) > 0


def _runs(pages: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``RUN`` words within one page begin, and their hashes."""
    names = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
    if len(words) < RUN:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    start = np.flatnonzero(pages[:len(pages) - RUN + 1] == pages[RUN - 1:])
    return start, run_names(names, RUN)[start].view(np.int64)


def _content(blocks: list[str]) -> int:
    """A signed 64-bit name of a page's blocks, equal for copies."""
    return xxhash.xxh3_64_intdigest("\n".join(blocks).encode("utf-8", "surrogatepass")) - (1 << 63)


def _choose(pdf: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """Main text of the pages of one group; ``shared`` has its runs that other groups of the host hold too.

    Copies of a page count as one page, so they don't repeat each other.
    """
    different = {_content(blocks): blocks for blocks in pdf["outside"]}
    pages, words, sizes = [], [], []
    for i, blocks in enumerate(different.values()):
        for block in blocks:
            found = block.split()
            words += found
            sizes.append(len(found))
            pages += [i] * len(found)
    codes = pd.factorize(np.array(words, object))[0] if words else np.empty(0, np.int64)
    numbers = np.array(pages, np.int64)
    repeated = repeated_words(numbers, codes, RUN)
    if len(shared):
        start, runs = _runs(numbers, words)
        for i in range(RUN):
            repeated[start[np.isin(runs, shared["run"])] + i] = True
    covered = np.append(0, np.cumsum(repeated))
    ends = np.cumsum([0, *sizes])
    # A block is boilerplate when repeated runs cover over half of it.
    unique = iter(2 * (covered[ends[1:]] - covered[ends[:-1]]) <= np.diff(ends))
    kept = {name: [next(unique) for _ in blocks] for name, blocks in different.items()}
    texts = []
    for main, outside, aside in zip(pdf["main"], pdf["outside"], pdf["aside"]):
        own = [block for block, keep, away in zip(outside, kept[_content(outside)], aside) if keep and not away]
        texts.append("\n\n".join(own) if main is None else main)
    return pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "text": texts})


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. A null, empty or textless
    page has an empty text. Pages without a readable url form one host. Copies of
    a page keep the same text. Rows keep null and repeated ids; other columns are
    ignored.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    known = pages.select("page_id", "url", "html", host.alias("host"))
    large = known.groupBy("host").agg(F.sum(F.octet_length("html")).alias("size")).filter(F.col("size") > GROUP_BYTES)
    large = large.select("host", F.ceil(F.col("size") / GROUP_BYTES).alias("groups")).checkpoint()

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        main, outside, aside = [], [], []
        for page in strings(batch.column("html")):
            blocks = page_blocks(page)
            own = [text for text, place in blocks if place == "main"]
            main.append("\n\n".join(own) if own else None)
            outside.append([text for text, place in blocks if place != "main"])
            aside.append([place == "aside" for _, place in blocks if place != "main"])
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "host": batch.column("host"),
                "main": pa.array(main, pa.string()), "outside": pa.array(outside, pa.list_(pa.string())),
                "aside": pa.array(aside, pa.list_(pa.bool_()))}

    cut = arrow_map(known, ["page_id", "url", "html", "host"],
                    "page_id long, url string, host string, main string, outside array<string>, aside array<boolean>", rows)
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    side = F.broadcast(large) if large.count() <= BROADCAST_HOSTS else large
    group = F.concat_ws(" ", part, "host").alias("group")

    def group_runs(batch: pa.RecordBatch) -> dict[str, object]:
        found: dict[tuple[str, str], dict[int, np.ndarray]] = {}
        for page, *key in zip(strings(batch.column("html")), batch.column("host").to_pylist(), batch.column("group").to_pylist()):
            blocks = [text for text, place in page_blocks(page) if place != "main"]
            words = [w for text in blocks for w in text.split()]
            found.setdefault(tuple(key), {})[_content(blocks)] = np.unique(_runs(np.zeros(len(words), np.int64), words)[1])
        out = []
        for key, pages in found.items():
            # Each run once, with the smallest and the largest name of the pages that hold it.
            run = np.concatenate(list(pages.values()))
            content = np.repeat(np.array(list(pages), np.int64), [len(x) for x in pages.values()])
            order = np.lexsort((content, run))
            run, content = run[order], content[order]
            first = np.flatnonzero(np.append(True, np.diff(run) != 0)[:len(run)])
            last = np.append(first[1:], len(run))[:len(first)] - 1
            out.append(pa.table({"host": pa.array([key[0]] * len(first), pa.string()), "group": pa.array([key[1]] * len(first), pa.string()),
                                 "least": content[first], "most": content[last], "run": run[first]}))
        table = pa.concat_tables(out).combine_chunks()
        return {name: table[name].combine_chunks() for name in table.column_names}

    split = known.join(side, "host").select("html", "host", group)
    runs = arrow_map(split, ["html", "host", "group"], "host string, group string, least long, most long, run long",
                     group_runs)
    holders = runs.groupBy("host", "run").agg(F.collect_set("group").alias("groups"),
                                                (F.min("least") < F.max("most")).alias("differ"))
    holders = holders.filter(F.col("differ") & (F.size("groups") > 1))
    shared = holders.select(F.explode("groups").alias("group"), "run")
    dealt = cut.join(side, "host", "left").select("page_id", "url", "main", "outside", "aside", group)
    return dealt.groupBy("group").cogroup(shared.groupBy("group")).applyInPandas(_choose, "page_id long, url string, text string")


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
