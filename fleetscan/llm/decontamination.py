"""Benchmark decontamination: find test items in documents, small edits included.

Pigeonhole edit matching over words: when an item occurs in a document with at
most e word edits, one of e + 1 pieces of the item occurs there unchanged. An
Aho-Corasick automaton finds all pieces in one pass over the text, and Myers'
bit-parallel algorithm checks the words around each hit for the whole item.

Documents never leave their partition; only the items travel, in blocks of
``BLOCK_CHARS`` characters at most, with one pass over the documents a block.
"""

from __future__ import annotations

import re
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm.text import arrow_map, read_table, strings

#: Most characters of item text sent to the executors at once.
BLOCK_CHARS = 32_000_000
#: Scripts without spaces between words count each character as a word.
_WORDS = re.compile(r"[぀-ヿ㐀-鿿가-힯]|[^\W぀-ヿ㐀-鿿가-힯]+")


def matching_words(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    return _WORDS.findall(text.lower())


def split_pieces(words: list[str], budget: int) -> list[tuple[int, list[str]]]:
    """``budget + 1`` consecutive pieces of nearly equal length with their offsets."""
    cuts = [len(words) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, words[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: list[str], words: list[str]) -> tuple[int, int]:
    """Fewest word edits between ``pattern`` and any run of ``words``, and where that run ends (Myers 1999)."""
    size = len(pattern)
    at: dict[str, int] = {}
    for i, word in enumerate(pattern):
        at[word] = at.get(word, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    plus, minus, score, best = full, 0, size, (size, 0)
    for end, word in enumerate(words, 1):
        equal = at.get(word, 0)
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus) & full, plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        below = equal | minus
        plus, minus = down | ~(below | up) & full, up & below
        best = min(best, (score, end))
    return best


class ItemMatcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.automaton = [], ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            if words := matching_words(text):
                budget = int(len(words) * error_rate)
                for offset, piece in split_pieces(words, budget):
                    pieces.setdefault(f" {' '.join(piece)} ", []).append((len(self.items), offset))
                self.items.append((item_id, words, budget))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Items that occur in the text, each with its fewest edits."""
        found: dict[int, int] = {}
        if not self.items:
            return found
        words = matching_words(text)
        line = f" {' '.join(words)} "
        seen, counted, position = set(), 0, 0
        for end, (length, places) in self.automaton.iter(line):
            begin = end - length + 1
            # Spaces before the piece tell the number of its first word.
            position += line.count(" ", counted, begin) if begin >= counted else -line.count(" ", begin, counted)
            counted = begin
            for item, offset in places:
                item_id, pattern, budget = self.items[item]
                start = position - offset
                if found.get(item_id) == 0 or (item, start) in seen:
                    continue
                seen.add((item, start))
                around = words[max(0, start - budget):max(0, start + len(pattern) + budget)]
                edits, _ = best_match(pattern, around)
                if edits <= budget:
                    found[item_id] = min(edits, found.get(item_id, edits))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.15) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``edits``.

    An item of n words may differ in ``int(n * error_rate)`` inserted, dropped
    or replaced words; letter case, punctuation and white space don't count.
    There is one row per document row and item, with the fewest edits. Null,
    empty and wordless texts match nothing, on either side. Items with equal
    texts are all reported; rows of one item_id with several texts count as one
    item. A null doc_id or item_id is reported as null. Other columns are ignored.
    """
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 2 * chars // BLOCK_CHARS

    def search(block: int) -> DataFrame:
        mine = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        wanted, ready = [tuple(x) for x in mine.collect()], []

        def rows(batch: pa.RecordBatch) -> dict[str, object]:
            if not ready:
                ready.append(ItemMatcher(wanted, error_rate))
            ids, texts = batch.column("doc_id").to_pylist(), strings(batch.column("text"))
            found = [(doc, item, edits) for doc, text in zip(ids, texts) for item, edits in ready[0].find(text).items()]
            return {name: pa.array([x[k] for x in found], pa.int64())
                    for k, name in enumerate(("doc_id", "item_id", "edits"))}

        return arrow_map(docs, ["doc_id", "text"], "doc_id long, item_id long, edits long", rows)

    return reduce(DataFrame.union, map(search, range(blocks)))


def find_leaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items that occur in documents with at most 15% of their words edited."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
