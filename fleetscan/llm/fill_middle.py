"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A document is cut twice, each time after a whole number of units (words, lines or
characters). A wavelet matrix over four character classes tells how many
characters of a class lie before a position. Each unit ends in a character of
known classes, so their ranks add up to the units that end before a position,
and a bisection on that sum finds where a given unit ends. All texts that a task
handles together share one matrix, so every step covers all their cuts at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm.text import arrow_map, chunks, read_table, strings

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Classes of characters: a letter before another letter, the last letter in a row, a line break, any other.
INNER_LETTER, LAST_LETTER, LINE_BREAK, OTHER = range(4)

#: The classes that end a unit. A word is a run of the letters A to Z, or one other character.
UNIT_ENDS = {
    "word": (LAST_LETTER, LINE_BREAK, OTHER),
    "line": (LINE_BREAK,),
    "character": (INNER_LETTER, LAST_LETTER, LINE_BREAK, OTHER),
}


class BitRanks:
    """Number of ones before any position of a bit sequence."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[:(len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, position: np.ndarray) -> np.ndarray:
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks of each symbol in a sequence of symbols 0 to 3."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in (1, 0):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, BitRanks(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: int, position: np.ndarray) -> np.ndarray:
        """How often the symbol occurs before each position."""
        start, end = np.zeros(1, np.int64), position
        for shift, bits, zeros in self.levels:
            if symbol >> shift & 1:
                start, end = zeros + bits.ones(start), zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start


def character_classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each character of joined texts that end at ``ends``."""
    letter = (codes | 32) - np.uint32(ord("a")) < 26
    goes_on = np.append(letter[1:], False)
    goes_on[ends[ends > 0] - 1] = False
    return np.where(letter, np.where(goes_on, INNER_LETTER, LAST_LETTER),
                    np.where(codes == ord("\n"), LINE_BREAK, OTHER)).astype(np.uint8)


class UnitCuts:
    """Finds the ends of units in texts of which none is empty."""

    def __init__(self, texts: list[str], unit: str):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = character_classes(codes, self.ends)
        self.matrix, self.unit_ends = WaveletMatrix(classes), UNIT_ENDS[unit]
        self.before = self._ended(self.starts)
        # What follows the last end of a unit is a unit too.
        self.n_units = self._ended(self.ends) - self.before + ~np.isin(classes[self.ends - 1], self.unit_ends)

    def _ended(self, position: np.ndarray) -> np.ndarray:
        """Units that end before each position."""
        return sum(self.matrix.rank(c, position) for c in self.unit_ends)

    def after(self, units: np.ndarray) -> np.ndarray:
        """Characters in the first ``units`` units of each text."""
        low, high = self.starts, self.ends
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._ended(middle) - self.before >= units
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low - self.starts


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four pseudo-random numbers below 2**32 that depend on seed and id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, unit: str = "word", plain_percent: int = 10, suffix_first_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """Rewrite each document for fill-in-the-middle training.

    Returns ``doc_id``, ``n`` (units in the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and the new ``text``. ``form`` is one of

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
    * ``plain``: the unchanged text, for ``plain_percent`` of the documents, for
      empty texts and for those that hold one of the marks; the two lengths are null.

    Of the documents that are cut, ``suffix_first_percent`` take the form ``spm``.
    Any part may be empty. Cuts and form depend on ``seed``, id and text alone, so
    repeated rows give equal results. A null text counts as empty, a null id as an
    id of its own. Other columns are ignored.
    """
    if unit not in UNIT_ENDS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_ENDS)}")

    def rewrite(texts: list[str], ids: list[int | None]) -> list[tuple]:
        out: list[tuple] = [(0, "plain", None, None, "")] * len(texts)
        full = [i for i, text in enumerate(texts) if text]
        if not full:
            return out
        cuts = UnitCuts([texts[i] for i in full], unit)
        draws = np.array([_draws(seed, ids[i]) for i in full], np.int64)
        two = np.sort(draws[:, :2] % (cuts.n_units + 1)[:, None], axis=1)
        first, second = cuts.after(two[:, 0]).tolist(), cuts.after(two[:, 1]).tolist()
        plain = (draws[:, 2] % 100 >= 100 - plain_percent).tolist()
        suffix_first = (draws[:, 3] % 100 < suffix_first_percent).tolist()
        for k, (i, n) in enumerate(zip(full, cuts.n_units.tolist())):
            text, a, b = texts[i], first[k], second[k]
            if plain[k] or PREFIX in text or SUFFIX in text or MIDDLE in text:
                out[i] = (n, "plain", None, None, text)
            elif suffix_first[k]:
                out[i] = (n, "spm", a, b - a, "".join((SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b])))
            else:
                out[i] = (n, "psm", a, b - a, "".join((PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b])))
        return out

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        texts, ids = strings(batch.column("text")), batch.column("doc_id").to_pylist()
        done = [row for part in chunks([len(t) for t in texts]) for row in rewrite(texts[part], ids[part])]
        n, form, prefix, middle, text = zip(*done)
        return {"doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int64()), "form": pa.array(form),
                "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                "text": pa.array(text, pa.string())}

    return arrow_map(docs, ["doc_id", "text"],
                     "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string", rows)


def original_text(text: Column, form: Column) -> Column:
    """Put a text that ``fill_in_middle`` rewrote back in order."""
    def part(begin: str, end: str) -> Column:
        return F.split_part(F.split_part(text, F.lit(begin), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(text, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))).otherwise(text))


def fill_in_middle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's training text, and of the text restored from it."""
    examples = fill_in_middle(read_table(spark, folder, "documents"))
    restored = original_text(F.col("text"), F.col("form"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


#: What ``fill_in_middle_query`` returns, in DuckDB's SQL.
FILL_IN_MIDDLE_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS h,
           regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units
    FROM documents),
numbers AS (
    SELECT *, len(units) AS n, ('0x' || h[1:8])::BIGINT % (len(units) + 1) AS a,
           ('0x' || h[9:16])::BIGINT % (len(units) + 1) AS b,
           ('0x' || h[17:24])::BIGINT % 100 AS c, ('0x' || h[25:32])::BIGINT % 100 AS d
    FROM drawn),
parts AS (
    SELECT *, array_to_string(units[1:least(a, b)], '') AS prefix,
           array_to_string(units[least(a, b) + 1:greatest(a, b)], '') AS middle,
           array_to_string(units[greatest(a, b) + 1:], '') AS suffix,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR c >= 90 THEN 'plain'
                WHEN d < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM numbers)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
                        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
