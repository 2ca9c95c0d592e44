"""Text quality by perplexity under an n-gram model of trusted text.

Words and pairs of words are counted in all trusted documents. A word's chance
is drawn from its count after the word before it, then from its count anywhere,
and for new words from their spelling: an interpolated modified Kneser-Ney model
over 32 character classes, one per language.

The counts grow with the text, so no task holds them all. They are dealt into
shards by a hash. Texts are dealt into bundles and stored by them. A bundle tells
each shard once what its labelled texts add to the counts of its distinct words and
pairs, and gets the totals back, so a frequent word costs no more than a rare one.
The texts are judged where the answers come together, and are never shuffled.

Trusted documents also set, for each language, the perplexity above which a
document is rejected: a high quantile, so that text like the trusted text is
kept. For this each of them is measured without its own counts, as if it were new.

A few insults hardly move the perplexity of a long text. So each word also has
the odds of standing in a document labelled toxic, and a document is rejected too
if its ``TELLING`` most toxic words together are worse than those of nearly all
trusted documents in its language.
"""

from __future__ import annotations

import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetscan.llm.text import SHARD_BYTES, by_shard, chunks, count_parts, mix64, pack, read_table, strings, unpack
from fleetscan.session import checkpoint_root, new_run_dir

CLASSES = 32
CAPITAL, SPACE, DIGIT, MARK, SIGN, OTHER = range(26, CLASSES)
#: The model of all trusted text, for languages with little of their own.
ANY = ""
#: Stands between the number of a half of the trusted documents and a language.
HALF = "\0"
#: Words of a text that decide whether it is toxic.
TELLING = 3
#: Documents at the usual rate that are added to a word's toxic and trusted ones, so that rare words say little.
PRIOR_DOCS = 3
#: Occurrences at the word's usual rate that are added to those after the word before it.
PRIOR_PAIRS = 20
#: Languages whose n-gram counts a task adds up before it passes them on.
HELD_LANGUAGES = 32
#: The column that deals texts into bundles, and the bundle of counts that need no answer.
BUNDLE, NO_BUNDLE = "__bundle", -1
#: Bytes of text in a bundle (larger ones repeat fewer questions), the fewest bundles, and the most files a task deals them into.
QUESTION_BYTES, LEAST_BUNDLES, MOST_BUCKETS = 16_000_000, 16, 256
#: Characters whose words are found in one numpy pass, few enough for a processor's cache.
WORD_CHUNK = 300_000
#: Columns of measures, and of the spelling models that a document is measured with.
BITS, ODDS, CHARS, OWN_BITS, OWN_ODDS = "__bits", "__odds", "__chars", "__own_bits", "__own_odds"
LANG, OWN_LANG = "__lang", "__own_lang"
ASKED_SCHEMA = "shard long, bundle long, keys binary, counts binary"
ASKED = pa.schema([("shard", pa.int64()), ("bundle", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def _character_class(code: int) -> int:
    char = chr(code)
    kind = unicodedata.category(char)
    if char in ".,":
        return MARK
    if char.isspace() or code < 32:
        return SPACE
    if kind == "Lu":
        return CAPITAL
    if kind[0] == "N":
        return DIGIT
    if kind[0] not in "LM":
        return SIGN
    base = unicodedata.normalize("NFD", char)[0]
    return ord(base) - ord("a") if "a" <= base <= "z" else OTHER


_tables: list[np.ndarray] = []


def _read(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case codes and classes of all characters, and where each text starts.

    Spaces stand before and after a text, so that its n-grams are the same whatever its neighbours.
    """
    if not _tables:
        lower = [chr(c).lower() for c in range(1 << 16)]
        _tables.append(np.array([_character_class(c) for c in range(1 << 16)], np.uint8))
        _tables.append(np.array([ord(x) if len(x) == 1 else c for c, x in enumerate(lower)], np.uint32))
    before = " " * (order - 1)
    codes = np.frombuffer("".join(f"{before}{t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.minimum(codes, (1 << 16) - 1)
    sizes = np.array([len(t) + order for t in texts])
    return np.where(codes == low, _tables[1][low], codes), _tables[0][low].astype(np.int32), np.cumsum(sizes) - sizes


def _grams(classes: np.ndarray, order: int) -> np.ndarray:
    """Numbers of all runs of ``order`` classes."""
    found = np.zeros(len(classes) - order + 1, np.int32)
    for i in range(order):
        found = found * CLASSES + classes[i:i + len(found)]
    return found


def text_grams(texts: list[str], order: int) -> np.ndarray:
    """Numbers of the n-grams that end at each character of the texts and at a space after each."""
    _, classes, starts = _read(texts, order)
    # Leave out what begins in one text and ends in the next.
    return np.delete(_grams(classes, order), (starts[1:, None] - 1 - np.arange(order - 1)).ravel())


@dataclass
class Words:
    """Words of texts, in order: text number, name, name of the pair with the word before (0 for a first word), place and end."""

    text: np.ndarray
    name: np.ndarray
    pair: np.ndarray
    start: np.ndarray
    end: np.ndarray


_known_powers: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse."""
    if not _known_powers or len(_known_powers[0]) < size:
        factor = 0x9E3779B97F4A7C15
        _known_powers[:] = [np.cumprod(np.full(size, x, np.uint64)) for x in (factor, pow(factor, -1, 1 << 64))]
    return [x[:size] for x in _known_powers]


def split_words(codes: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> Words:
    """Runs of letters and digits, and runs of signs, named by their lower-case characters."""
    kind = np.where(classes == SPACE, 0, np.where((classes == MARK) | (classes == SIGN), 1, 2))
    edge = np.flatnonzero(np.diff(kind, prepend=0))
    filled = kind[edge] > 0
    start, end = edge[filled], np.append(edge[1:], len(kind))[filled]
    # Names of words are below those of pairs, so that their counts, which differ in kind, lie together.
    # Sums of characters times powers of an odd number; dividing by the first power makes them the same at any place.
    powers, inverse = _powers(len(codes))
    upto = np.append(np.uint64(0), np.cumsum(mix64(codes.astype(np.uint64), np.uint64(1)) * powers))
    name = mix64((upto[end] - upto[start]) * inverse[start], (end - start).astype(np.uint64)) >> np.uint64(1)
    text = np.searchsorted(starts, start, "right") - 1
    pair = np.zeros(len(name), np.uint64)
    pair[1:] = np.where(text[1:] == text[:-1], mix64(name[:-1], name[1:]) | np.uint64(1 << 63), np.uint64(0))
    return Words(text, name, pair, start, end)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys of one shard, as steps between their highest 36 bits.

    A shard holds a few million keys at most, however large the corpus, so one
    unknown key in some 20,000 is taken for a known one. The lowest 16 bits of a
    step are random and stand as they are; the rest packs smaller without them.
    """
    steps = np.diff((keys >> np.uint64(28)).astype(np.int64), prepend=0)
    return len(steps).to_bytes(8, "little") + steps.astype("<u2").tobytes() + pack(steps >> 16)


def unpack_keys(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.cumsum((unpack(data[8 + 2 * size:]) << 16) + np.frombuffer(data, "<u2", size, 8))


def pack_counts(counts: np.ndarray) -> bytes:
    return pack(counts.T)


def unpack_counts(data: bytes) -> np.ndarray:
    return unpack(data).reshape(3, -1).T


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]))
    return keys[first], np.diff(np.append(first, len(keys)))


@dataclass
class QualityModel:
    """Counts of words by shard, bits per character n-gram by language, and limits by language.

    ``usual`` holds the usual bits per character, ``limit`` the highest accepted
    ones, ``toxic_limit`` the highest accepted log odds of a text's most toxic words.
    """

    order: int
    prior_chars: int
    bits: dict[str, np.ndarray]
    counts: DataFrame | None
    shards: int
    n_trusted: int
    n_toxic: int
    usual: dict[str, float] = field(default_factory=lambda: {ANY: 0.0})
    limit: dict[str, float] = field(default_factory=lambda: {ANY: float("inf")})
    toxic_limit: dict[str, float] = field(default_factory=lambda: {ANY: float("inf")})


def _bundle(parts: int, text: Column) -> Column:
    """The bundle of a document: by its id, so that labels find it, or by its text if it has none."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.when(F.col("doc_id").isNull(), text)), F.lit(parts))


def store_bundles(docs: DataFrame, parts: int) -> DataFrame:
    """Documents with their ``BUNDLE``, stored by it, so that no later step has to shuffle their texts."""
    spark, name = docs.sparkSession, f"bundles_{uuid.uuid4().hex}"
    docs.withColumn(BUNDLE, _bundle(parts, F.col("text"))).write.format("parquet").options(
        **{"path": new_run_dir(spark, "bundles"), "compression": "zstd", "parquet.compression.codec.zstd.level": "6"}
    ).bucketBy(min(max(LEAST_BUNDLES, parts // 3), MOST_BUCKETS), BUNDLE).saveAsTable(name)
    stored = spark.table(name)
    # Only the name goes; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def _marks(table: pa.Table, marks: pa.Table) -> np.ndarray:
    """Whether each document is toxic (1), trusted (0) or not labelled (-1)."""
    known = dict(zip(marks["doc_id"].to_pylist(), marks["toxic"].to_pylist()))
    return np.array([known.get(x, -1) for x in table["doc_id"].to_pylist()], np.int8)


def _text_parts(table: pa.Table) -> Iterator[tuple[slice, list[str]]]:
    """The texts of a bundle, a few at a time, since as Python strings they take several times their size."""
    for part in chunks(pc.fill_null(pc.utf8_length(table["text"]), 0).to_pylist(), WORD_CHUNK):
        yield part, strings(table["text"].slice(part.start, part.stop - part.start))


def ask_counts(stored: DataFrame, marks: DataFrame, order: int, shards: int) -> DataFrame:
    """What each bundle asks each shard: its different words and pairs, with what its own labelled documents add to their counts.

    The counts are occurrences in trusted text, trusted and toxic documents.
    """
    def ask(table: pa.Table, labels: pa.Table) -> pa.Table:
        if not table.num_rows:
            return ASKED.empty_table()
        mark, keys, counted = _marks(table, labels), [np.empty(0, np.uint64)], []
        for part, texts in _text_parts(table):
            words = split_words(*_read(texts, order))
            both, kind = np.append(words.name, words.pair), mark[part][words.text]
            keys.append(_runs(both)[0])
            # Each word once for every document.
            once = np.flatnonzero(kind >= 0)
            once = once[~pd.Series(mix64(words.name[once], words.text[once].astype(np.uint64))).duplicated().to_numpy()]
            counted.append([_runs(x) for x in (both[np.tile(kind == 0, 2)], words.name[once[kind[once] == 0]], words.name[once[kind[once] == 1]])])
        asked = _runs(np.concatenate(keys))[0]
        counts = np.zeros((len(asked), 3), np.int32)
        for columns in counted:
            for column, (found, n) in enumerate(columns):
                counts[np.searchsorted(asked, found), column] += n
        del keys, counted
        at, found, begins = by_shard(asked, shards)
        # Every shard is asked, since each tells its part of the totals.
        cuts = np.append(begins, len(asked))[np.searchsorted(found, np.arange(shards + 1))]
        rows = [at[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table({"shard": np.arange(shards), "bundle": np.full(shards, table[BUNDLE][0].as_py(), np.int64),
                         "keys": [pack_keys(asked[x]) for x in rows], "counts": [pack_counts(counts[x]) for x in rows]}, ASKED)

    return stored.select("doc_id", "text", BUNDLE).groupBy(BUNDLE).cogroup(marks.groupBy(BUNDLE)).applyInArrow(ask, ASKED_SCHEMA)


def _add_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The place of each asked key among the different keys, those keys with their total counts, and how many keys each row asks."""
    keys = [unpack_keys(x) for x in table["keys"].to_pylist()]
    at, different = pd.factorize(np.concatenate(keys))
    counts = np.concatenate([unpack_counts(x) for x in table["counts"].to_pylist()])
    total = np.stack([np.bincount(at, c, len(different)) for c in counts.T], 1).astype(np.int64)
    return at, different, total, [len(x) for x in keys]


def add_counts(asked: DataFrame) -> DataFrame:
    """The counts of all labelled documents, in the form of a bundle that gets no answer."""
    def add(table: pa.Table) -> pa.Table:
        _, keys, total, _ = _add_up(table)
        order = np.argsort(keys)
        order = order[total[order].any(1)]
        return pa.table({"shard": table["shard"][:1], "bundle": [NO_BUNDLE], "keys": [pack_keys(keys[order].astype(np.uint64) << np.uint64(28))],
                         "counts": [pack_counts(total[order])]}, ASKED)

    return asked.groupBy("shard").applyInArrow(add, ASKED_SCHEMA)


def answer_counts(asked: DataFrame) -> DataFrame:
    """For each question the total counts of its keys, with the shard's different trusted words and their occurrences."""
    def answer(table: pa.Table) -> pa.Table:
        at, _, total, sizes = _add_up(table)
        words = total[:, 1] > 0
        found = [pack_counts(total[x]) for x in np.split(at, np.cumsum(sizes)[:-1])]
        return pa.table({"shard": table["shard"], BUNDLE: table["bundle"], "found": pa.array(found, pa.binary()),
                         "words": np.full(len(found), words.sum()), "n": np.full(len(found), total[words, 0].sum())}
                        ).filter(pa.array(table["bundle"].to_numpy() != NO_BUNDLE))

    return asked.groupBy("shard").applyInArrow(answer, f"shard long, {BUNDLE} long, found binary, words long, n long")


def measured(stored: DataFrame, marks: DataFrame, model: QualityModel, columns: list[str]) -> DataFrame:
    """``columns`` of stored documents with their measures.

    ``BITS`` is the total of bits, ``CHARS`` the characters that count, ``ODDS``
    the log odds of the most toxic words. Documents that ``marks`` calls trusted
    also have ``OWN_BITS`` and ``OWN_ODDS``, measured without their own counts.
    """
    order, bits, shards, n_toxic, n_trusted = model.order, model.bits, model.shards, model.n_toxic, model.n_trusted
    numbers = {lang: i for i, lang in enumerate(bits)}
    # Most n-grams never occur and share their bits, so the tables of all languages travel well when compressed.
    tables = [zstandard.compress(np.ascontiguousarray(x).tobytes(), 3) for x in bits.values()]

    def spell(words: Words, grams: np.ndarray, size: np.ndarray, langs: np.ndarray, read: dict[int, np.ndarray]) -> np.ndarray:
        """Bits of each word's characters and the one after it, which ends it."""
        spelling, lang_of = np.zeros(len(grams) + order - 1), np.repeat(langs, size)[order - 1:]
        for number in np.unique(langs):
            rows = np.flatnonzero(lang_of == number)
            if number not in read:
                read[number] = np.frombuffer(zstandard.decompress(tables[number]), np.float32)
            spelling[rows + order - 1] = read[number][grams[rows]]
        upto = np.append(0, np.cumsum(spelling))
        return (upto[words.end + 1] - upto[words.start]).astype(np.float32)

    def measure(text: np.ndarray, first: np.ndarray, spelled: np.ndarray, word: np.ndarray, pair: np.ndarray,
                n_texts: int, n_words: int, n_distinct: int) -> tuple[np.ndarray, np.ndarray]:
        before = np.where(first, 0, np.append(0, word[:-1, 0])[:len(word)])
        # In logarithms, since the chance of a long word's spelling is below the smallest number.
        new = np.log2(max(n_distinct, 1)) - spelled
        with np.errstate(divide="ignore"):
            word_log, pair_log = np.log2(word[:, 0]), np.log2(np.where(first, 0, pair))
        alone = np.logaddexp2(word_log, new) - np.log2(n_words + max(n_distinct, 1))
        after = np.logaddexp2(pair_log, np.log2(PRIOR_PAIRS) + alone) - np.log2(before + PRIOR_PAIRS)
        toxic = np.zeros(n_texts)
        if n_toxic and n_trusted:
            rate = n_toxic / (n_toxic + n_trusted)
            odds = np.log2((word[:, 2] + PRIOR_DOCS * rate) / (word[:, 1] + PRIOR_DOCS * (1 - rate)) * (1 - rate) / rate)
            ranked = np.lexsort((-odds, text))
            telling = ranked[np.arange(len(odds)) - np.searchsorted(text, text) < TELLING]
            toxic = np.bincount(text[telling], odds[telling], n_texts)
        return np.bincount(text, -after, n_texts), toxic

    def measure_all(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        labelled = pc.is_valid(answers["doc_id"])
        trusted = _marks(table, answers.filter(labelled)) == 0
        langs, own_langs = (np.array([numbers.get(x, numbers[ANY]) for x in table[c].to_pylist()], np.int64) for c in (LANG, OWN_LANG))
        # All words of the bundle are held until its keys are known, so only what can't be derived is kept of each.
        out, split, read = np.zeros((5, table.num_rows)), [], {}
        for part, texts in _text_parts(table):
            codes, classes, starts = _read(texts, order)
            words, grams, size = split_words(codes, classes, starts), _grams(classes, order), np.diff(np.append(starts, len(codes)))
            own = spell(words, grams, size, own_langs[part], read)[trusted[part][words.text]] if trusted[part].any() else None
            spelled = spell(words, grams, size, langs[part], read)
            out[2, part] = np.bincount(words.text, words.end - words.start + 1, len(texts))
            at, keys = pd.factorize(np.append(words.name, words.pair))
            rank = np.argsort(keys)
            place = np.empty(len(keys), np.int32)
            place[rank] = np.arange(len(keys), dtype=np.int32)
            split.append((part, np.bincount(words.text, minlength=len(texts)), spelled, own, place[at], keys[rank]))
        del read
        keys = _runs(np.concatenate([x[5] for x in split]))[0]
        answers = answers.filter(pc.invert(labelled)).sort_by("shard")
        counts, (rows, found, begins) = np.zeros((len(keys), 3), np.int64), by_shard(keys, shards)
        for shard, a, b in zip(found, begins, np.append(begins[1:], len(keys))):
            counts[rows[a:b]] = unpack_counts(answers["found"][int(shard)].as_py())
        n_words, n_distinct = pc.sum(answers["n"]).as_py(), pc.sum(answers["words"]).as_py()
        del rows
        for part, size, spelled, own, at, names in split:
            text, n, n_texts = np.repeat(np.arange(len(size)), size), len(spelled), len(size)
            known = counts[np.searchsorted(keys, names)].astype(float)
            word, pair, first = known[at[:n]], known[at[n:], 0], np.zeros(n, bool)
            first[np.flatnonzero(np.diff(text, prepend=-1))] = True
            out[0, part], out[1, part] = measure(text, first, spelled, word, pair, n_texts, n_words, n_distinct)
            if own is not None:
                mine = trusted[part][text]
                text, word, pair = text[mine], word[mine], pair[mine]
                for found, same in ((word[:, 0], at[:n][mine]), (pair, at[n:][mine])):
                    same, _ = pd.factorize(same.astype(np.int64) * n_texts + text)
                    found -= np.bincount(same)[same]
                word[:, 1] -= 1
                out[3, part], out[4, part] = measure(text, first[mine], own, word, pair, n_texts, n_words, n_distinct)
        return out, trusted

    def judge(table: pa.Table, answers: pa.Table) -> pa.Table:
        # A bundle may have labels only.
        out, trusted = measure_all(table, answers) if table.num_rows else (np.zeros((5, 0)), np.zeros(0, bool))
        result = table.select(columns)
        for name, values in ((BITS, out[0]), (ODDS, out[1]), (CHARS, out[2])):
            result = result.append_column(name, pa.array(values))
        for name, values in ((OWN_BITS, out[3]), (OWN_ODDS, out[4])):
            result = result.append_column(name, pa.array(values, mask=~trusted))
        return result

    asked = ask_counts(stored, marks, order, shards)
    answers = answer_counts(asked if model.counts is None else asked.union(model.counts)).unionByName(marks, allowMissingColumns=True)
    schema = StructType([*stored.select(*columns).schema, *(StructField(x, DoubleType()) for x in (BITS, ODDS, CHARS, OWN_BITS, OWN_ODDS))])
    return stored.groupBy(BUNDLE).cogroup(answers.groupBy(BUNDLE)).applyInArrow(judge, schema)


def _count_texts(texts: list[str], order: int) -> np.ndarray:
    """How often each character n-gram occurs in the texts."""
    total = np.zeros(CLASSES ** order, np.int64)
    for part in chunks([len(t) for t in texts], WORD_CHUNK):
        total += np.bincount(text_grams(texts[part], order), minlength=len(total))
    return total


def count_grams(docs: DataFrame, order: int) -> dict[str, np.ndarray]:
    """How often each character n-gram occurs, by language and, as language "", in all text.

    A language has ``CLASSES ** order`` counts, however much text there is.
    """
    def row(lang: str, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"lang": [lang], "counts": [pack(counts)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = [x or ANY for x in batch.column("lang").to_pylist()], strings(batch.column("text"))
            for lang in set(langs):
                found = _count_texts([t for t, x in zip(texts, langs) if x == lang], order)
                totals[lang] = totals[lang] + found if lang in totals else found
                if len(totals) > HELD_LANGUAGES:
                    yield row(lang, totals.pop(lang))
        yield from (row(lang, counts) for lang, counts in totals.items())

    return add_grams(docs.select("lang", "text").mapInArrow(count, "lang string, counts binary"), order)


def add_grams(found: DataFrame, order: int) -> dict[str, np.ndarray]:
    """The sums of packed ``counts`` by ``lang`` and, as language "", of all."""
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(CLASSES ** order, np.int64)
        for data in table["counts"]:
            total += unpack(data.as_py())
        return pa.table({"lang": table["lang"][:1], "part": table["part"][:1], "counts": [pack(total)]})

    # In two steps, so that no task adds up what all others have counted.
    schema, part = "lang string, part int, counts binary", F.pmod(F.spark_partition_id(), F.lit(1000))
    found = found.withColumn("part", part).groupBy("lang", "part").applyInArrow(add, schema).groupBy("lang").applyInArrow(add, schema)
    counts = {lang: unpack(data) for lang, _, data in found.collect()}
    return counts | {ANY: sum(counts.values())} if counts else {}


def kneser_ney(counts: dict[str, np.ndarray], order: int) -> dict[str, np.ndarray]:
    """Bits of every n-gram's last character after the others, by language."""
    return {lang: _character_bits(n, order) for lang, n in counts.items()}


def _character_bits(counts: np.ndarray, order: int) -> np.ndarray:
    levels = [counts]
    while len(levels) < order:
        # Shorter n-grams count the different characters seen before them.
        levels.append((levels[-1].reshape(CLASSES, -1) > 0).sum(0))
    chance = np.full(CLASSES, 1 / CLASSES)
    for n in reversed(levels):
        seen = [max(1, np.count_nonzero(n == k)) for k in (1, 2, 3, 4)]
        rest = seen[0] / (seen[0] + 2 * seen[1])
        discounts = [np.clip(k - (k + 1) * rest * seen[k] / seen[k - 1], 0.05, k - 0.05) for k in (1, 2, 3)]
        cut = np.array([0, *discounts])[np.minimum(n, 3)]
        total = np.repeat(n.reshape(-1, CLASSES).sum(1), CLASSES)
        left = np.repeat(cut.reshape(-1, CLASSES).sum(1), CLASSES)
        lower = np.resize(chance, len(n))
        chance = np.where(total > 0, (n - cut + left * lower) / np.maximum(total, 1), lower)
    return -np.log2(chance).astype(np.float32)


def label_marks(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of all documents that labels call toxic, or good (quality 1) and not toxic."""
    marks = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"), F.max(F.col("quality") == 1).alias("good"))
    return marks.filter("toxic OR good").select("doc_id", "toxic")


def _half_name(other: int, lang: Column) -> Column:
    """The name of a document's language in its half of the trusted documents, or in the other half."""
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)) + other, F.lit(2))
    return F.concat(half.cast("string"), F.lit(HALF), lang)


def spelling_models(found: dict[str, np.ndarray], order: int) -> dict[str, np.ndarray]:
    """Models of all trusted text by language, and of each half, to measure the documents of the other half with.

    The names of ``found`` are those of a half and a language.
    """
    counts: dict[str, np.ndarray] = {}
    for name, n in found.items():
        half, _, lang = name.partition(HALF)
        # The text of all languages, of the language, of the half, and of the language in the half.
        for own in {ANY} if name == ANY else {lang, name, half + HALF} - {ANY}:
            counts[own] = counts.get(own, 0) + n
    return kneser_ney(counts, order)


def count_trusted(stored: DataFrame, marks: DataFrame, lang: Column, order: int) -> dict[str, np.ndarray]:
    """``count_grams`` of the trusted documents, counted where they are stored."""
    def count(table: pa.Table, labels: pa.Table) -> pa.Table:
        good = table.filter(pa.array(_marks(table, labels) == 0))
        names = good["lang"].unique().to_pylist()
        counts = [pack(_count_texts(strings(good["text"].filter(pc.equal(good["lang"], name))), order)) for name in names]
        return pa.table({"lang": pa.array(names, pa.string()), "counts": pa.array(counts, pa.binary())})

    named = stored.select("doc_id", lang.alias("lang"), "text", BUNDLE)
    return add_grams(named.groupBy(BUNDLE).cogroup(marks.groupBy(BUNDLE)).applyInArrow(count, "lang string, counts binary"), order)


def fit_and_measure(docs: DataFrame, labels: DataFrame, columns: list[str], order: int = 4, quantile: float = 0.99,
                    toxic_quantile: float = 0.995, prior_chars: int = 60, min_trusted: int = 30) -> tuple[QualityModel, DataFrame]:
    """Fit the model on the labelled documents, and measure all documents on the way.

    Returns the model and ``columns`` of the documents with their measures, which
    are stored. The parameters are those of ``train_quality``.
    """
    spark, marks = docs.sparkSession, label_marks(labels)
    labelled = docs.select("doc_id", "lang").join(marks, "doc_id")
    numbers = {toxic: n for toxic, n in labelled.groupBy("toxic").count().collect()}
    frequent = [lang for lang, in labelled.filter("NOT toxic").groupBy("lang").count().filter(F.col("count") >= min_trusted).select("lang").collect() if lang]
    lang = F.when(F.col("lang").isin(frequent), F.col("lang")).otherwise(ANY)
    parts, shards = count_parts(docs, QUESTION_BYTES, LEAST_BUNDLES), count_parts(docs, SHARD_BYTES)
    stored, marks = store_bundles(docs, parts), marks.withColumn(BUNDLE, _bundle(parts, F.lit(None).cast("string")))
    bits = spelling_models(count_trusted(stored, marks, _half_name(0, lang), order), order) or {ANY: np.zeros(CLASSES ** order, np.float32)}
    model = QualityModel(order, prior_chars, bits, None, shards, numbers.get(False, 0), numbers.get(True, 0))
    path = new_run_dir(spark, "measured")
    measured(stored.withColumns({LANG: lang, OWN_LANG: _half_name(1, lang)}), marks, model, columns).write.parquet(path, compression="zstd")
    found = spark.read.parquet(path)
    held = found.filter(F.col(OWN_BITS).isNotNull() & (F.col(CHARS) > 0)).select(lang.alias("lang"), OWN_BITS, CHARS, OWN_ODDS)
    held = held.filter(F.col("lang") != ANY).union(held.withColumn("lang", F.lit(ANY)))
    usual = held.groupBy("lang").agg((F.sum(OWN_BITS) / F.sum(CHARS)).alias("usual"), F.count("*").alias("n"))
    score = (F.col(OWN_BITS) + prior_chars * F.col("usual")) / (F.col(CHARS) + prior_chars)
    limits = held.join(usual, "lang").groupBy("lang", "usual", "n").agg(
        F.percentile_approx(score, quantile, 10_000), F.percentile_approx(OWN_ODDS, toxic_quantile, 10_000))
    for name, mean, n, limit, toxic_limit in limits.collect():
        if n >= min_trusted or name == ANY:
            model.usual[name], model.limit[name], model.toxic_limit[name] = mean, limit, toxic_limit
    model.bits = {name: table for name, table in bits.items() if HALF not in name}
    model.counts = add_counts(ask_counts(stored, marks, order, shards))
    return model, found


def train_quality(docs: DataFrame, labels: DataFrame, order: int = 4, quantile: float = 0.99, toxic_quantile: float = 0.995,
                  prior_chars: int = 60, min_trusted: int = 30) -> QualityModel:
    """Fit the model and its limits on the documents that labels call good (quality 1, not toxic) and those called toxic.

    ``order`` is that of the spelling model. A language with fewer than ``min_trusted`` trusted
    documents uses the limits and spelling of all languages. Without trusted
    documents there is nothing to compare with, and every document that holds
    text is kept; without toxic ones only the perplexity decides.
    """
    checkpoint_root(docs.sparkSession)
    labelled = docs.select("doc_id", "lang", "text").join(label_marks(labels), "doc_id", "left_semi")
    model, _ = fit_and_measure(labelled, labels, ["doc_id", "lang"], order, quantile, toxic_quantile, prior_chars, min_trusted)
    model.counts = model.counts.checkpoint()
    return model


def _measure_new(docs: DataFrame, model: QualityModel, columns: list[str]) -> DataFrame:
    """Documents with the measures that a fitted model gives them."""
    stored = store_bundles(docs, count_parts(docs, QUESTION_BYTES, LEAST_BUNDLES))
    marks = docs.sparkSession.createDataFrame([], f"doc_id long, toxic boolean, {BUNDLE} long")
    return measured(stored.withColumns({LANG: F.col("lang"), OWN_LANG: F.lit(ANY)}), marks, model, columns)


def _by_lang(values: dict[str, float]) -> Column:
    """The value of a document's language, or of all languages."""
    known = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
    return F.coalesce(F.try_element_at(known, F.col("lang")), F.lit(values[ANY]))


def _bits_per_char(model: QualityModel) -> Column:
    """Usual characters are added to each text, which steadies short ones; a text without words has no figure."""
    prior = F.lit(model.prior_chars)
    return F.when(F.col(CHARS) > 0, (F.col(BITS) + prior * _by_lang(model.usual)) / (F.col(CHARS) + prior))


def _accepted(model: QualityModel) -> Column:
    # The limits are some documents' scores, which rounding may miss.
    good = (_bits_per_char(model) <= _by_lang(model.limit) + 1e-9) & (F.col(ODDS) <= _by_lang(model.toxic_limit) + 1e-6)
    return F.coalesce(good, F.lit(False))


def _judged(found: DataFrame, model: QualityModel) -> DataFrame:
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", F.pow(F.lit(2.0), _bits_per_char(model)).alias("perplexity"),
                        _accepted(model).alias("keep"), F.when(F.col(CHARS) > 0, F.col(ODDS)).alias("toxic_odds"))


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` (per character), ``keep`` and ``toxic_odds`` of each document.

    ``toxic_odds`` adds up the log odds of the document's most toxic words. A
    null, empty or blank text has neither figure and is not kept. A null or
    unknown language is judged by the limits of all languages. Rows keep null
    and repeated ids; other columns are ignored.
    """
    return _judged(_measure_new(docs.select("doc_id", "lang", "text"), model, ["doc_id", "lang"]), model)


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    return _measure_new(docs, model, docs.columns).filter(_accepted(model)).select(*docs.columns)


def judge_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``judge_quality`` by a model of the labelled ones among the documents, with one pass over the texts for both."""
    model, found = fit_and_measure(docs.select("doc_id", "lang", "text"), labels, ["doc_id", "lang"])
    return _judged(found, model)


def keep_good_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``keep_good`` by a model of the labelled ones among the documents, with one pass over the texts for both."""
    model, found = fit_and_measure(docs, labels, docs.columns)
    return found.filter(_accepted(model)).select(*docs.columns)


def judge_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and worst passage of every document, and whether both are as usual for trusted text in its language."""
    return judge_labelled(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
