"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer picks the split of a text into vocabulary pieces with the
highest total score. Only the number of pieces is needed here, so the dynamic
programme carries the best score and piece count for each end position; an
Aho-Corasick automaton lists the pieces that end there. Ties go to the longest
last piece, as in the tokenizers that use such vocabularies.

No piece continues past a space that follows another character, so a text's
count is the sum over its words, each with the spaces before it. Words repeat,
so each task keeps the counts of the words it met in a table of bounded size.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from fleetscan.llm.text import arrow_map, chunks, read_table, strings

SPACE = "▁"
#: An unknown character scores so much less than the lowest piece.
UNKNOWN_PENALTY = 10.0
#: A task forgets its words when it remembers more than this.
REMEMBERED = 1_000_000

_WORDS = re.compile(" *[^ ]+| +")


def load_pieces(model_file: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces with their scores from a SentencePiece file, and whether unknown characters become bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return pieces, any(map(model.is_byte, ids))


class WordCounts:
    """Token counts of words, remembered from text to text."""

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool):
        self.automaton = ahocorasick.Automaton()
        for i, (piece, _) in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lengths = np.array([len(piece) for piece, _ in pieces])
        self.scores = np.array([score for _, score in pieces])
        self.byte_fallback = byte_fallback
        self.unknown = self.scores.min() - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        words = [_WORDS.findall(" " + text) if text else [] for text in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        new = set().union(*words).difference(self.counts)
        # Words of similar length take about the same number of steps together.
        new = sorted(new, key=len)
        for part in chunks([len(w) for w in new], 1_000_000):
            self.counts.update(zip(new[part], self.count(new[part]).tolist()))
        return [sum(map(self.counts.__getitem__, w)) for w in words]

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; all words advance together, one character at a time."""
        text = "".join(words).replace(" ", SPACE)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        # Matches: (end in the text, piece). Those that begin in an earlier word don't count.
        found = np.fromiter(self.automaton.iter(text), np.dtype([("end", np.int64), ("piece", np.int32)]))
        at = np.arange(len(text)) - np.repeat(ends - sizes, sizes)
        lengths = self.lengths[found["piece"]]
        inside = at[found["end"]] + 1 >= lengths
        end, length, score = found["end"][inside], lengths[inside], self.scores[found["piece"][inside]]
        alone = np.ones(len(text), bool)
        alone[end[length == 1]] = False
        odd = np.flatnonzero(alone)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[odd]
        size_utf8 = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        end, length = np.append(end, odd), np.append(length, np.ones(len(odd), np.int64))
        score = np.append(score, np.full(len(odd), self.unknown))
        tokens = np.append(np.ones(len(end) - len(odd), np.int64), size_utf8)
        is_odd = np.arange(len(end)) >= len(end) - len(odd)

        # Each word has a place before its first character, so a position is shifted by the word's number.
        place = np.repeat(np.arange(len(words)), sizes) + np.arange(len(text)) + 1
        best, pieces = np.full(len(text) + len(words), -np.inf), np.zeros(len(text) + len(words), np.int64)
        best[ends - sizes + np.arange(len(words))] = 0.0
        after_odd = np.zeros(len(best), bool)
        # By place in the word, longest piece first: one step never meets an end twice.
        longest = int(length.max())
        turn = at[end] * longest + (longest - length)
        turn = turn.astype(np.uint16 if turn.max() < 1 << 16 else np.int64)
        order = np.argsort(turn, kind="stable")
        step = np.flatnonzero(np.append(True, np.diff(turn[order]) != 0))
        for a, b in zip(step, np.append(step[1:], len(order))):
            now = order[a:b]
            to = place[end[now]]
            start = to - length[now]
            value = best[start] + score[now]
            better = value > best[to]
            now, to, start = now[better], to[better], start[better]
            more = tokens[now] if self.byte_fallback else 1 - (is_odd[now] & after_odd[start])
            best[to], pieces[to], after_odd[to] = value[better], pieces[start] + more, is_odd[now]
        return pieces[ends + np.arange(len(words))]


#: The word counts of the vocabulary last used; a worker's next task goes on with them.
_latest: dict[int, WordCounts] = {}


def _word_counts(pieces: list[tuple[str, float]], byte_fallback: bool) -> WordCounts:
    key = hash((tuple(pieces), byte_fallback))
    if key not in _latest:
        _latest.clear()
        _latest[key] = WordCounts(pieces, byte_fallback)
    return _latest[key]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], byte_fallback: bool = True) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document under a unigram vocabulary.

    The text is taken as it is, with one space put before it. Without byte
    fallback, neighbouring unknown characters make one token. Null and empty
    texts have no tokens. Rows keep null and repeated ids; other columns are
    ignored. No piece may hold a space after another character.
    """
    if not pieces or any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
        raise ValueError("pieces must exist and hold spaces only at their start")
    ready: list[WordCounts] = []

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        if not ready:
            ready.append(_word_counts(pieces, byte_fallback))
        texts = strings(batch.column("text"))
        totals = [n for part in chunks([len(t) for t in texts]) for n in ready[0].totals(texts[part])]
        return {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(totals, pa.int64())}

    return arrow_map(docs, ["doc_id", "text"], "doc_id long, n_tokens long", rows)


def count_tokens_query(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document. The vocabulary defaults to piece_bpe_32k.model in $TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, byte_fallback = load_pieces(model_file)
    return count_tokens(read_table(spark, folder, "documents"), pieces, byte_fallback)
