"""Finding personal data: e-mail and IP addresses, card and phone numbers, and secrets.

Fixed rules give the base spans. A linear-chain conditional random field over
the shapes of words adds spans that look like them but break a rule, such as a
card number with a mistyped digit, and secrets such as passwords and access keys,
for which there is no rule. It is trained on a small table of labelled lines and
decoded by Viterbi in numpy batches: all lines of a batch advance
together, one word at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm.labelled_text import labelled_rows
from fleetscan.llm.text import arrow_map, chunks, read_table, strings

KINDS = ("email", "ip", "card", "phone", "secret")
#: Kinds that the fixed rules find.
BASE_KINDS = KINDS[:4]
#: Label 0 is ordinary text; label k is kind k - 1.
LABELS = len(KINDS) + 1

Span = tuple[int, int, int]  # start, number of the kind, end (exclusive), in code points

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can't begin inside a run of digits: what fails at its start fails within it too.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans found from each @ outwards, which takes linear time on any text."""
    end, at = 0, text.find("@")
    while at >= 0:
        run = _LOCAL.match(text[end:at][::-1]).end()
        if run and (found := _DOMAIN.match(text, at)):
            end = found.end()
            yield at - run, end
            at = text.find("@", end)
        else:
            end, at = at, text.find("@", at + 1)


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed rules, by start and kind. Those of one kind never overlap."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# Character classes of the shape features; other characters, mostly letters, are class 0.
_SIGNS = {c: 3 + i for i, c in enumerate("@.+-()")}
_CLASS = np.zeros(128, np.uint8)
_CLASS[[ord(c) for c in "0123456789"]] = 1
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
_CLASS[[ord(c) for c in _SIGNS]] = list(_SIGNS.values())
#: Values of each feature: digits, letters, signs, first and last character, and digits of the words beside.
FEATURES = (20, 6, 64, 81, 20, 20)
_OFFSETS = np.cumsum((0, *FEATURES[:-1]))


@dataclass
class Words:
    """Words of a batch of texts: place in the joined text, features, and where lines start."""

    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    lines: np.ndarray


def shape_words(texts: list[str]) -> Words:
    """Words with the numbers of their shape features. A line ends at a line feed or the end of a text."""
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edge = np.diff(np.concatenate(([True], space, [True])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(start):
        return Words(start, end, np.zeros((0, len(FEATURES)), np.int64), start)
    kind = np.where(codes < 128, _CLASS[np.minimum(codes, 127)], 0)
    upto = np.append(0, np.cumsum(kind == 1))
    digits = np.minimum(upto[end] - upto[start], 19)
    others = np.append(0, np.cumsum((kind == 0) & ~space))
    letters = np.searchsorted([1, 2, 4, 8, 16], others[end] - others[start], side="right")
    signs = np.bitwise_or.reduceat(np.where(kind >= 3, 1 << np.maximum(kind.astype(np.int8) - 3, 0), 0), start)
    line = np.append(0, np.cumsum(codes == 10))[start]
    lines = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    before, after = np.append(0, digits[:-1]), np.append(digits[1:], 0)
    before[lines], after[np.append(lines[1:], len(start)) - 1] = 0, 0
    ends = kind[start].astype(np.int64) * 9 + kind[end - 1]
    return Words(start, end, np.stack((digits, letters, signs, ends, before, after), 1) + _OFFSETS, lines)


def _by_length(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of the lines, longest first."""
    sizes = np.diff(np.append(words.lines, len(words.start)))
    order = np.argsort(-sizes, kind="stable")
    return words.lines[order], sizes[order]


@dataclass
class ShapeField:
    """Weights of the conditional random field: features by label, and label after label."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, words: Words) -> np.ndarray:
        """The most likely label of each word."""
        labels = np.zeros(len(words.start), np.int64)
        if not len(labels):
            return labels
        scores = self.weights[words.features].sum(1)
        begin, sizes = _by_length(words)
        best, came = scores[begin], np.zeros((len(scores), LABELS), np.int8)
        final = best.copy()
        live = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        for t in range(1, sizes[0]):
            now = begin[:live[t]] + t
            paths = best[:live[t], :, None] + self.steps
            came[now] = paths.argmax(1)
            best = paths.max(1) + scores[now]
            final[:live[t]] = best
        label = final.argmax(1)
        for t in range(sizes[0] - 1, -1, -1):
            now = begin[:live[t]] + t
            labels[now] = label[:live[t]]
            label[:live[t]] = came[now, labels[now]]
        return labels

    def gradient(self, words: Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood of labelled lines, by the forward-backward algorithm."""
        scores = self.weights[words.features].sum(1)
        begin, sizes = _by_length(words)
        live = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        add = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, sizes[0]):
            now = begin[:live[t]] + t
            ahead[now] += add(ahead[now - 1][:, :, None] + self.steps, 1)
        for t in range(sizes[0] - 1, 0, -1):
            now = begin[:live[t]] + t
            back[now - 1] = add(self.steps + (scores[now] + back[now])[:, None, :], 2)
        total = np.zeros(len(scores))
        total[begin] = add(ahead[begin + sizes - 1], 1)
        total = np.repeat(total[words.lines], np.diff(np.append(words.lines, len(scores))))
        miss = np.eye(LABELS)[labels] - np.exp(ahead + back - total[:, None])
        weights = np.zeros_like(self.weights)
        for column in words.features.T:
            np.add.at(weights, column, miss)
        follows = np.ones(len(scores), bool)
        follows[words.lines] = False
        now = np.flatnonzero(follows)
        pairs = np.exp(ahead[now - 1][:, :, None] + self.steps + (scores[now] + back[now])[:, None, :] - total[now, None, None])
        steps = -pairs.sum(0)
        np.add.at(steps, (labels[now - 1], labels[now]), 1)
        return weights, steps


def _word_labels(words: Words, spans: list[Span]) -> np.ndarray:
    labels = np.zeros(len(words.start), np.int64)
    for start, kind, end in spans:
        labels[np.searchsorted(words.end, start, side="right"):np.searchsorted(words.start, end)] = kind + 1
    return labels


def train_field(rows: list[tuple[str, list[Span]]], rounds: int = 150, rate: float = 0.3, decay: float = 1e-3) -> ShapeField:
    """Fit the field to labelled lines by adaptive gradient steps. Without rows it labels nothing."""
    model = ShapeField(np.zeros((sum(FEATURES), LABELS)), np.zeros((LABELS, LABELS)))
    rows = [(text.replace("\n", " "), spans) for text, spans in rows if text.strip()]
    if not rows:
        return model
    words, moved, spans = shape_words([text for text, _ in rows]), 0, []
    for text, own in rows:
        spans += [(a + moved, kind, b + moved) for a, kind, b in own]
        moved += len(text) + 1
    labels = _word_labels(words, spans)
    params, squares = (model.weights, model.steps), [np.full_like(x, 1e-8) for x in (model.weights, model.steps)]
    for _ in range(rounds):
        for value, square, slope in zip(params, squares, model.gradient(words, labels)):
            slope = slope / len(rows) - decay * value
            square += slope * slope
            value += rate * slope / np.sqrt(square)
    return model


def standard_field() -> ShapeField:
    """The field trained on the labelled lines that come with the library."""
    return train_field(labelled_rows(KINDS))


def find_spans(texts: list[str], model: ShapeField) -> list[tuple[list[Span], list[Span]]]:
    """Base spans of each text, and those that the field adds outside them."""
    out = []
    for part in chunks([len(t) for t in texts], 500_000):
        some = texts[part]
        words = shape_words(some)
        labels = model.decode(words)
        hit = np.flatnonzero(labels)
        follows = np.append(False, (np.diff(hit) == 1) & (np.diff(labels[hit]) == 0))[:len(hit)]
        follows &= ~np.isin(hit, words.lines)
        opens = np.flatnonzero(~follows)
        closes = np.append(opens[1:], len(hit))[:len(opens)] - 1
        starts = np.cumsum([0, *(len(t) + 1 for t in some)])
        owner = np.searchsorted(starts, words.start[hit[opens]], side="right") - 1
        added: list[list[Span]] = [[] for _ in some]
        for a, b, i in zip(hit[opens].tolist(), hit[closes].tolist(), owner.tolist()):
            added[i].append((int(words.start[a] - starts[i]), int(labels[a]) - 1, int(words.end[b] - starts[i])))
        for text, more in zip(some, added):
            base, extra = base_spans(text), []
            for start, kind, end in more:
                end = start + len(text[start:end].rstrip(".,;:!?"))
                if end > start and not any(a < end and start < b for a, _, b in base):
                    extra.append((start, kind, end))
            out.append((base, extra))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(docs: DataFrame, model: ShapeField) -> DataFrame:
    """Personal data of each document.

    Returns ``doc_id``, the number of base spans of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base`` and ``spans``: the base and all
    spans as ``kind:start:end``, sorted by start and kind and joined by commas, and
    ``n_spans``, the number of all spans, secrets included.
    Null and empty texts have none. Rows keep null and repeated ids; other
    columns are ignored.
    """
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        found = find_spans(strings(batch.column("text")), model)
        counts = {f"n_{name}": pa.array([sum(k == i for _, k, _ in base) for base, _ in found], pa.int64())
                  for i, name in enumerate(BASE_KINDS)}
        return {"doc_id": batch.column("doc_id"), **counts, "base": [_listed(base) for base, _ in found],
                "spans": [_listed(base + more) for base, more in found],
                "n_spans": pa.array([len(base) + len(more) for base, more in found], pa.int64())}

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string, n_spans long"
    return arrow_map(docs, ["doc_id", "text"], schema, rows)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, end = [], 0
    for start, kind, stop in sorted(spans):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def redact_documents(docs: DataFrame, model: ShapeField) -> DataFrame:
    """The documents with personal data replaced in ``text``; ``n_chars``, if present, follows. A null text stays null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            column = batch.column("text")
            texts = strings(column)
            new = [redact(t, base + more) for t, (base, more) in zip(texts, find_spans(texts, model))]
            known = column.is_valid().to_pylist()
            put = {"text": [t if k else None for t, k in zip(new, known)]}
            if "n_chars" in batch.schema.names:
                put["n_chars"] = [len(t) if k else None for t, k in zip(new, known)]
            for name, values in put.items():
                i = batch.schema.get_field_index(name)
                batch = batch.set_column(i, batch.schema.field(i), pa.array(values, batch.schema.field(i).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of the base spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_data(docs, standard_field())
    return found.withColumn("base_sha256", F.sha2(F.col("base").cast("binary"), 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_spans")
