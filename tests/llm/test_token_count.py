"""Token counts against a SentencePiece model that uses the same pieces as unigram vocabulary."""

from __future__ import annotations

import os
import random

import pytest

from fleetscan.llm.token_count import count_tokens, load_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram(model_file):
    sentencepiece = pytest.importorskip("sentencepiece")
    pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = pb2.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def test_counts_equal_the_tokenizer(spark, model_file, unigram):
    rng = random.Random(5)
    letters = "abcdeorst  \n\té漢🙂.,"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += ["The quick brown fox  jumps", " leading", "trailing  ", "   ", "🙂🙂 漢字漢字", "a", "\n\n\n", "x" * 90]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    pieces, fallback = load_pieces(model_file)
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), pieces, fallback)
    got = {r.doc_id: r.n_tokens for r in found.collect()}
    assert got == {i: len(unigram.encode(t)) for i, t in enumerate(texts)}


def test_small_vocabulary_ties_and_unknown_characters(spark):
    # "aab" splits as a|ab or aa|b with equal scores; the longest last piece wins, the count is 2 either way.
    pieces = [("a", -5.0), ("b", -3.0), ("aa", -4.0), ("ab", -2.0), ("▁", -1.0), ("▁aaab", -12.0)]
    rows = [(1, "aab"), (2, None), (3, ""), (None, "a"), (5, "a??a"), (5, "aaab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_tokens) for r in count_tokens(docs, pieces, False).collect()), key=str)
    # "aaab": the whole piece (-12) ties with no split better than ▁|aa|ab (-7), which has 3 pieces.
    assert got == sorted([(1, 3), (2, 0), (3, 0), (None, 2), (5, 4), (5, 3)], key=str)
    assert count_tokens(docs.limit(0), pieces, False).collect() == []


def test_pieces_across_words_are_refused(spark):
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([(1, "a")], "doc_id long, text string"), [("a▁b", -1.0)])
