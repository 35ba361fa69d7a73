"""Piece ids against those of the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from tillwright.llm.pieces import PieceMerger, encode_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def known(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    with open(path, "rb") as file:
        return file.read()


def made_texts(known) -> list[str | None]:
    """Made-up texts: runs of spaces, equal pairs in a row, pieces put together at random, characters that are no piece."""
    rng = random.Random(3)
    pieces = [known.id_to_piece(k).replace("▁", " ") for k in range(259, known.get_piece_size())]
    texts = ["", None, " ", "the" * 50, "na" * 300, "ha" * 100 + "the", "a" * 1000, "x▁y ▁", "日本語 テスト", "👩‍👩‍👧 ²½\x00\n\t"]
    texts += [" " * k + after for k in range(80) for after in ("", "t", "1", "é", "\n")]
    for letters in ("ab", "th e", "nao ", "abcdefghijklmnopqrstuvwxyz", " \n", "  ▁", "éèa ", "0123 ."):
        texts += ["".join(rng.choices(letters, k=rng.randint(1, 150))) for _ in range(200)]
    for few in (pieces, [p.strip() for p in pieces[:300]]):
        texts += ["".join(rng.choices(few, k=rng.randint(1, 80))) for _ in range(800)]
    return texts


def test_ids_and_texts_equal_those_of_the_library(known, model):
    merger, texts = PieceMerger(model), made_texts(known)
    for text, ids in zip(texts, merger.encode_all(texts), strict=True):
        assert ids.tolist() == known.encode(text or "")
        assert merger.decode(ids) == known.decode(ids.tolist())
    rng = random.Random(4)
    for _ in range(2000):  # any ids, also bytes that make no character
        ids = np.array([rng.randrange(1, rng.choice([259, 32000])) for _ in range(rng.randint(0, 8))], "<i4")
        assert merger.decode(ids) == known.decode(ids.tolist())


@pytest.mark.parametrize("text", ["a" * 10**6, " " * 10**6, "ha" * 500_000, "one word of many " * 60_000, "oneunspacedsentenceofmany" * 40_000])
def test_a_megabyte_takes_seconds(known, model, text):
    assert PieceMerger(model).encode_all([text])[0].tolist() == known.encode(text)


def test_rows_stay_as_they_are(spark, model):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 6), (None, None, 7), (2, "", None)], "doc_id long, text string, n_tokens int")
    made = encode_pieces(docs, model)
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in made.collect()) == [(0, 0, ""), (1, 2, "a b"), (1, 2, "a b"), (2, 0, "")]
    assert encode_pieces(docs.limit(0), model).count() == 0
