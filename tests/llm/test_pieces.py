import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from roadwatch.llm import piece_lattice, pieces
from roadwatch.llm.piece_lattice import PieceLattice
from roadwatch.llm.pieces import PieceCodec, decode_ids, encode_texts, read_model
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_document,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import make_df

ALL_SHORT_WORDS = [
    "".join(letters)
    for length in range(1, 7)
    for letters in product("abc", repeat=length)
]


@pytest.fixture(scope="module")
def model():
    return read_model()


def make_random_scores(seed, sample_score):
    rng = random.Random(seed)
    return {
        piece: sample_score(rng)
        for piece in [*"abc", *rng.sample(ALL_SHORT_WORDS[3:60], 25)]
    }


def segmentations(word, scores):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            yield from (
                [word[:end], *rest] for rest in segmentations(word[end:], scores)
            )


def reference_bpe_merge(word, scores):
    symbols = list(word)
    while merge_positions := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
    ]:
        i = max(merge_positions, key=lambda i: scores[symbols[i] + symbols[i + 1]])
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(3))
def test_unigram_segmentation_has_maximum_likelihood(seed):
    scores = make_random_scores(seed, lambda rng: -rng.uniform(1, 9))
    for word, path in PieceLattice(scores, merges=False).segment(ALL_SHORT_WORDS):
        best_score = max(
            sum(map(scores.get, candidate)) for candidate in segmentations(word, scores)
        )
        assert "".join(path) == word
        assert sum(map(scores.get, path)) == pytest.approx(best_score)


@pytest.mark.parametrize("seed", range(20))
def test_bpe_segmentation_matches_reference_with_tied_and_unordered_priorities(seed):
    scores = make_random_scores(seed, lambda rng: float(rng.randrange(-6, 0)))
    words = [*ALL_SHORT_WORDS, "ab?ab", "??"]
    assert dict(PieceLattice(scores, merges=True).segment(words)) == {
        word: reference_bpe_merge(word, scores) for word in words
    }


def test_token_ids_match_sentencepiece_when_caches_overflow(model, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(piece_lattice, "_REMEMBERED_FACTS", 50)
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    rng = random.Random(1)
    fragments = [
        reference_tokenizer.decode([rng.randrange(259, 32_000)]) for _ in range(300)
    ] + [*"  \n\r\t▁=.,!\U0001fae0\x00"] * 30
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=size)) + " " * (size % 40) + "=" * size
            for size in range(80)
        ]
        assert codec.encode(texts).to_pylist() == reference_tokenizer.encode(texts)


def test_edge_case_rows_round_trip(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, make_document(1, "a▁b")]),
        "token_ids",
        "decoded",
    )
    rows = decode_ids(encode_texts(docs, model), model).collect()
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    assert len(rows) == len(EDGE_CASE_DOCS) + 1
    for row in rows:
        assert row.token_ids == reference_tokenizer.encode(row.text or "")
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded == (row.text or "").replace("▁", " ")
        assert row.round_trip == (row.doc_id != 1)


def test_decodes_null_special_and_invalid_token_ids(spark, model):
    cases = [
        (None, ""),
        ([], ""),
        ([1, 2], ""),
        ([258], "�"),
        ([None], "⁇ "),
        ([-1], "⁇ "),
        ([10**6], "⁇ "),
    ]
    rows = decode_ids(
        make_df(spark, cases, "token_ids array<int>, expected string"), model
    ).collect()
    assert [row.decoded for row in rows] == [row.expected for row in rows]


def test_handles_empty_input(spark, model):
    assert decode_ids(encode_texts(documents(spark, []), model), model).collect() == []
