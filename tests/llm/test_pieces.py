"""Tests that check the trie-based tokenizer against the SentencePiece encoder and verify lossless round trips."""

import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from drawlake.llm import pieces
from drawlake.llm.pieces import PieceCodec, PieceModel
from drawlake.llm.tables import read_corpus
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_paragraphs

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\r",
        "the",
        "in",
        "ing",
        "aaa",
        "==",
        "<s>",
        "<0x41>",
        "ß",
        "雾",
        "😀",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4), max_size=20).map("".join), min_size=1
)


def with_model_type(model: PieceModel, model_type: int) -> bytes:
    """Return the serialized model with a different model type. An appended protobuf field overrides the earlier one."""
    return model.serialized + bytes([0x12, 2, 0x18, model_type])


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def bpe(model):
    return PieceCodec(model.serialized)


@pytest.fixture(scope="module")
def unigram(model):
    return PieceCodec(with_model_type(model, 1))


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_bpe_ids_match_sentencepiece_and_round_trip(bpe, texts):
    ids = bpe.encode(pa.array(texts))
    assert ids.to_pylist() == bpe.model.encode(texts, num_threads=1)
    assert bpe.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, database=None)
@given(words=st.lists(st.text("inthesr", min_size=1, max_size=9), min_size=1))
def test_unigram_segmentation_has_optimal_score(unigram, words):
    scores = unigram.search.scores

    def find_best_score(suffix):
        ends = range(1, len(suffix) + 1)
        return max(
            (
                scores[suffix[:end]] + find_best_score(suffix[end:])
                for end in ends
                if suffix[:end] in scores
            ),
            default=0,
        )

    for word, ids in zip(words, unigram.encode(pa.array(words)).to_pylist()):
        assert (sum(unigram.model.get_score(ids)), unigram.model.decode(ids)) == (
            find_best_score("▁" + word),
            word,
        )


def test_full_documents_and_edge_case_texts_round_trip(spark, test_data, model):
    edge_case_docs = documents(spark, enumerate(EDGE_CASE_TEXTS * 2)).coalesce(1)
    docs = read_corpus(spark, str(test_data / "sf0.001")).union(edge_case_docs)
    encoded = docs.select("text", model.encode("text").alias("ids"))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model.serialized
    )
    for text, ids, decoded in encoded.withColumn(
        "decoded", model.decode("ids")
    ).collect():
        assert (ids, decoded) == (
            None if text is None else reference_tokenizer.encode(text),
            text,
        )
    assert docs.limit(0).select(model.encode_checked("text")).isEmpty()


def test_transitions_with_same_suffix_share_one_object(bpe):
    assert bpe.search.advance["😀ing"] is bpe.search.advance["ing"]


def test_ids_match_sentencepiece_when_caches_are_full(model, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(pieces, "_REMEMBERED_STEPS", 200)
    codec = PieceCodec(model.serialized)
    rng = random.Random(0)
    for _ in range(20):
        texts = random_paragraphs(rng, 5)
        assert codec.encode(pa.array(texts)).to_pylist() == codec.model.encode(
            texts, num_threads=1
        )
        assert 0 < codec.known_words.nbytes + codec.known_paths.nbytes <= 5000


def test_decodes_special_and_invalid_ids(bpe):
    word_id, space_byte, lone_byte = map(
        bpe.model.piece_to_id, ("▁the", "<0x20>", "<0xE9>")
    )
    valid_ids = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_byte, word_id],
        [word_id, lone_byte],
        [],
    ]
    decoded = bpe.decode(
        pa.array(
            [*valid_ids, [None, word_id], [99_999, word_id], None], pa.list_(pa.int32())
        )
    ).to_pylist()
    assert decoded == [*map(bpe.model.decode, valid_ids), decoded[1], decoded[1], None]


def test_rejects_unsupported_model_types(model):
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceCodec(with_model_type(model, 3))
