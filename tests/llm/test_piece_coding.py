import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from clustermill.errors import InvalidInputError
from clustermill.llm.piece_coding import Decoder, Encoder, decode_pieces, encode_pieces
from clustermill.llm.piece_model import NORMAL, PieceModel, read_piece_model
from clustermill.llm.queries import PIECE_MODEL
from tests.llm.corpus import make_documents, make_random_text, with_conflicting_columns

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\r",
    ";",
    "the",
    "ing",
    "a",
    "e",
    "t",
    "é",
    "日本",
    "🦩",
    "<s>",
    "<0x41>",
    "=",
    "\0",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)
# Favor control, byte and single-space pieces, which have special cases in decoding.
IDS = st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return read_piece_model(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_matches_sentencepiece_on_tied_merges_and_full_vocabulary(
    encoder, library, model
):
    texts = [
        f"{char * n}{suffix}"
        for char in " =-a"
        for n in range(70)
        for suffix in ("", "x")
    ]
    texts += [
        first + second for first, second in zip(model.pieces, reversed(model.pieces))
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
    st.text("abc", max_size=30),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary(scores, text):
    encoder = Encoder(
        PieceModel(list(scores), list(scores.values()), [NORMAL] * len(scores))
    )
    assert encoder.split(text) == encoder.merge(text)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(IDS), min_size=1))
def test_decoding_matches_sentencepiece(decoder, library, sequences):
    assert decoder.decode(pa.array(sequences, pa.list_(pa.int32()))) == [
        library.decode(ids) for ids in sequences
    ]


def test_control_piece_terminates_byte_sequence(decoder, library):
    sequences = [[197, 1, 131], [1, 197, 131, 2], [1]]
    assert decoder.decode(pa.array(sequences, pa.list_(pa.int32()))) == [
        library.decode(ids) for ids in sequences
    ]


def test_null_and_out_of_range_ids(decoder, library):
    assert decoder.decode(
        pa.array([None, [None, -1, 32_000]], pa.list_(pa.int32()))
    ) == ["", library.decode([0, 0, 0])]


def test_round_trip_on_edge_case_rows(spark, model, library):
    rows = [
        (1, None),
        (2, ""),
        (3, " Grüße\t🦩 "),
        (3, " Grüße\t🦩 "),
        (None, make_random_text(1, 100_000)),
        (4, "ab" * 50_000),
    ]
    encoded = encode_pieces(
        with_conflicting_columns(make_documents(spark, rows), "ids", "decoded"), model
    )
    actual = decode_pieces(encoded, model).collect()
    assert len(actual) == len(rows)
    assert all(
        row.ids == library.encode(row.text or "") and row.decoded == (row.text or "")
        for row in actual
    )
    assert (
        decode_pieces(encode_pieces(make_documents(spark, []), model), model).collect()
        == []
    )


def test_rejects_unsupported_model_type(tmp_path):
    (path := tmp_path / "unigram.model").write_bytes(b"")
    with pytest.raises(InvalidInputError, match="merge type"):
        read_piece_model(str(path))
