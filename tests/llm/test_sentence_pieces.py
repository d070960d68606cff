import random
import struct
from itertools import cycle, islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyard.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tallyard.llm.viterbi import Segmenter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    piece_model,
    random_text,
    random_words,
)
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(piece_model()).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model())


def unigram_model(scores, symbols):
    """Serialize a synthetic unigram model with the given pieces and no byte fallback."""

    def serialize_piece(text, score, piece_type):
        body = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(body)]) + body

    pieces = [
        ("<unk>", 0, 2),
        *[(symbol, 0, 4) for symbol in symbols],
        *[(*entry, 1) for entry in scores.items()],
    ]
    return b"".join(serialize_piece(*fields) for fields in pieces)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text("the nigs.,)\n▁=-", max_size=60) | st.text(max_size=8), max_size=6
    ).map("".join)
)
def test_token_ids_match_sentencepiece(codec, library, text):
    assert codec.encode(text).tolist() == library.encode(text)


@pytest.mark.parametrize(
    "text", ["a" * 2001, " " * 999, "=" * 777, "".join(random_words(1, 900))], ids=len
)
def test_encodes_words_much_longer_than_window(codec, library, text):
    assert codec.encode(text).tolist() == library.encode(text)


def test_unigram_token_ids_match_sentencepiece():
    rng = random.Random(0)
    pieces = sorted(
        {
            *"abc▁",
            *random_words(0, 300, "abc"),
            *[f"▁{word}" for word in random_words(1, 50, "abc")],
        }
    )
    model = unigram_model(
        {piece: -rng.randint(1000, 9000) / 1024 for piece in pieces}, ["<cut>"]
    )
    unigram_codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    for seed in range(40):
        text = (
            "".join(random_words(seed, 30, "abc"))
            + "<cut>"
            + random_text(seed, 20, "aabbcc?")
        )
        assert unigram_codec.encode(text).tolist() == reference.encode(text)


@pytest.mark.parametrize("merges", [False, True])
def test_segmenter_yields_pieces_before_end_of_input(merges):
    segmenter = Segmenter({"a": -5, "b": -5, "c": -5, "ab": -1, "abc": -2}, merges)
    assert list(islice(segmenter.pieces(cycle("abc")), 1000)) == ["abc"] * 1000


def test_round_trip_through_spark(spark, library):
    encoded_df = encode_pieces(make_documents_df(spark, EDGE_CASE_TEXTS), piece_model())
    actual = collect_rows(
        decode_pieces(encoded_df, piece_model()),
        "doc_id",
        "token_ids",
        "decoded_text",
        "lossless",
    )
    assert actual == [
        (doc_id, library.encode(text), text, True)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_literal_whitespace_marker_is_flagged_as_lossy(spark):
    assert collect_rows(
        encode_pieces(make_documents_df(spark, ["a▁b"]), piece_model()), "lossless"
    ) == [(False,)]


def test_decode_handles_null_control_and_invalid_ids(spark, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [None, [1, *library.encode("hi"), 2], [None], [10**6], [lead_byte_id]]
    decoded_df = decode_pieces(
        make_df(spark, "n int, token_ids array<int>", list(enumerate(id_lists))),
        piece_model(),
    )
    assert [text for _, text in collect_rows(decoded_df, "n", "decoded_text")] == [
        "",
        "hi",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]
