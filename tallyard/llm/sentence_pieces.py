"""Encode texts to SentencePiece token ids and decode them back."""

import re
import weakref
from array import array
from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyard.llm import arrays
from tallyard.llm.frames import add_columns, column, text_or_empty
from tallyard.llm.tokenizer_files import read_tokenizer
from tallyard.llm.viterbi import Segmenter
from tallyard.llm.workers import DEFAULT_CACHE_SIZE, BoundedCache, once_per_worker

# The whitespace marker, protobuf field numbers and enum values of the SentencePiece model format.
_SPACE_MARK = "▁"
_MODEL_PIECE, _MODEL_TRAINER = 1, 2
_PIECE_TYPE, _TRAINER_MODEL_TYPE = 3, 3
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_BYTE = 6
_UNIGRAM, _BPE = 1, 2


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while data[end] & 0x80:
        end += 1
    return (
        sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(data[offset : end + 1])
        ),
        end + 1,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    Used to read the model type and piece type, which the SentencePiece API does not expose.
    """
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        fixed_size = {1: 8, 5: 4}.get(tag & 7)
        value, offset = (
            (fixed_size, offset) if fixed_size else _read_varint(message, offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _build_word_pattern(
    pieces: Collection[str], symbols: Collection[str]
) -> re.Pattern:
    """Build a pre-tokenization regex matching user-defined `symbols` and words whose boundaries no piece can cross.

    A word is spaces, then punctuation, then any other characters. A character that precedes punctuation in a piece
    also counts as punctuation. If any piece has a space after a non-space character, no word boundary is safe.
    """
    bigrams = {pair for piece in pieces for pair in pairwise(piece.lstrip(_SPACE_MARK))}
    punctuation_chars = set(".,\n")
    while (
        new_chars := {first for first, second in bigrams if second in punctuation_chars}
        - punctuation_chars
    ):
        punctuation_chars |= new_chars
    punctuation = re.escape("".join(punctuation_chars))
    char_classes = [_SPACE_MARK, f"[{punctuation}]", f"[^{_SPACE_MARK}{punctuation}]"]
    if any(_SPACE_MARK in pair for pair in bigrams):
        char_classes = ["."]
    symbol_patterns = [
        re.escape(symbol) for symbol in sorted(symbols, key=len, reverse=True)
    ]
    if symbol_patterns:
        char_classes = [
            f"(?:(?!{'|'.join(symbol_patterns)}){char_class})"
            for char_class in char_classes
        ]
    return re.compile(
        "|".join([*symbol_patterns, "*".join(char_classes) + "*"]), re.DOTALL
    )


class PieceCodec:
    """Encoder and decoder for one model. The SentencePiece library supplies only the vocabulary and normalization."""

    def __init__(self, model: bytes, memo_entries: int = DEFAULT_CACHE_SIZE):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        model_type = dict(_fields(dict(_fields(model)).get(_MODEL_TRAINER, b""))).get(
            _TRAINER_MODEL_TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        piece_types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field, value in _fields(model)
            if field == _MODEL_PIECE
        ]
        pieces = processor.id_to_piece(list(range(len(piece_types))))

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                piece: piece_id
                for piece_id, piece in enumerate(pieces)
                if piece_types[piece_id] == piece_type
            }

        self._ids = get_piece_ids(_NORMAL)
        self._symbols = get_piece_ids(_USER_DEFINED)
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in get_piece_ids(_BYTE).items()
        }
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._segmenter = Segmenter(
            scores, merges=model_type == _BPE, memo_entries=memo_entries
        )
        self._words = _build_word_pattern(self._ids, self._symbols)
        self._word_ids = BoundedCache(
            partial(PieceCodec._encode_word, weakref.proxy(self)), memo_entries
        )

        surfaces = [piece.replace(_SPACE_MARK, " ").encode() for piece in pieces]
        for piece_id in [
            *get_piece_ids(_UNKNOWN).values(),
            *get_piece_ids(_CONTROL).values(),
        ]:
            surfaces[piece_id] = processor.decode([piece_id]).encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARK)
        self._holds_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(_SPACE_MARK) for piece in pieces]
        )

    def _encode_word(self, word: str) -> bytes:
        if word in self._symbols:
            return array("i", [self._symbols[word]]).tobytes()
        ids = array("i")
        for piece in self._segmenter.pieces(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend([self._byte_ids[byte] for byte in piece.encode()])
            else:
                ids.append(self._library.unk_id())
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids, without BOS or EOS tokens."""
        words = self._words.findall(self._library.normalize(text))
        ids = np.frombuffer(b"".join(map(self._word_ids.__getitem__, words)), np.int32)
        if self._byte_ids:
            return ids
        is_unknown = ids == self._library.unk_id()
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        ids, offsets = arrays.from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        data, piece_offsets = arrays.from_binary(self._surfaces.take(valid_ids))
        starts = piece_offsets[offsets[:-1]]
        ends = piece_offsets[offsets[1:]]
        first_nonempty = (
            np.searchsorted(piece_offsets, starts[starts < ends], side="right") - 1
        )
        starts[starts < ends] += self._holds_added_space[valid_ids[first_nonempty]]
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _make_codec_loader(
    docs: DataFrame, model_path: str, memo_entries: int = DEFAULT_CACHE_SIZE
) -> Callable[[], PieceCodec]:
    model = read_tokenizer(docs.sparkSession, model_path)
    return once_per_worker(docs.sparkSession, partial(PieceCodec, model, memo_entries))


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    memo_entries: int = DEFAULT_CACHE_SIZE,
    text_col: str = "text",
) -> DataFrame:
    """Add `token_ids` and `lossless`, which is true if decoding the ids reproduces the text exactly.

    Encoding is lossy if normalization changes the text, the model cannot represent a character, or the text contains
    U+2581, which SentencePiece cannot distinguish from a space. Null texts produce no ids. Requires no shuffle.

    Each worker caches up to `memo_entries` words and the same number of piece pairs. A smaller cache
    trades speed for memory and does not affect the ids.
    """
    get_codec = _make_codec_loader(docs, model_path, memo_entries)

    def encode_batch(texts: pa.Array) -> list:
        texts = arrays.to_strings(texts)
        encoded = [get_codec().encode(text) for text in texts]
        ids = arrays.to_lists(
            arrays.counts_to_offsets([len(text_ids) for text_ids in encoded]),
            np.concatenate(encoded),
        )
        return [
            ids,
            [text == decoded for text, decoded in zip(texts, get_codec().decode(ids))],
        ]

    return add_columns(
        docs,
        encode_batch,
        "token_ids array<int>, lossless boolean",
        text_or_empty(text_col),
    )


def decode_pieces(
    docs: DataFrame, model_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add `decoded_text`. Null lists decode to an empty string, and byte pieces that are invalid UTF-8 to U+FFFD."""
    get_codec = _make_codec_loader(docs, model_path)
    return add_columns(
        docs,
        lambda ids: [get_codec().decode(ids)],
        "decoded_text string",
        column(ids_col),
    )
