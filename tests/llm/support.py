"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

from tallyard.llm.tokenizer_files import BYTE_TOKENIZER, PIECE_MODEL
from tests.support import make_df

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs\r\n",
    "naïve café ß İstanbul ǅ",
    "日本語のテキスト😀👩‍👩‍👧",
    "nul\x00byte \x1c\x85\xa0 marks",
    "it's 1234567, isn't it?!...)., ",
    "<s> </s> <unk> a  <|endoftext|>b",
]


def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)


def random_words(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(random_words(seed, n_words, alphabet))


def make_documents_df(spark, texts):
    """Build a multi-partition DataFrame from texts (assigned IDs from 0) or `(doc_id, text)` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows).repartition(3)
