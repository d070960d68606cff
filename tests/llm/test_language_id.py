import string
import zlib

import numpy as np
import pytest

from tallyard.llm.language_id import (
    LanguageFilters,
    identify_languages,
    compute_rejection_thresholds,
    train_language_filters,
)
from tests.llm.support import make_documents_df, random_text
from tests.support import make_df, collect_rows

# Eleven synthetic languages, too many for a one-byte bitmask. Adjacent alphabets share most of their letters.
ALPHABETS = {f"l{i:02}": string.ascii_lowercase[2 * i : 2 * i + 6] for i in range(10)}
ALPHABETS["ru"] = "дежзик"


def train(spark, examples, **options):
    return train_language_filters(
        make_df(spark, "lang string, text string", examples), **options
    )


def test_classifies_unseen_texts_despite_class_imbalance_and_label_noise(spark):
    examples = [
        (lang, random_text(seed, 60, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(30)
    ]
    examples += [
        ("l00", random_text(seed, 60, ALPHABETS["l00"])) for seed in range(1000, 3000)
    ]
    examples += [
        ("l05", random_text(99, 60, ALPHABETS["ru"])),
        (None, "zzz"),
        ("xx", None),
    ]
    model = train(spark, examples, max_rows=400)
    unseen_texts = [
        random_text(500, 15, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, [*unseen_texts, "ωψχ φυτ"]), model),
        "doc_id",
        "lang_pred",
        "lang_score",
    )
    assert model.languages == tuple(ALPHABETS)
    assert [lang for _, lang, _ in predictions[:-1]] == list(ALPHABETS)
    assert min(score for *_, score in predictions[:-1]) > 0.7 > 0.1 > predictions[-1][2]


def test_saturated_filter_score_is_corrected_for_false_positives(spark):
    sparse_model = train(spark, [("a", random_text(0, 30, "abcdefgh"))])
    noise = np.random.default_rng(0).random(sparse_model.planes.shape) < 0.9
    model = LanguageFilters(
        ("a", "noise"),
        sparse_model.planes | noise.astype(np.uint8) << 1,
        np.array([0, 0.81]),
    )
    ((true_lang_score, saturated_score),) = model.shares(
        [random_text(1, 2000, "abcdefgh")]
    )
    assert abs(saturated_score) < 0.25 < true_lang_score < 0.81


def test_handles_texts_without_letters_and_tied_scores(spark):
    model = train(spark, [("b", "same words"), ("a", "same words")])
    languages, scores = model.predict(["", "12 + 3 = 15 😀", "same words"])
    assert (languages, scores.tolist()) == (["und", "und", "a"], [0, 0, 1])


def test_empty_model_predicts_undetermined(spark):
    assert train(spark, [(None, "words")]).predict(["words"])[0] == ["und"]


def make_short_texts():
    """Generate synthetic texts from an alphabet large enough that almost every text has unique n-grams."""
    alphabet = "".join(map(chr, range(0x4E00, 0x4E40)))
    return [random_text(seed, 3, alphabet) for seed in range(30_000)]


def test_training_uses_every_labelled_text(spark):
    texts = make_short_texts()
    _, scores = train(spark, [("a", text) for text in texts]).predict(texts)
    assert scores.min() == 1


def test_rejection_thresholds_use_all_distinct_texts(spark, many_tasks):
    texts = make_short_texts()
    held_out = {text for text in texts if zlib.crc32(text.encode()) % 5 == 0}
    _, scores = train(
        spark, [("a", text) for text in texts if text not in held_out]
    ).predict(list(held_out))
    labelled_df = make_df(
        spark,
        "lang string, text string",
        [("a", text) for text in texts + texts[:20] * 100],
    )
    assert compute_rejection_thresholds(labelled_df) == {
        "a": pytest.approx(0.6 * np.quantile(scores, 0.1), rel=1e-12)
    }


def test_filter_excludes_rare_ngrams_in_large_corpus(spark):
    common_text = random_text(0, 20_000, "abcdef")
    model = train(
        spark, [("a", f"{common_text} {i}") for i in range(100)] + [("a", "uvwxyz")]
    )
    assert model.predict([common_text, "uvwxyz"])[1].tolist() == [1, 0]
