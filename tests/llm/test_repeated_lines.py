import random

from pyspark.sql.functions import col

from tallyard.llm.repeated_lines import remove_repeated_lines
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_rows

LINE = "The same long line stands at the top of every page"


def get_cleaned_texts(spark, texts, *args, **options):
    cleaned_df = remove_repeated_lines(
        make_documents_df(spark, texts), *args, **options
    )
    return [text for _, text in collect_rows(cleaned_df, "doc_id", "kept_text")]


def test_removal_matches_brute_force(spark, many_tasks):
    rng = random.Random(0)
    line_pool = [random_text(seed, 12) for seed in range(150)]
    texts = [
        "".join(line + "\n" for line in rng.choices(line_pool, k=rng.randint(0, 6)))
        for _ in range(100)
    ]
    seen, expected = set(), []
    for text in texts:
        unseen_lines = [
            line
            for line in dict.fromkeys(text.splitlines(keepends=True))
            if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append("".join(unseen_lines))
    assert get_cleaned_texts(spark, texts) == expected


def test_normalizes_case_whitespace_and_unicode_and_reports_original_offsets(spark):
    variant = "  THE same   long line stands at the top of every ｐage\r\n"
    result_df = remove_repeated_lines(
        make_documents_df(spark, [LINE, f"😀 first\n{variant}last"])
    )
    spans = [{"start": 8, "end": 8 + len(variant)}]
    assert collect_rows(result_df, "doc_id", "kept_text", "removed_spans") == [
        (0, LINE, []),
        (1, "😀 first\nlast", spans),
    ]


def test_removes_very_short_line_only_when_adjacent_to_long_duplicate(spark):
    texts = [f"Yes.\n{LINE}", "Yes.\nSomething new", f"New\nYes.\n{LINE}"]
    assert get_cleaned_texts(spark, texts)[1:] == ["Yes.\nSomething new", "New\n"]


def test_removes_isolated_short_line_after_first_occurrence(spark):
    texts = ["One\nAll rights reserved.\nTwo", "Three\nall rights  reserved.\nFour"]
    assert get_cleaned_texts(spark, texts) == [texts[0], "Three\nFour"]


def test_consecutive_short_duplicates_are_measured_by_total_length(spark):
    menu = "Home\nProducts\nServices\nCareers\nContact\nImprint\n"
    passage = "We came early. We saw it all. We left late."
    texts = [
        f"{menu}One. {passage} Two.",
        f"{menu}Three. {passage} Four.",
        "Five. We came early. Six.",
    ]
    assert get_cleaned_texts(spark, texts) == [texts[0], "Three. Four.", texts[2]]


def test_keeps_first_short_line_even_if_it_matches_earlier_sentence(spark):
    texts = ["Is it so? Yes.", "Yes.\nOne", "Yes.\nTwo"]
    assert get_cleaned_texts(spark, texts, min_words=1) == [*texts[:2], "Two"]


def test_sentence_matching_removes_duplicate_passage_within_line(spark):
    passage = " ".join(f"{random_text(seed, 12)}." for seed in range(5))
    texts = [f"One start. {passage} One end.", f"Another start. {passage} Another end."]
    assert get_cleaned_texts(spark, texts) == [texts[0], "Another start. Another end."]
    assert get_cleaned_texts(spark, texts, sentences=False) == texts


def test_paragraph_mode_requires_full_paragraph_match(spark):
    texts = [f"{LINE}\nsecond\n\nrest", f"{LINE}\nother", f"own\n\n{LINE} second"]
    assert get_cleaned_texts(spark, texts, "paragraph") == [*texts[:2], "own\n\n"]


def test_keeps_line_in_highest_ranked_document(spark):
    assert get_cleaned_texts(spark, [LINE] * 3, rank_by=[-col("doc_id")]) == [
        "",
        "",
        LINE,
    ]
