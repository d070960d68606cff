"""Tests that compare payload parsing with Python's json module. The malformed payloads are synthetic."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, size

from tallyard.functions.money import sum_rounded_amounts
from tallyard.operators.payloads import explode_amounts, parse_amounts, payload_total
from tallyard.operators.totals import format_total
from tests.support import assert_same_rows, make_df, collect_rows

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\f",
    "{}",
    ' {\n"a" : 1 ,\r\n"b":-0.005}\t',
    '{"a": 1, "b": 5, "a": 2}',
    '{"a": null, "a": 3}',
    '{"a": {"x": [1, {"y": "}"}], "x": 2}, "\\u0061": 3}',
    '{"a": 3, "a": null}',
    '{"a\\", }": 1, "": 2, "|": 3, "é": 4, "e\\u0301": 5, "\\ud83d\\udce6": 6, ": 7": 8, "$1\\\\": 9}',
    '{"a": 1428e-2, "b": 1E+2, "c": 0e999999, "d": 1e-999999, "e": -0}',
    '{"a": 1.004999999999999999999999999999999999999999999}',
    '{"a": 999999999999999.994}',
    '{"a": 9.99999999999999999e14}',
    '{"a": 1e15}',
    '{"a": -1000000000000000}',
    '{"a": 1e999}',
    '{"a": 1e15, "b": true}',
    '{"a": "1.5"}',
    '{"a": "NaN"}',
    '{"a": NaN}',
    '{"a": NaN, "a": 1}',
    '{"a": Infinity, "b": -Infinity}',
    '{"a": -NaN}',
    '{"a": +1}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": .5}',
    '{"a": 1,}',
    '{"a": [1,], "a": 1}',
    '{"a": 1} ok',
    '{"a": 1}{"a": 1}',
    '{"a": 1},"end"',
    '{"a": 1},"end"]',
    '{"a": 1}]',
    '{"a\tb": 1}',
    '{"a\\x": 1}',
    "{'a': 1}",
    "{1: 2}",
    '{"a":',
    "[1, 2]",
    '[{"a": 1}]',
    '"end"',
    "null",
    "22.31",
]


def generate_corrupted_payloads(count):
    rng = random.Random(7)
    base_payloads = [text for text in EDGE_CASE_PAYLOADS if text and "\\ud" not in text]
    for _ in range(count):
        text = rng.choice(base_payloads)
        pos = rng.randrange(len(text))
        yield text[:pos] + rng.choice(["", *'{}[]",:\\ -.e019n']) + text[
            pos + rng.randrange(2) :
        ]


def refuse(word):
    raise ValueError(word)


def exactly(number):
    try:
        return Decimal(number)
    except InvalidOperation:
        # The exponent is outside Decimal's range, so the value is effectively zero or infinite.
        return Decimal(float(number))


def reference_parse_payload(text):
    if text is None or not text.strip(" \t\r\n"):
        return "absent", None, None
    try:
        value = json.loads(
            text, parse_float=exactly, parse_int=exactly, parse_constant=refuse
        )
    except ValueError:
        return "malformed", None, None
    if not isinstance(value, dict):
        return "not_object", None, None
    if not all(isinstance(amount, Decimal) for amount in value.values()):
        return "bad_amount", None, None
    if any(amount.copy_abs() >= 10**15 for amount in value.values()):
        return "out_of_range", None, None
    rounded_amounts = (
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in value.values()
    )
    return "valid", list(value), sum(rounded_amounts, Decimal("0.00"))


def float_total(text):
    try:
        amounts = json.loads(text, parse_int=float).values()
    except (TypeError, ValueError, AttributeError):
        return None
    total = 0.0
    for amount in amounts:
        if not isinstance(amount, float):
            return None
        total += amount
    return total


def make_payloads_df(spark, payloads):
    return make_df(spark, "payload STRING", [(text,) for text in payloads]).repartition(
        4
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_verdicts_keys_and_decimal_totals_match_python(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    payloads = {*EDGE_CASE_PAYLOADS, *generate_corrupted_payloads(4000)}
    parsed_df = parse_amounts(
        make_payloads_df(spark, payloads), "payload", on_error="flag"
    )
    result_df = parsed_df.select(
        "payload", "verdict", "order_ids", sum_rounded_amounts(col("amounts"))
    )
    assert_same_rows(
        result_df, [(text, *reference_parse_payload(text)) for text in payloads]
    )


def test_float_totals_match_python(spark):
    payloads = {*EDGE_CASE_PAYLOADS, *generate_corrupted_payloads(4000)}
    totals_df = payload_total(
        parse_amounts(
            make_payloads_df(spark, payloads),
            "payload",
            on_error="flag",
            for_money=False,
        )
    )
    assert_same_rows(
        totals_df.select("payload", "total_order_value"),
        [(text, float_total(text)) for text in payloads],
    )


def test_formats_totals_as_report_lines(spark):
    expected_totals = {
        '{"1001": 301.27, "1002": 433.21, "1003": 502.22}': "1236.70",
        "{}": "0.00",
        '{"a": 1, "b": 5, "a": 2}': "7.00",
        '{"a": 2.675}': "2.67",
        '{"a": 0.125}': "0.12",
        '{"a": -0.001}': "-0.00",
        '{"a": 4321.5}': "4321.50",
        '{"a": 1e16, "b": 1, "c": -1e16}': "0.00",
        '{"b": 0, "a": 1e16, "c": -1e16, "b": 1}': "0.00",
        '{"a": 4e17}': "400000000000000000.00",
        '{"a": NaN}': "nan",
        '{"a": 1e999}': "inf",
        '{"a": -Infinity}': "-inf",
    }
    reports_df = format_total(
        payload_total(
            parse_amounts(
                make_payloads_df(spark, expected_totals), "payload", for_money=False
            )
        )
    )
    assert dict(collect_rows(reports_df, "payload", "report")) == {
        text: f"Total order value is: {total}"
        for text, total in expected_totals.items()
    }


def test_double_formatting_matches_python(spark):
    rng = random.Random(3)
    values = [
        (rng.randrange(-(10**exponent), 10**exponent) + 0.5) / 100
        for exponent in range(21)
        for _ in range(300)
    ]
    reports_df = format_total(
        make_df(spark, "total DOUBLE", [(value,) for value in [*values, None]]),
        "total",
        "",
    )
    assert_same_rows(
        reports_df, [(value, f"{value:.2f}") for value in values] + [(None, None)]
    )


def test_duplicate_order_id_keeps_first_position_and_last_amount(spark):
    orders_df = explode_amounts(
        parse_amounts(
            make_payloads_df(spark, ['{"b": 1, "a": 2.50, "b": 3}', "{}"]), "payload"
        )
    )
    assert collect_rows(orders_df, "pos", "order_id", "amount") == [
        (0, "b", "3"),
        (1, "a", "2.50"),
    ]


def test_large_payloads_are_parsed_without_truncation(spark):
    payload = json.dumps({str(order_id): 1.25 for order_id in range(100_000)})
    parsed_df = parse_amounts(
        make_payloads_df(spark, [payload, payload[:-1] + ', "0": 2.25}']), "payload"
    )
    totals_df = parsed_df.select(
        size("amounts"), "n_overridden", sum_rounded_amounts(col("amounts"))
    )
    assert collect_rows(totals_df) == [
        (100_000, 0, Decimal(125_000)),
        (100_000, 1, Decimal(125_001)),
    ]


def test_handles_long_keys_long_values_and_deep_nesting(spark):
    long_key = "k" * 50_001
    nested_array = "[" * 3000 + "]" * 3000
    cases = {
        f'{{"{long_key}": 1E2}}': ("valid", [long_key]),
        json.dumps({"\n" * 60_000: 1}): ("valid", ["\n" * 60_000]),
        f'{{"a": {nested_array}}}': ("bad_amount", None),
        f'{{"a": {nested_array}, "b": 1, "a": 2}}': ("valid", ["a", "b"]),
        f'{{"a": {nested_array[:-1]}}}}}': ("malformed", None),
        nested_array: ("not_object", None),
        f'{{"a": "{"v" * 20_000_001}", "a": 1}}': ("valid", ["a"]),
    }
    parsed_df = parse_amounts(
        make_payloads_df(spark, list(cases)), "payload", on_error="flag"
    )
    assert_same_rows(parsed_df.select("verdict", "order_ids"), cases.values())


def test_key_deduplication_distinguishes_unpaired_surrogates_and_normalizes_escapes(
    spark,
):
    payload = r'{"\ud800": 1, "\ud801": 2, "?": 4, "\\ud800": 8, "\uD800": 16, "\/\b": 32, "/\u0008": 64}'
    assert collect_rows(
        parse_amounts(make_payloads_df(spark, [payload]), "payload"), "amounts"
    ) == [(["16", "2", "4", "8", "64"],)]


def test_invalid_payload_fails_job_unless_flagged(spark):
    with pytest.raises(PySparkException, match="Invalid payload: bad_amount"):
        parse_amounts(make_payloads_df(spark, ['{"a": null}']), "payload").count()
    with pytest.raises(ValueError, match="on_error"):
        parse_amounts(make_payloads_df(spark, []), "payload", on_error="skip")
