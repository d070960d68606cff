"""Parse order payloads: JSON objects that map order IDs to amounts."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    arrays_zip,
    concat,
    exists,
    expr,
    forall,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from tallyard.functions import json_text, money
from tallyard.functions.binding import let, with_once
from tallyard.functions.json_text import UNESCAPED_CHARACTER, WHITESPACE

# Fast path: a plain payload has no escapes, and the format of its amounts guarantees they are in range.
# Nearly all payloads are plain, and two regexes parse them several times faster than tokenizing does.
_PLAIN_AMOUNT = r"-?+(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]++)?+(?:[eE]-[0-9]{1,2}+)?+"
_PLAIN_ENTRY = rf'{WHITESPACE}"{UNESCAPED_CHARACTER}*+"{WHITESPACE}:{WHITESPACE}{_PLAIN_AMOUNT}{WHITESPACE}'
_PLAIN_PAYLOAD = (
    rf"\A{WHITESPACE}\{{{_PLAIN_ENTRY}(?:,{_PLAIN_ENTRY})*+\}}{WHITESPACE}\z"
)
_PLAIN_KEYS = r'"([^"]*+)"'
_PLAIN_VALUES = r'"[^"]*+"[^-0-9]++([-0-9.eE]++)'


def _valid_result(order_ids: Column, amounts: Column, n_overridden: Column) -> Column:
    fields = {
        "verdict": lit("valid"),
        "order_ids": order_ids,
        "amounts": amounts,
        "n_overridden": n_overridden,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _invalid_result(verdict: str) -> Column:
    return expr(
        f"struct('{verdict}' AS verdict, NULL AS order_ids, NULL AS amounts, NULL AS n_overridden)"
    )


def _parse_object(members: Column, for_money: bool) -> Column:
    def extract_amount(member: Column) -> Column:
        # Normalize zeros, which can have an exponent too large to expand into a decimal.
        number = member["value"].cast("double")
        return when(number == 0, number.cast("string")).otherwise(member["value"])

    def validate_members(deduped: Column) -> Column:
        has_non_numeric = exists(deduped, lambda member: member["kind"] != "number")
        result = when(has_non_numeric, _invalid_result("bad_amount"))
        if for_money:
            result = result.when(
                ~forall(deduped["value"], money.is_below_limit),
                _invalid_result("out_of_range"),
            )
        return result.otherwise(
            _valid_result(
                deduped["key"],
                transform(deduped, extract_amount),
                size(members) - size(deduped),
            )
        )

    return let(json_text.last_value_wins(members), validate_members)


@cache
def _parse_payload(col: str, for_money: bool) -> Column:
    text = F.col(col)
    full_parse = (
        when(
            text.isNull() | text.rlike(rf"\A{WHITESPACE}\z"), _invalid_result("absent")
        )
        .when(
            ~json_text.is_strict_json(text, non_finite=not for_money),
            _invalid_result("malformed"),
        )
        .when(~json_text.starts_with_object(text), _invalid_result("not_object"))
        .otherwise(
            let(
                json_text.object_members(text),
                lambda members: _parse_object(members, for_money),
            )
        )
    )

    def parse_with_fast_path(keys: Column) -> Column:
        amounts = regexp_extract_all(text, lit(_PLAIN_VALUES))
        has_unique_keys = array_size(array_distinct(keys)) == array_size(keys)
        return when(has_unique_keys, _valid_result(keys, amounts, lit(0))).otherwise(
            full_parse
        )

    plain_keys = when(
        text.rlike(_PLAIN_PAYLOAD), regexp_extract_all(text, lit(_PLAIN_KEYS))
    )
    return let(plain_keys, parse_with_fast_path)


def parse_amounts(
    df: DataFrame, col: str, on_error: str = "fail", for_money: bool = True
) -> DataFrame:
    """Parse the payloads in `col`, adding `order_ids`, `amounts`, `n_overridden`, `verdict` and `is_valid`.

    `amounts` holds the amount for each of `order_ids`, as a string to preserve precision. A duplicate ID
    keeps its first position and its last value; `n_overridden` counts the overwritten values. These three
    columns are null unless `verdict` is 'valid'. The other verdicts, in evaluation order, are 'absent',
    'malformed', 'not_object', 'bad_amount' and 'out_of_range'.

    If `for_money` is False, any number is accepted, including NaN and infinities. Set `on_error` to 'fail'
    to fail the job on an invalid payload, or to 'flag' to keep the row.
    """
    if on_error not in ("fail", "flag"):
        raise ValueError(f"on_error must be 'fail' or 'flag', not {on_error!r}.")

    def raise_if_invalid(parsed: Column) -> Column:
        error_message = concat(lit("Invalid payload: "), parsed["verdict"])
        return when(parsed["verdict"] == "valid", parsed).otherwise(
            raise_error(error_message)
        )

    parsed = _parse_payload(col, for_money)
    if on_error == "fail":
        parsed = let(parsed, raise_if_invalid)
    fields = ["_parsed.*", "_parsed.verdict = 'valid' AS is_valid"]
    return with_once(df, "_parsed", parsed).selectExpr("*", *fields).drop("_parsed")


def explode_amounts(
    df: DataFrame, ids_col: str = "order_ids", amounts_col: str = "amounts"
) -> DataFrame:
    """Explode to one row per order, replacing the two arrays with `pos`, `order_id` and `amount`."""
    order = F.col("_order")
    return (
        df.select(
            "*", posexplode(arrays_zip(ids_col, amounts_col)).alias("pos", "_order")
        )
        .drop(ids_col, amounts_col)
        .withColumns({"order_id": order[ids_col], "amount": order[amounts_col]})
        .drop("_order")
    )


def payload_total(df: DataFrame, amounts_col: str = "amounts") -> DataFrame:
    """Add `total_order_value`: the row's amounts summed as doubles in payload order, starting from 0."""
    total = aggregate(
        amounts_col, lit(0.0), lambda acc, amount: acc + amount.cast("double")
    )
    return df.withColumn("total_order_value", total)
