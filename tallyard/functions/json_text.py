"""Strict JSON validation and parsing for objects with dynamic keys.

`from_json` accepts trailing text, retains duplicate keys, loses the original number formatting, and fails
on long keys, long values and deep nesting. These expressions tokenize the text instead, so they behave
the same for any input size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    concat,
    decode,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from tallyard.functions.binding import let

# JSON token patterns (RFC 8259), plus the three literals that many serializers emit for non-finite numbers.
WHITESPACE = r"[ \t\r\n]*+"
UNESCAPED_CHARACTER = r'[^"\\\x00-\x1f]'
_STRING = rf'"(?:{UNESCAPED_CHARACTER}++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"'
_UNQUOTED_LITERAL = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"
)
_UNQUOTED_LITERAL_OR_NON_FINITE = rf"{_UNQUOTED_LITERAL}|NaN|Infinity|-Infinity"
_STRING_FRAGMENT = r'(?i)[^"\\]++|\\ud[89ab]..\\ud[c-f]..|\\u....|\\.'

# LL(1) parse table with entries of the form <top of stack><token>=<symbols to push>. Stack symbols are V (value),
# A/O (array/object body), a/o (rest of an array/object) or a literal token. Tokens are s (string), 0 (any other
# scalar) and punctuation.
_GRAMMAR = "Vs= V0= V[=A V{=O As=a A0=a A[=Aa A{=Oa A]= a,=Va a]= Os=:Vo O}= o,=s:Vo o}= ss= ::="
_VALUE_KINDS = '"=string {=nested [=nested n=null t=boolean f=boolean'


def _lookup(table: str, key: Column) -> Column:
    return try_element_at(str_to_map(lit(table), lit(" "), lit("=")), key)


def is_strict_json(text: Column, non_finite: bool = False) -> Column:
    """Check whether `text` is exactly one JSON value. `non_finite` also allows NaN, Infinity and -Infinity."""
    literal = _UNQUOTED_LITERAL_OR_NON_FINITE if non_finite else _UNQUOTED_LITERAL
    all_tokens_valid = text.rlike(
        rf"\A(?:[ \t\r\n{{}}\[\],:]++|{_STRING}|{literal})++\z"
    )
    symbols = translate(
        regexp_replace(regexp_replace(text, _STRING, "s"), literal, "0"), " \t\r\n", ""
    )

    def consume_token(stack: Column, token: Column) -> Column:
        production = _lookup(_GRAMMAR, concat(stack.substr(1, 1).cast("string"), token))
        return concat(production.cast("binary"), substr(stack, lit(2)))

    # Store the parser stack as binary, which Spark slices much faster than strings.
    return all_tokens_valid & aggregate(
        split(symbols, ""), lit(b"V"), consume_token
    ).eqNullSafe(lit(b""))


def starts_with_object(text: Column) -> Column:
    """Check whether the first non-whitespace character in `text` is an opening brace."""
    return text.rlike(rf"\A{WHITESPACE}\{{")


def _top_level_tokens(tokens: Column) -> Column:
    """Return an object's alternating top-level keys and values, reducing nested values to their opening bracket.

    A token is top-level if it comes after n closing brackets but no later than opening bracket n + 2.
    """

    def indices_of(*brackets: str) -> Column:
        return array_remove(
            transform(
                tokens, lambda token, i: when(token.isin(*brackets), i).otherwise(0)
            ),
            0,
        )

    def index_range(close_index: Column, open_index: Column) -> Column:
        return when(close_index < open_index, sequence(close_index + 1, open_index))

    closes = array_prepend(indices_of("}", "]"), 0)
    opens = array_append(indices_of("{", "["), size(tokens) - 2)
    top_level_indices = flatten(array_compact(zip_with(closes, opens, index_range)))
    return transform(top_level_indices, lambda i: get(tokens, i))


def _canonicalize_string(token: Column) -> Column:
    """Unquote and unescape a string token. Backslashes and unpaired surrogates (invalid in UTF-8) stay escaped."""

    def unescape(fragment: Column) -> Column:
        return (
            when(~fragment.startswith("\\"), fragment)
            .when(fragment.rlike(r"(?i)\A\\(\\|u005c)\z"), "\\\\")
            .when(fragment.rlike(r"(?i)\A\\ud[89a-f]..\z"), lower(fragment))
            .when(
                fragment.startswith("\\u"),
                decode(unhex(replace(fragment, lit("\\u"))), "UTF-16BE"),
            )
            .otherwise(translate(fragment, "bfnrt\\", "\b\f\n\r\t"))
        )

    return array_join(
        transform(regexp_extract_all(token, lit(_STRING_FRAGMENT), 0), unescape), ""
    )


def object_members(text: Column) -> Column:
    """Parse a strict JSON object into `(identity, key, kind, value)` structs, in source order.

    `kind` is string, number, boolean, null or nested. `value` is the unescaped text for strings, the source text
    for numbers and booleans, and null for the other two kinds. Unpaired surrogates stay escaped.
    Duplicate keys are preserved and share the same `identity`.
    """

    def parse_token(token: Column) -> Column:
        kind = coalesce(_lookup(_VALUE_KINDS, token.substr(1, 1)), lit("number"))
        canonical_text = when(
            token.contains("\\"), _canonicalize_string(token)
        ).otherwise(btrim(token, lit('"')))
        return struct(kind.alias("kind"), canonical_text.alias("spelling"))

    def build_member(key: Column, value: Column) -> Column:
        key_text, value_text = (
            replace(token["spelling"], lit("\\\\"), lit("\\")) for token in (key, value)
        )
        return struct(
            key["spelling"].alias("identity"),
            key_text.alias("key"),
            value["kind"].alias("kind"),
            when(~value["kind"].isin("nested", "null"), value_text).alias("value"),
        )

    def zip_keys_and_values(parsed: Column) -> Column:
        keys = F.filter(parsed, lambda _, i: i % 2 == 0)
        values = F.filter(parsed, lambda _, i: i % 2 == 1)
        return zip_with(keys, values, build_member)

    tokens = regexp_extract_all(
        text, lit(rf"{_STRING}|{_UNQUOTED_LITERAL_OR_NON_FINITE}|[{{}}\[\]]"), 0
    )
    return let(
        transform(let(tokens, _top_level_tokens), parse_token), zip_keys_and_values
    )


def last_value_wins(members: Column) -> Column:
    """Deduplicate members by `identity`, keeping each key's last value at the position of its first occurrence.

    Duplicate keys are grouped by sorting, so this takes O(n log n) for an object with n members.
    """
    indexed_keys = transform(
        members,
        lambda member, i: struct(member["identity"].alias("key"), i.alias("at")),
    )

    def deduplicate(sorted_keys: Column) -> Column:
        def boundary_indices(step: int) -> Column:
            bounds = F.filter(
                sorted_keys,
                lambda x, i: ~x["key"].eqNullSafe(get(sorted_keys, i + step)["key"]),
            )
            return bounds["at"]

        spans = zip_with(
            boundary_indices(-1),
            boundary_indices(1),
            lambda first, last: array(first, last),
        )
        return transform(sort_array(spans), lambda span: get(members, span[1]))

    return let(sort_array(indexed_keys), deduplicate)
