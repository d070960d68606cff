"""Tests for masking and encryption. All passwords and keys are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tallyard.functions.secrets import mask_uri_password
from tallyard.operators.encryption import Key, crypt_columns, rotate_key
from tallyard.operators.masking import mask_fields, redact_secrets
from tests.support import assert_same_rows, make_df, collect_rows

PASSWORDS = [(1, "same"), (2, "same"), (3, ""), (4, "é📦"), (5, None)]


def encrypt_passwords(spark, data, key):
    return crypt_columns(
        make_df(spark, "id INT, password STRING", data), ["password"], key, "encrypt"
    )


def test_masks_fields_by_name(spark):
    df = spark.sql(
        "SELECT map('db_PASSWORD', NULL, 'a.pi', 'x', 'aXpi', 'y', 'note', 'my token') AS fields"
    )
    masked = mask_fields(df, "fields", ["A.pi"]).first()["fields"]
    assert masked == {
        "db_PASSWORD": "***",
        "a.pi": "***",
        "aXpi": "y",
        "note": "my token",
    }


def test_masks_entire_uri_password(spark):
    cases = {
        "db://me:a@b:/c\n@host:1/x": "db://me:***@host:1/x",
        "db://me@host:1": "db://me@host:1",
        "a:b@c": "a:b@c",
    }
    masked_uri = mask_uri_password(col("uri"))
    result_df = make_df(spark, "uri STRING", [(uri,) for uri in cases]).select(
        "uri", masked_uri, mask_uri_password(masked_uri)
    )
    assert_same_rows(
        result_df, [(uri, expected, expected) for uri, expected in cases.items()]
    )


def redact(text, secrets):
    if text is None:
        return None, 0
    redacted, count = "", 0
    while text:
        longest_match = max(
            (secret for secret in secrets if secret and text.startswith(secret)),
            key=len,
            default="",
        )
        redacted += "***" if longest_match else text[0]
        count += bool(longest_match)
        text = text[len(longest_match) or 1 :]
    return redacted, count


@pytest.mark.parametrize("slice_bytes", [200, 5000, 10**6])
def test_redaction_matches_naive_scan_for_any_slice_size(spark, slice_bytes):
    rng = random.Random(5)

    def make_word(max_length):
        return "".join(rng.choices("aab*.\\E$(|é📦 ", k=rng.randint(0, max_length)))

    secrets = {
        1: [make_word(7) for _ in range(60)],
        2: ["ab", "aba", "\\E.*", "", None],
        3: [],
    }
    texts = [(0, 1, None), (1, 1, "")]
    for row_id in range(2, 400):
        scope = rng.choice([1, 2, 3])
        texts.append(
            (
                row_id,
                scope,
                make_word(9) + rng.choice(secrets[1] + secrets[2][:3]) + make_word(9),
            )
        )
    secret_rows = [
        (scope, secret)
        for scope, scope_secrets in secrets.items()
        for secret in scope_secrets
    ]
    redacted_df = redact_secrets(
        make_df(spark, "n INT, scope INT, text STRING", texts),
        make_df(spark, "scope INT, secret STRING", secret_rows),
        "text",
        ["n"],
        "scope",
        slice_bytes,
    )
    expected = [
        (row_id, *redact(text, secrets[scope])) for row_id, scope, text in texts
    ]
    assert_same_rows(redacted_df.select("n", "text", "n_hidden"), expected)


def test_redaction_handles_thousands_of_secrets_per_scope(spark):
    secrets_df = spark.range(20_000).selectExpr(
        "1 AS scope", "sha1(string(id)) AS secret"
    )
    texts_df = spark.range(40_000).selectExpr(
        "id", "IF(id % 9 = 0, 2, 1) AS scope", "'<' || sha1(string(id)) AS text"
    )
    redacted_df = redact_secrets(
        texts_df, secrets_df, "text", ["id"], "scope", slice_bytes=1 << 20
    )
    assert collect_rows(redacted_df.filter("text = '<***'"), "id", "n_hidden") == [
        (n, 1) for n in range(20_000) if n % 9
    ]


def test_duplicates_in_sizing_table_do_not_affect_redaction(spark):
    texts_df = make_df(
        spark, "n INT, scope INT, text STRING", [(n, n % 3, "a b") for n in range(30)]
    )
    secrets_df = make_df(spark, "scope INT, secret STRING", [(0, "a"), (1, "b")])
    duplicated_df = texts_df.union(
        texts_df.filter("scope = 0").crossJoin(spark.range(9)).drop("id")
    )
    redacted_df = redact_secrets(
        texts_df,
        secrets_df,
        "text",
        ["n"],
        "scope",
        slice_bytes=2000,
        sized_by=duplicated_df,
    )
    assert collect_rows(redacted_df, "n", "text") == [
        (n, ["*** b", "a ***", "a b"][n % 3]) for n in range(30)
    ]


def test_decryption_requires_correct_key_and_intact_ciphertext(spark):
    key = Key.generate()
    encrypted_rows = collect_rows(encrypt_passwords(spark, PASSWORDS, key))
    assert len({ciphertext for _, ciphertext in encrypted_rows}) == len(PASSWORDS)

    def decrypt(data, decryption_key):
        return collect_rows(
            crypt_columns(
                make_df(spark, "id INT, password BINARY", data),
                ["password"],
                decryption_key,
                "decrypt",
            )
        )

    assert decrypt(encrypted_rows, key) == PASSWORDS
    assert {text for _, text in decrypt(encrypted_rows, Key.generate())} == {None}
    ciphertext = encrypted_rows[0][1]
    tampered = [
        (pos, ciphertext[:pos] + bytes([ciphertext[pos] ^ 1]) + ciphertext[pos + 1 :])
        for pos in range(len(ciphertext))
    ]
    truncated = [(pos, ciphertext[:pos]) for pos in range(len(ciphertext))]
    assert {text for _, text in decrypt(tampered + truncated, key)} == {None}


def test_key_is_not_exposed_in_query_plan_or_repr(spark):
    key = Key(b"made-up-test-key")
    output = (
        encrypt_passwords(spark, PASSWORDS, key)._jdf.queryExecution().toString()
        + repr(key)
    ).lower()
    assert key.secret.hex() not in output and key.secret.decode() not in output
    with pytest.raises(ValueError, match="16, 24 or 32"):
        Key(b"short")


def test_key_rotation_reencrypts_decryptable_values_and_is_safe_to_rerun(spark):
    old_key, lost_key, new_key = (Key.generate() for _ in range(3))
    original_rows = collect_rows(
        encrypt_passwords(spark, [(1, ""), (2, None)], old_key).union(
            encrypt_passwords(spark, [(3, "x")], lost_key)
        )
    )
    rotated_df = rotate_key(
        make_df(spark, "id INT, password BINARY", original_rows),
        "password",
        [old_key],
        new_key,
    )
    rerun_df = rotate_key(rotated_df.drop("status"), "password", [old_key], new_key)
    assert collect_rows(rerun_df, "id", "status") == [
        (1, "rotated"),
        (2, "no_password"),
        (3, "unreadable"),
    ]
    assert collect_rows(rerun_df, "id", "password")[2] == original_rows[2]
    for key, expected in ((new_key, ""), (old_key, None)):
        assert collect_rows(
            crypt_columns(rerun_df, ["password"], key, "decrypt"), "id", "password"
        )[0] == (1, expected)
