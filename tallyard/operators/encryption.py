"""Authenticated AES-GCM encryption and key rotation for string columns.

An encrypted value consists of the key's public fingerprint, a random nonce, the ciphertext and the tag.
The fingerprint lets key rotation look up the correct key instead of trying each one.
"""

import hmac
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from secrets import token_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    coalesce,
    concat,
    isnull,
    lit,
    substr,
    substring,
    try_aes_decrypt,
    try_element_at,
    when,
)

from tallyard.functions.binding import with_once

_FINGERPRINT_BYTES = 8


@dataclass(frozen=True)
class Key:
    """An AES key whose secret is excluded from its repr."""

    secret: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.secret) not in (16, 24, 32):
            raise ValueError("A key has 16, 24 or 32 bytes.")

    @classmethod
    def generate(cls) -> "Key":
        """Generate a random 256-bit key."""
        return cls(token_bytes(32))

    @property
    def fingerprint(self) -> bytes:
        """A public key identifier that reveals nothing about the secret."""
        return hmac.digest(self.secret, b"fingerprint", "sha256")[:_FINGERPRINT_BYTES]


def _lookup_key_by_fingerprint(
    spark: SparkSession, keys: Iterable[Key], fingerprint: Column
) -> Column:
    """Return the secret of the key matching `fingerprint`, or null if there is none.

    Keys are passed as data in a single-row table. Literals would appear in query plans and leak into
    logs and error messages.
    """
    keyring = {key.fingerprint.hex().upper(): key.secret for key in keys}
    table = pa.table({"ring": pa.array([keyring], pa.map_(pa.string(), pa.binary()))})
    return try_element_at(spark.createDataFrame(table).scalar(), F.hex(fingerprint))


def encrypt(spark: SparkSession, text: Column, key: Key) -> Column:
    """Encrypt `text`. Identical plaintexts produce different ciphertexts, and nulls are preserved."""
    fingerprint = lit(key.fingerprint)
    return concat(
        fingerprint,
        aes_encrypt(
            text.cast("binary"), _lookup_key_by_fingerprint(spark, [key], fingerprint)
        ),
    )


def decrypt(spark: SparkSession, value: Column, keys: Iterable[Key]) -> Column:
    """Decrypt `value`, returning null if none of `keys` matches or authentication fails."""
    secret = _lookup_key_by_fingerprint(
        spark, keys, substring(value, 1, _FINGERPRINT_BYTES)
    )
    return try_aes_decrypt(substr(value, lit(_FINGERPRINT_BYTES + 1)), secret).cast(
        "string"
    )


def crypt_columns(
    df: DataFrame, cols: Sequence[str], key: Key, direction: str
) -> DataFrame:
    """Replace `cols` with their encrypted or decrypted values. `direction` is 'encrypt' or 'decrypt'."""
    spark = df.sparkSession
    if direction == "encrypt":
        return df.withColumns({name: encrypt(spark, F.col(name), key) for name in cols})
    if direction == "decrypt":
        return df.withColumns(
            {name: decrypt(spark, F.col(name), [key]) for name in cols}
        )
    raise ValueError(f"direction must be 'encrypt' or 'decrypt', not {direction!r}.")


def rotate_key(
    df: DataFrame, col: str, known_keys: Iterable[Key], new_key: Key
) -> DataFrame:
    """Re-encrypt `col` with `new_key` and add a `status` of 'rotated', 'unreadable' or 'no_password'.

    Unreadable values are left unchanged in case their key is recovered. Values already encrypted with the
    new key count as rotated, so rotation is safe to rerun. Plaintext exists only inside the running task.
    """
    spark, value = df.sparkSession, F.col(col)
    rotated = encrypt(spark, decrypt(spark, value, [*known_keys, new_key]), new_key)
    status = (
        when(value.isNull(), "no_password")
        .when(isnull("_rotated"), "unreadable")
        .otherwise("rotated")
    )
    return (
        with_once(df, "_rotated", rotated)
        .withColumns({"status": status, col: coalesce("_rotated", value)})
        .drop("_rotated")
    )
