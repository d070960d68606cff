"""Jobs for saved connections to external systems: endpoint parsing, secret masking and password encryption."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tallyard.functions import json_text
from tallyard.functions.binding import let
from tallyard.functions.secrets import MASK, is_sensitive
from tallyard.functions.text import sha256
from tallyard.operators.encryption import Key, crypt_columns, decrypt, rotate_key
from tallyard.operators.text import parse_endpoints
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import read_table


def connection_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the endpoint, host and port of every saved connection, without credentials."""
    connections = read_table(spark, tables_dir, "saved_connections")
    return parse_endpoints(connections, "conn_uri").select(
        "connection_id", "endpoint", "host", "port"
    )


def masked_connection_extras(
    spark: SparkSession, tables_dir: str, *, keywords: Sequence[str] = ()
) -> DataFrame:
    """Explode each connection's JSON extras into one row per field, masking sensitive values.

    Nested values are masked entirely because they may contain secrets at any depth. `keywords` marks
    additional field names as sensitive. Extras that are not a JSON object produce no rows.
    """
    extras = col("extra_json")
    return (
        read_table(spark, tables_dir, "saved_connections")
        .filter(json_text.starts_with_object(extras) & json_text.is_strict_json(extras))
        .select(
            "connection_id",
            inline(let(json_text.object_members(extras), json_text.last_value_wins)),
        )
        .withColumn(
            "is_masked", is_sensitive(col("key"), keywords) | (col("kind") == "nested")
        )
        .selectExpr(
            "connection_id",
            "key AS field_name",
            f"IF(is_masked, '{MASK}', value) AS field_value",
            "is_masked",
        )
    )


def password_store(spark: SparkSession, output_dir: str) -> Snapshots:
    """Return the snapshot store of encrypted passwords (`connection_id`, `ciphertext`) in `output_dir`."""
    return Snapshots(spark, f"{output_dir}/passwords")


def password_encryption(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    key: Key | None = None,
) -> DataFrame:
    """Encrypt all connection passwords with `key`, store them and check that they can be decrypted.

    The result includes the SHA-256 of each decrypted password and whether a different key can decrypt it.
    If both `key` and `output_dir` are omitted, the job is a dry run with an ephemeral key.
    """
    if key is None and output_dir is not None:
        raise ValueError("A store that is to be kept needs a key from the caller.")
    key = key or Key.generate()
    connections = read_table(spark, tables_dir, "saved_connections")
    encrypted = crypt_columns(connections, ["conn_password"], key, "encrypt")
    store = password_store(spark, output_folder(spark, output_dir))
    return store.write(
        encrypted.selectExpr("connection_id", "conn_password AS ciphertext")
    ).withColumns(
        {
            "decrypted_sha256": sha256(decrypt(spark, col("ciphertext"), [key])),
            "readable_with_other_key": decrypt(
                spark, col("ciphertext"), [Key.generate()]
            ).isNotNull(),
        }
    )


def rotate_password_store(
    spark: SparkSession, output_dir: str, *, known_keys: Iterable[Key], new_key: Key
) -> DataFrame:
    """Decrypt the password store in `output_dir` with any of `known_keys` and re-encrypt it with `new_key`.

    Each image build has its own key, so a store accumulates values encrypted with different keys. The
    rotated store is a new snapshot; values that cannot be decrypted are kept unchanged and listed in
    `unreadable`. Returns each connection's status and the SHA-256 of its password decrypted with `new_key`.
    """
    store = password_store(spark, output_dir)
    rotated = store.write(
        rotate_key(store.read().drop("status"), "ciphertext", known_keys, new_key)
    )
    write_table(
        rotated.filter("status = 'unreadable'").select("connection_id"),
        f"{output_dir}/unreadable",
    )
    decrypted = decrypt(spark, col("ciphertext"), [new_key])
    return rotated.select(
        "connection_id", "status", sha256(decrypted).alias("decrypted_sha256")
    )
