"""Expressions for parsing connection URIs.

URIs are split by position because `parse_url` fails on credentials and hosts found in real connection
strings, such as an `@` in the password or a `_` in the host.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, split_part, substring_index, when


def extract_endpoint(uri: Column) -> Column:
    """Extract `host:port` from `scheme://login@host:port/name`. Input without a slash is treated as the authority."""
    authority = when(uri.contains("/"), split_part(uri, lit("/"), lit(3))).otherwise(
        uri
    )
    return substring_index(authority, "@", -1)


def parse_port(text: Column) -> Column:
    """Parse a string of one to five digits as an integer, returning null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,5}\z"), text.try_cast("int"))
