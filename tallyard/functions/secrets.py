"""Expressions for detecting and masking secrets."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

MASK = "***"
SENSITIVE_KEYWORDS = ("password", "secret", "token")


def is_sensitive(name: Column, extra_keywords: Sequence[str] = ()) -> Column:
    """Check whether `name` contains any of `SENSITIVE_KEYWORDS` or `extra_keywords`, ignoring ASCII case."""
    patterns = [
        re.escape(keyword)
        for keyword in (*SENSITIVE_KEYWORDS, *extra_keywords)
        if keyword
    ]
    return name.rlike("(?i)" + "|".join(patterns))


def mask_uri_password(text: Column) -> Column:
    """Mask from the colon after the username to the last `@`, so passwords containing `@:/` are fully masked."""
    return regexp_replace(text, r"(?s)\A((?>.*?://)[^:]*+:).*@", f"$1{MASK}@")
