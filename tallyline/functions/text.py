"""Text rules: the normal form of item names and the UUID text pattern."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 36 hex digits in groups 8-4-4-4-12 joined by '-', either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

_BLANKS = re.compile(r"\s+")


def normal_name(text: str | None) -> str | None:
    """NFKC, then case folding, then blank runs collapsed to one space, then trimmed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return _BLANKS.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def _normal_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normal_name, na_action="ignore")


def normalize_name(c) -> Column:
    """Normal form of a name.  Spark has no Unicode normalization, so NFKC and case folding
    run in an Arrow-batched pandas function; everything around it stays in the JVM."""
    return _normal_name_udf(F.col(c) if isinstance(c, str) else c)


def uuid_text(c) -> Column:
    """True when the text is a UUID in canonical 8-4-4-4-12 form."""
    return (F.col(c) if isinstance(c, str) else c).rlike(UUID_PATTERN)
