"""Scalar column functions: item lists and millisecond times.

All of them are built from Spark's own functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.schemas import ITEMS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_items() -> Column:
    """A typed empty item list."""
    return F.array().cast(ITEMS)


def array_default_empty(c, items_type=ITEMS) -> Column:
    """An unset list becomes ``[]``, as the document schema's default says."""
    return F.coalesce(_col(c), F.array().cast(items_type))


def item_struct(item_id, name) -> Column:
    """The nested ``{id, name}`` record of a document."""
    return F.struct(_col(item_id).alias("id"), _col(name).alias("name"))


def array_append_item(arr, item) -> Column:
    """Add one element at the end; an unset list counts as empty."""
    return F.array_append(array_default_empty(arr), _col(item))


def array_first_item(arr) -> Column:
    """The first element, or null for an empty or unset list (never raises)."""
    return F.get(_col(arr), 0)


def array_null_or_empty(arr) -> Column:
    """True when the list is unset or has no element."""
    return F.coalesce(F.array_size(_col(arr)), F.lit(0)) == 0


def epoch_millis(c) -> Column:
    """Whole milliseconds since the epoch; sub-millisecond parts are cut toward the past."""
    return F.unix_millis(_col(c))


def from_epoch_millis(c) -> Column:
    """An instant from epoch milliseconds."""
    return F.timestamp_millis(_col(c))


def second_window_start(c, size_ms: int = 1000) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding the time ``c``."""
    if size_ms == 1000:
        return F.date_trunc("second", _col(c))
    ms = F.unix_millis(_col(c))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))
