"""Column expressions shared by operators and jobs."""

from tallyline.functions.columns import (
    array_append_item,
    array_default_empty,
    array_first_item,
    array_null_or_empty,
    empty_items,
    epoch_millis,
    from_epoch_millis,
    item_struct,
    second_window_start,
)
from tallyline.functions.text import normalize_name, uuid_text

__all__ = [
    "array_append_item", "array_default_empty", "array_first_item", "array_null_or_empty",
    "empty_items", "epoch_millis", "from_epoch_millis", "item_struct", "normalize_name",
    "second_window_start", "uuid_text",
]
