"""DataFrame operators that turn landing feeds into warehouse rows and merge them in."""

from quayside.operators.changes import (
    append_new,
    classify_changes,
    extract_increment,
    union_sources,
    upsert,
)
from quayside.operators.latest import latest_per_key, order_struct
from quayside.operators.mapping import annotate, conform, split_rejects, valid_rows

__all__ = [
    "annotate",
    "append_new",
    "classify_changes",
    "conform",
    "extract_increment",
    "latest_per_key",
    "order_struct",
    "split_rejects",
    "union_sources",
    "upsert",
    "valid_rows",
]
