"""Reading the raw extracts and writing job results."""

from procura.sources.tables import read_table, Tables
from procura.sources.sinks import (
    publish_table, write_snapshot, write_split, append_new_keys, AssertionFailed,
)

__all__ = [
    "read_table", "Tables", "publish_table", "write_snapshot", "write_split", "append_new_keys",
    "AssertionFailed",
]
