"""Inputs shared by many jobs: current item versions, unique headers, reference SQL."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.rows import latest_per_key

ITEM_KEY = ["source", "doc_id", "item_id"]
DOC_KEY = ["source", "doc_id"]

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the job ``name`` returns, over views named
    after the input tables. Used to test the Spark plan. The file lies
    beside the job's module."""
    for folder in ("plans", "quality", "streaming"):
        path = _HERE.parent / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL for {name!r}")


def current_items(po_item: DataFrame) -> DataFrame:
    """One row per item: the version with the latest ``extracted_at``.

    The extract log repeats whole rows and re-extracts items with later
    timestamps; a later version replaces the earlier one as a whole. Rows are
    dealt by item first: few are repeats, and looking for these in each input
    file would sort the whole file in one task's memory.
    """
    return latest_per_key(po_item.repartition(*ITEM_KEY), ITEM_KEY, [F.col("extracted_at").desc()])


def unique_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Repeated identical rows once; project first so the distinct stays narrow."""
    return (df.select(*columns) if columns else df).distinct()


def records_of(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Distinct rows of one kind from a table that holds several kinds of record."""
    return df.where(F.col("record") == kind).select(*columns).distinct()


def one_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    Equivalent to a whole-row distinct on such tables, but planned as an
    aggregation on the key alone, so the result is already partitioned
    for a join on that key and the join needs no further shuffle.
    """
    projected = df.select(*columns) if columns else df
    return projected.dropDuplicates(list(keys))


def one_per_vendor(vendor: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per system and vendor, to join with lines of which a few vendors hold many.

    Copies are removed while the rows are dealt by vendor alone, so the join
    shuffles them again by its own key. Adaptive execution splits a hot vendor
    only if both sides of the join come straight from such a shuffle.
    """
    return one_per_key(vendor.select(*columns).repartition("vendor_id"), ["source", "vendor_id"])


def headers_of_types(po_header: DataFrame, types: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unique headers whose document type is one of ``types``."""
    return one_per_key(po_header.filter(F.col("doc_type").isin(*types)), DOC_KEY, columns)


def order_headers(po_header: DataFrame, excluded: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unique headers of purchase orders: document type set and not an agreement type."""
    keep = F.col("doc_type").isNotNull() & ~F.col("doc_type").isin(*excluded)
    return one_per_key(po_header.filter(keep), DOC_KEY, columns)
