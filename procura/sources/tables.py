"""Named input tables, read with their declared schemas.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of parts).
Reading with a declared schema avoids inference and keeps the column
types fixed whatever the files hold; Spark still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from procura.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; known tables use their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, base).po_item``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def po_header(self) -> DataFrame:
        return self["po_header"]

    @cached_property
    def po_item(self) -> DataFrame:
        return self["po_item"]

    @cached_property
    def account_assignment(self) -> DataFrame:
        return self["account_assignment"]

    @cached_property
    def vendor(self) -> DataFrame:
        return self["vendor"]

    @cached_property
    def vendor_org(self) -> DataFrame:
        return self["vendor_org"]

    @cached_property
    def condition_header(self) -> DataFrame:
        return self["condition_header"]

    @cached_property
    def condition_item(self) -> DataFrame:
        return self["condition_item"]

    @cached_property
    def contract_validity(self) -> DataFrame:
        return self["contract_validity"]

    @cached_property
    def info_validity(self) -> DataFrame:
        return self["info_validity"]

    @cached_property
    def exchange_rate(self) -> DataFrame:
        return self["exchange_rate"]

    @cached_property
    def plant(self) -> DataFrame:
        return self["plant"]

    @cached_property
    def control_registry(self) -> DataFrame:
        return self["control_registry"]
