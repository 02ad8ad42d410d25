"""Writing job results.

* ``write_snapshot`` replaces a table, but only after its assertions
  pass, so a failed build leaves the previous output in place.
* ``publish_table`` does the same for a table that readers find by name,
  and switches them to the new rows in one step.
* ``write_split`` routes one computed result to several tables; the
  result is computed once and persisted for all routes.
* ``append_new_keys`` appends only rows whose key the table does not
  hold yet (an append-only, incremental load).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from procura.session import checkpoint_dir


class AssertionFailed(RuntimeError):
    """Raised when an output assertion fails; nothing is written."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        detail = ", ".join(f"{name}: {count}" for name, count in sorted(self.failures.items()))
        super().__init__(f"output assertions failed ({detail})")


Check = Callable[[DataFrame], DataFrame]


def run_assertions(df: DataFrame, checks: Sequence[Check]) -> dict[str, int]:
    """Evaluate assertion checks; each returns rows ``(assertion, violations)``."""
    failures: dict[str, int] = {}
    for check in checks:
        for row in check(df).collect():
            if row["violations"]:
                failures[row["assertion"]] = int(row["violations"])
    return failures


def write_snapshot(df: DataFrame, path: str, checks: Sequence[Check] = (),
                   partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df`` once every check passes.

    The rows are first written to the shared checkpoint folder. The checks read
    them there, and the same rows replace the table, so a plan that fails or
    gives other rows on a second run does not reach it.
    """
    spark = df.sparkSession
    staged_path = f"{checkpoint_dir(spark).rstrip('/')}/snapshot-{uuid4().hex}"
    df.write.parquet(staged_path)
    staged = spark.read.schema(df.schema).parquet(staged_path)
    failures = run_assertions(staged, checks)
    if failures:
        raise AssertionFailed(failures)
    writer = staged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(df: DataFrame, name: str, folder: str, checks: Sequence[Check] = ()) -> str:
    """Let the catalog's ``name`` show ``df`` once every check passes; returns the new version's path.

    Each version has its own path below ``folder``, and ``name`` is a view on one
    of them. Replacing the view is a single change in the catalog: whenever the
    job stops, readers see the old version whole or the new one. Earlier versions
    stay for queries that still read them.
    """
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    failures = run_assertions(spark.read.schema(df.schema).parquet(path), checks)
    if failures:
        raise AssertionFailed(failures)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return path


def write_split(df: DataFrame, routes: Mapping[str, Column],
                columns: Mapping[str, Sequence[str]] | None = None,
                distinct: bool = False) -> None:
    """Write the rows of ``df`` matching each route's predicate to that route's path,
    optionally projected to the route's ``columns`` and de-duplicated.

    The input is persisted so its plan runs once for all routes.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for path, predicate in routes.items():
            part = cached.filter(predicate)
            if columns and path in columns:
                part = part.select(*columns[path])
            if distinct:
                part = part.distinct()
            part.write.mode("overwrite").parquet(path)
    finally:
        cached.unpersist()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a missing output counts as empty
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows of ``df`` whose key is absent from the table at ``path``.

    Rows repeated within ``df`` are all appended, and a row with a null key
    part never matches, so it is always appended. A missing table counts
    as empty.
    """
    previous = read_if_exists(df.sparkSession, path)
    new_rows = df
    if previous is not None:
        seen = previous.select(*keys).dropna().distinct()
        new_rows = df.join(seen, list(keys), "left_anti")
    new_rows = new_rows.select(*df.columns)
    new_rows.write.mode("append").parquet(path)
