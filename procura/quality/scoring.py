"""Scoring a table against live controls, listing issues and counting results.

* ``apply_controls`` adds ``<control>_ok`` (1 OK, 0 KO, null out of scope)
  and ``<control>_counted`` (1 when in scope, else null) for every live
  control, in one projection: the table is read once however many
  controls and business groups there are. With per-group switches a
  control is null for rows of groups it is switched off for.
* ``remediation_rows`` unpivots the verdicts and keeps one issue per KO.
* ``control_counts`` aggregates all verdict columns per plant in one pass
  and only then unpivots the small result.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions import join_skip_nulls, verdict
from procura.quality.registry import LiveControl, dimension_of


@dataclass(frozen=True)
class Rule:
    """A row-level control: OK when ``ok`` is true; out of scope when ``skip`` is true.

    A null ``ok`` is KO and a null ``skip`` is in scope.
    """

    name: str
    ok: Column
    skip: Column | None = None

    @property
    def dimension(self) -> str:
        return self.name.rsplit("_", 1)[-1].upper()


OK_SUFFIX = "_ok"
COUNTED_SUFFIX = "_counted"


def scored_controls(df: DataFrame) -> list[str]:
    """Names of the controls scored on ``df``."""
    return [c[: -len(OK_SUFFIX)] for c in df.columns
            if c.endswith(OK_SUFFIX) and f"{c[: -len(OK_SUFFIX)]}{COUNTED_SUFFIX}" in df.columns]


def apply_controls(df: DataFrame, live: Sequence[LiveControl], rules: Mapping[str, Rule],
                   group_column: str | None = None, run_at: dt.datetime | None = None,
                   strict: bool = False) -> DataFrame:
    """Add verdict and counted columns for each live control that has a rule.

    A live control without a rule for this dataset (a registry entry for a
    control of another dataset) is named in a warning, or raises when ``strict``.
    ``run_at`` stamps the run (default: the current timestamp).
    """
    columns: list[Column] = []
    for control in live:
        rule = rules.get(control.name)
        if rule is None:
            if strict:
                raise KeyError(f"no rule named {control.name!r}")
            warnings.warn(f"live control {control.name!r} has no rule for this dataset and is not scored", stacklevel=2)
            continue
        v = verdict(rule.ok, rule.skip)
        if group_column is not None and control.groups is not None:
            v = F.when(F.col(group_column).isin(*sorted(control.groups)), v).cast("int")
        columns.append(v.alias(f"{control.name}{OK_SUFFIX}"))
        columns.append(F.when(v.isNotNull(), F.lit(1)).cast("int").alias(f"{control.name}{COUNTED_SUFFIX}"))
    stamp = F.lit(run_at).cast("timestamp") if run_at is not None else F.current_timestamp()
    return df.select("*", *columns, stamp.alias("control_run_at"))


def remediation_rows(scored: DataFrame, catalog: DataFrame, dataset: str, key: Sequence[str] | str,
                     group_column: str | None = None, plant_column: str = "plant_code") -> DataFrame:
    """One issue per row and live control whose verdict is KO.

    ``catalog`` (from ``issue_catalog``) gives the issue text and domain per
    control (and business group); it is a small registry extract and is
    broadcast. ``dq_pk`` is dataset, control and record key joined by '|'.
    """
    keys = [key] if isinstance(key, str) else list(key)
    controls = scored_controls(scored)
    record_key = join_skip_nulls("|", *keys) if len(keys) > 1 else F.col(keys[0]).cast("string")
    ids = [record_key.alias("record_key"), F.col(plant_column).alias("plant_code"), "control_run_at"]
    if group_column:
        ids.append(F.col(group_column).alias("business_group"))
    wide = scored.select(*ids, *[F.col(f"{c}{OK_SUFFIX}").alias(c) for c in controls])
    id_names = ["record_key", "plant_code", "control_run_at"] + (["business_group"] if group_column else [])
    if not controls:
        long = wide.select(*id_names, F.lit(None).cast("string").alias("control_name"),
                           F.lit(None).cast("int").alias("verdict")).limit(0)
    else:
        long = wide.unpivot(id_names, controls, "control_name", "verdict")
    failing = long.filter(F.col("verdict") == 0)
    join_keys = ["control_name", "business_group"] if group_column else ["control_name"]
    issues = failing.join(F.broadcast(catalog), join_keys, "left")
    return issues.select(
        F.concat_ws("|", F.lit(dataset), F.col("control_name"), F.col("record_key")).alias("dq_pk"),
        F.lit(dataset).alias("dataset_name"), "issue", "data_domain",
        dimension_of(F.col("control_name")).alias("dimension"), "plant_code", "control_name",
        "record_key", "control_run_at")


def control_counts(scored: DataFrame, plant_column: str = "plant_code") -> DataFrame:
    """Controlled, OK and KO rows per plant and control.

    All controls are summed per plant in one aggregation (partial
    aggregation on each task, so rows are never multiplied by the number
    of controls); the per-plant result is then unpivoted.
    """
    controls = scored_controls(scored)
    aggs = []
    for c in controls:
        ok = F.col(f"{c}{OK_SUFFIX}")
        aggs += [F.count(F.col(f"{c}{COUNTED_SUFFIX}")).alias(f"{c}__controlled"),
                 F.count_if(ok == 1).alias(f"{c}__ok"), F.count_if(ok == 0).alias(f"{c}__ko")]
    if not controls:
        return scored.select(F.col(plant_column).alias("plant_code"),
                             F.lit(None).cast("string").alias("control_name"),
                             F.lit(0).cast("long").alias("controlled_lines"),
                             F.lit(0).cast("long").alias("ok_lines"),
                             F.lit(0).cast("long").alias("ko_lines")).limit(0)
    per_plant = scored.groupBy(F.col(plant_column).alias("plant_code")).agg(*aggs)
    packed = per_plant.select("plant_code", *[
        F.struct(F.col(f"{c}__controlled").alias("controlled_lines"), F.col(f"{c}__ok").alias("ok_lines"),
                 F.col(f"{c}__ko").alias("ko_lines")).alias(c) for c in controls])
    long = packed.unpivot(["plant_code"], controls, "control_name", "__counts")
    return long.select("plant_code", "control_name",
                       F.col("__counts.controlled_lines").cast("long").alias("controlled_lines"),
                       F.col("__counts.ok_lines").cast("long").alias("ok_lines"),
                       F.col("__counts.ko_lines").cast("long").alias("ko_lines"))
