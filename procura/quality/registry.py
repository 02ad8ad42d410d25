"""The control registry: which controls are live, for which dataset and business group.

A registry row is live when its implementation status, trimmed, starts
with an integer followed by '-' and that integer is above the configured
threshold ('4 - Live' yes, '3 - Test' no). Each ``bg_<group>`` switch turns
the control on for one business group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.functions import live_status_number

SWITCH_PREFIX = "bg_"


def switch_columns(registry: DataFrame) -> list[str]:
    return [c for c in registry.columns if c.startswith(SWITCH_PREFIX)]


def business_groups(registry: DataFrame) -> list[str]:
    """Business groups that the registry has a switch for."""
    return [c.removeprefix(SWITCH_PREFIX).upper() for c in switch_columns(registry)]


def dimension_of(control_name: F.Column) -> F.Column:
    """The DQ dimension of a control: the last '_'-separated word of its name, upper-cased."""
    return F.upper(F.element_at(F.split(control_name, "_"), -1))


def live_rows(registry: DataFrame, cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    return registry.filter(F.coalesce(live_status_number("implementation_status") > cfg.live_status_above,
                                      F.lit(False)))


def live_controls(registry: DataFrame, cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per live control, dataset and business group whose switch is on."""
    switches = switch_columns(registry)
    long = live_rows(registry, cfg).unpivot(
        ["control_name", "dataset", "data_domain", "issue"], switches, "__switch", "__on")
    return (long.filter(F.coalesce(F.col("__on"), F.lit(False)))
            .select("control_name", "dataset",
                    F.upper(F.regexp_replace("__switch", f"^{SWITCH_PREFIX}", "")).alias("business_group"),
                    "data_domain", dimension_of(F.col("control_name")).alias("dimension"), "issue")
            .distinct())


@dataclass(frozen=True)
class LiveControl:
    """A live control of one dataset; ``groups`` is None when it is not switched per group."""

    name: str
    groups: frozenset[str] | None


def live_for_dataset(registry: DataFrame, dataset: str, by_group: bool,
                     cfg: PurchasingConfig = DEFAULT_CONFIG) -> list[LiveControl]:
    """The live controls of ``dataset`` as configuration for a scoring plan.

    The registry is a small configuration table, so it is collected to the
    driver; the scored data never is.
    """
    if by_group:
        rows = (live_controls(registry, cfg).filter(F.col("dataset") == dataset)
                .groupBy("control_name").agg(F.collect_set("business_group").alias("groups"))
                .orderBy("control_name").collect())
        return [LiveControl(r["control_name"], frozenset(r["groups"])) for r in rows]
    rows = (live_rows(registry, cfg).filter(F.col("dataset") == dataset)
            .select("control_name").distinct().orderBy("control_name").collect())
    return [LiveControl(r["control_name"], None) for r in rows]


def issue_catalog(registry: DataFrame, dataset: str, by_group: bool,
                  cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Issue text and data domain per live control (and business group when switched).

    When a control is listed more than once, the smallest text is used, so
    each failing row and control yields exactly one issue.
    """
    if by_group:
        rows = live_controls(registry, cfg).filter(F.col("dataset") == dataset)
        keys = ["control_name", "business_group"]
    else:
        rows = live_rows(registry, cfg).filter(F.col("dataset") == dataset)
        keys = ["control_name"]
    return rows.groupBy(*keys).agg(F.min("issue").alias("issue"), F.min("data_domain").alias("data_domain"))
