"""The small configuration tables: recode rules, feature roles, education ranks.

They are fixed-size configuration, so they are read to the driver once and
turned into literal expressions. The readers refuse tables above a size bound
rather than pull a large table through the driver by mistake.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.sources.tables import read_table

CONFIG_ROW_LIMIT = 10_000


def collect_bounded(df: DataFrame, limit: int = CONFIG_ROW_LIMIT, what: str = "table") -> list:
    """Collect a table known to be small; fail if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a configuration table")
    return rows


@dataclass(frozen=True)
class RuleSet:
    """Ordered pattern rules. ``fallback`` is None when unmatched values keep their text."""

    name: str
    rules: tuple[tuple[str, str], ...]
    fallback: str | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        seen: list[str] = []
        for _, label in self.rules:
            if label not in seen:
                seen.append(label)
        return tuple(seen)


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles and declared levels of the prepared table, in output order."""

    variables: tuple[tuple[str, str, int, tuple[str, ...] | None], ...] = field(default=())

    def names(self, *roles: str) -> list[str]:
        return [v for v, role, _, _ in self.variables if not roles or role in roles]

    @property
    def keys(self) -> list[str]:
        return self.names("key")

    @property
    def numeric(self) -> list[str]:
        return self.names("numeric")

    @property
    def categorical(self) -> list[str]:
        return self.names("categorical")

    @property
    def target(self) -> str:
        targets = self.names("target")
        if len(targets) != 1:
            raise ValueError("feature spec must name exactly one target")
        return targets[0]

    @property
    def features(self) -> list[str]:
        return self.names("numeric", "categorical")

    def levels(self, variable: str) -> tuple[str, ...] | None:
        for v, _, _, levels in self.variables:
            if v == variable:
                return levels
        raise KeyError(variable)


def rule_sets_from_rows(rows) -> dict[str, RuleSet]:
    grouped: dict[str, list] = {}
    for row in rows:
        grouped.setdefault(row["rule_set"], []).append(row)
    out = {}
    for name, items in grouped.items():
        items.sort(key=lambda r: r["seq"])
        rules = tuple((r["pattern"], r["label"]) for r in items if r["pattern"] is not None)
        fallbacks = [r["label"] for r in items if r["pattern"] is None]
        out[name] = RuleSet(name, rules, fallbacks[0] if fallbacks else None)
    return out


def load_rule_sets(spark: SparkSession, root: str) -> dict[str, RuleSet]:
    rules = read_table(spark, root, "recode_rules").dropDuplicates(["rule_set", "seq"])
    return rule_sets_from_rows(collect_bounded(rules, what="recode_rules"))


def load_feature_spec(spark: SparkSession, root: str) -> FeatureSpec:
    rows = collect_bounded(read_table(spark, root, "feature_spec"), what="feature_spec")
    rows = sorted(rows, key=lambda r: r["position"])
    return FeatureSpec(tuple(
        (r["variable"], r["role"], r["position"], tuple(r["levels"]) if r["levels"] is not None else None)
        for r in rows
    ))


def load_education_levels(spark: SparkSession, root: str) -> dict[str, int]:
    rows = collect_bounded(
        read_table(spark, root, "education_levels").where(F.col("education").isNotNull()),
        what="education_levels",
    )
    return {r["education"]: r["education_order"] for r in rows}


@dataclass(frozen=True)
class Config:
    """Everything the preparation needs from the configuration tables."""

    rule_sets: dict[str, RuleSet]
    spec: FeatureSpec
    education: dict[str, int]


def load_config(spark: SparkSession, root: str) -> Config:
    return Config(load_rule_sets(spark, root), load_feature_spec(spark, root), load_education_levels(spark, root))
