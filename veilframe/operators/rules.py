"""Masking rules: loading, validation and coverage.

Rules are configuration rows (dataset, source, target, method, locale,
use_ascii, enabled, seed).  Validation and the coverage report run as Spark
queries over the rules table; the few enabled rules of one dataset are then
collected, after a bounded count, to build the masking projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.operators.fakes import FakeSpec
from veilframe.operators.vocab import DEFAULT_LOCALE

# Methods a stored rule may name; case and spaces matter.
KNOWN_METHODS = ("fake_name", "fake_email", "salary_bucket", "fake_address", "fake_iban")
# Methods that mappings and mended rules may name besides.
MASKING_METHODS = (*KNOWN_METHODS, "fake_phone")

USER_COLUMNS = ("full_name", "email", "salary", "street_address", "iban", "country")
RECORD_COLUMNS = ("id", "full_name", "email", "salary")

# Columns of each dataset a rule may read.
DATASET_COLUMNS = {
    "users_raw": USER_COLUMNS,
    "user_changes": USER_COLUMNS,
    "user_files": RECORD_COLUMNS,
    "workbook_files": RECORD_COLUMNS,
    "partner_export": RECORD_COLUMNS,
}

MAX_RULES = 10_000


class RuleError(ValueError):
    """Raised when rules fail validation; nothing has been read or written."""


@dataclass(frozen=True)
class Rule:
    rule_id: int
    dataset: str
    source: str
    target: str
    method: str
    seed: str
    locale: str
    ascii: bool

    @property
    def spec(self) -> FakeSpec:
        return FakeSpec(self.seed, self.locale, self.ascii)


def _dataset_columns_map() -> Column:
    entries = []
    for name, cols in DATASET_COLUMNS.items():
        entries += [F.lit(name), F.array(*[F.lit(c) for c in cols])]
    return F.create_map(*entries)


def rule_problems(rules: DataFrame) -> DataFrame:
    """One row per enabled rule and problem: (rule_id, dataset, problem).

    Problems: unknown_dataset, unknown_method, missing_source (the source is
    not a column of the known dataset) and repeated_target (another enabled
    rule of the same dataset writes the same target).
    """
    enabled = rules.where(F.col("enabled"))
    cols = F.element_at(_dataset_columns_map(), F.col("dataset"))
    same_target = Window.partitionBy("dataset", "target")
    checked = enabled.select(
        "rule_id",
        "dataset",
        F.array_compact(
            F.array(
                F.when(cols.isNull(), F.lit("unknown_dataset")),
                F.when(~F.col("method").isin(*KNOWN_METHODS), F.lit("unknown_method")),
                F.when(cols.isNotNull() & ~F.array_contains(cols, F.col("source")), F.lit("missing_source")),
                F.when(F.count(F.lit(1)).over(same_target) > 1, F.lit("repeated_target")),
            )
        ).alias("problems"),
    )
    return checked.select("rule_id", "dataset", F.explode("problems").alias("problem"))


def unmasked_columns(rules: DataFrame) -> DataFrame:
    """Columns of each ruled dataset that no enabled rule with a known method masks."""
    enabled = rules.where(F.col("enabled"))
    known = F.element_at(_dataset_columns_map(), F.col("dataset"))
    datasets = (
        enabled.where(known.isNotNull())
        .groupBy("dataset")
        .agg(
            F.collect_set(F.when(F.col("method").isin(*KNOWN_METHODS), F.col("source"))).alias("masked")
        )
    )
    return (
        datasets.select(
            "dataset",
            F.explode(F.array_except(F.element_at(_dataset_columns_map(), F.col("dataset")), F.col("masked"))).alias(
                "column_name"
            ),
        )
        .where(F.col("column_name") != "id")
    )


def rule_row_problems(rows) -> list[tuple[int, str]]:
    """The checks of ``rule_problems`` over collected enabled rule rows."""
    out = []
    targets: dict[tuple[str, str], int] = {}
    for r in rows:
        targets[(r["dataset"], r["target"])] = targets.get((r["dataset"], r["target"]), 0) + 1
    for r in rows:
        cols = DATASET_COLUMNS.get(r["dataset"])
        if cols is None:
            out.append((r["rule_id"], "unknown_dataset"))
        if r["method"] not in KNOWN_METHODS:
            out.append((r["rule_id"], "unknown_method"))
        if cols is not None and r["source"] not in cols:
            out.append((r["rule_id"], "missing_source"))
        if targets[(r["dataset"], r["target"])] > 1:
            out.append((r["rule_id"], "repeated_target"))
    return out


def load_rules(rules: DataFrame, dataset: str, validate: bool = True) -> list[Rule]:
    """Enabled rules of one dataset, in rule_id order, with defaults applied.

    With ``validate`` the rules are checked as ``rule_problems`` does and a
    RuleError is raised before any data is read.
    """
    rows = (
        rules.where(F.col("enabled") & (F.col("dataset") == dataset))
        .orderBy("rule_id")
        .limit(MAX_RULES + 1)
        .collect()
    )
    if len(rows) > MAX_RULES:
        raise RuleError(f"more than {MAX_RULES} rules for {dataset}")
    if validate:
        problems = rule_row_problems(rows)
        if problems:
            raise RuleError("; ".join(f"rule {rid}: {p}" for rid, p in problems))
    return [
        Rule(
            rule_id=int(r["rule_id"]),
            dataset=r["dataset"],
            source=r["source"],
            target=r["target"],
            method=r["method"],
            seed=r["seed"],
            locale=r["locale"] or DEFAULT_LOCALE,
            ascii=True if r["use_ascii"] is None else bool(r["use_ascii"]),
        )
        for r in rows
    ]


def check_rules(rules: list[Rule], columns) -> None:
    """Raise RuleError for unknown methods, missing sources or repeated targets."""
    problems = []
    targets = {}
    for r in rules:
        if r.method not in MASKING_METHODS:
            problems.append(f"rule {r.rule_id}: unknown method {r.method!r}")
        if r.source not in columns:
            problems.append(f"rule {r.rule_id}: source {r.source!r} is not a column")
        if r.target in targets:
            problems.append(f"rule {r.rule_id}: target {r.target!r} repeats rule {targets[r.target]}")
        if r.target != r.source and r.target in columns:
            problems.append(f"rule {r.rule_id}: target {r.target!r} is another column")
        targets.setdefault(r.target, r.rule_id)
    if problems:
        raise RuleError("; ".join(problems))


def dataset_seed(rules: list[Rule]) -> str:
    """The one seed shared by a dataset's rules."""
    seeds = {r.seed for r in rules}
    if len(seeds) != 1:
        raise RuleError(f"expected one seed, found {len(seeds)}")
    return seeds.pop()
