"""Declared data-quality checks and the report that runs them.

Each check counts violating rows.  Row-level checks on one table (not NULL, accepted values,
sign) and the check that it has rows are folded into a single aggregation pass per table, and so are a table's relationships to
one parent; key checks (unique, unique combination) are each one aggregation.  The report is the
union of these tiny results, planned as one Spark job.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

COMPARISONS = {"=": operator.eq, "<>": operator.ne, "<": operator.lt, "<=": operator.le,
               ">": operator.gt, ">=": operator.ge}


@dataclass
class Check:
    """One declared check on one table.

    ``test`` is one of not_null, unique, accepted_values, relationships,
    unique_combination, non_negative, positive, row_count_greater_than_zero.
    """

    model: str
    test: str
    column: str | None
    values: Sequence = field(default_factory=tuple)
    parent: DataFrame | None = None
    parent_column: str | None = None


@dataclass
class ValueCheck:
    """One aggregate over a table, such as ``F.count("*")``, that must compare as stated with a
    constant: ``ValueCheck("rows", F.count("*"), ">", 0)``."""

    name: str
    value: Column
    comparison: str
    constant: object


@dataclass
class ValueResult:
    name: str
    value: object
    passed: bool


def while_writing(df: DataFrame, checks: Sequence[ValueCheck],
                  write: Callable[[DataFrame], object]) -> list[ValueResult]:
    """Calls ``write`` with the rows and checks them as they pass, without reading them again.

    A NULL value (an aggregate over no rows) passes no check.  ``write`` must store every row.
    """
    seen = Observation()
    write(df.observe(seen, *(check.value.alias(check.name) for check in checks)))
    values = seen.get
    return [ValueResult(check.name, values[check.name], values[check.name] is not None and bool(
        COMPARISONS[check.comparison](values[check.name], check.constant))) for check in checks]


def violations(df: DataFrame, check: Check) -> DataFrame:
    """The violating rows of one check (for inspection; the report only counts them)."""
    if check.test == "row_count_greater_than_zero":
        return df.limit(0)  # an empty table has no row to show
    c = F.col(check.column) if check.test != "unique_combination" else None
    if check.test == "not_null":
        return df.where(c.isNull())
    if check.test == "accepted_values":
        return df.where(c.isNotNull() & ~c.isin(list(check.values)))
    if check.test == "non_negative":
        return df.where(c < 0)
    if check.test == "positive":
        return df.where(c <= 0)
    if check.test == "unique":
        dup = (df.where(c.isNotNull()).groupBy(check.column).count()
               .where(F.col("count") > 1).select(check.column))
        return df.join(dup, check.column, "left_semi")
    if check.test == "unique_combination":
        cols = [x.strip() for x in check.column.split(",")]
        dup = (df.groupBy(*[F.col(x).alias(f"__{x}") for x in cols]).count()
               .where(F.col("count") > 1).drop("count"))
        cond = F.lit(True)
        for x in cols:
            cond = cond & F.col(x).eqNullSafe(F.col(f"__{x}"))
        return df.join(dup, cond, "left_semi")
    if check.test == "relationships":
        parent = check.parent.select(F.col(check.parent_column).alias("__parent"))
        return df.where(c.isNotNull()).join(parent, c == F.col("__parent"), "left_anti")
    raise ValueError(f"unknown test {check.test!r}")


def _row_condition(check: Check) -> Column | None:
    if check.test not in ("not_null", "accepted_values", "non_negative", "positive"):
        return None
    c = F.col(check.column)
    if check.test == "not_null":
        return c.isNull()
    if check.test == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.test == "non_negative":
        return c < 0
    if check.test == "positive":
        return c <= 0
    return None


def _failures_in_pass(check: Check) -> Column | None:
    """Failure count of a check that can share one pass over its table with others."""
    if check.test == "row_count_greater_than_zero":
        return F.when(F.count(F.lit(1)) > 0, 0).otherwise(1).cast("bigint")
    condition = _row_condition(check)
    return None if condition is None else F.count_if(condition)


def _key_failures(df: DataFrame, check: Check) -> DataFrame:
    """One-row failure count of a key check."""
    if check.test == "unique":
        counted = (df.where(F.col(check.column).isNotNull()).groupBy(check.column)
                   .agg(F.count(F.lit(1)).alias("n")))
    elif check.test == "unique_combination":
        cols = [x.strip() for x in check.column.split(",")]
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    else:
        raise ValueError(f"unknown test {check.test!r}")
    return counted.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))),
                                  F.lit(0)).cast("bigint").alias("failures"))


def _counts(df: DataFrame, checks: Sequence[Check], failures: Sequence[Column]) -> DataFrame:
    """(model, test, column_name, failures): each check's aggregate over the rows, in one pass."""
    counts = df.agg(*[failed.alias(f"c{i}") for i, failed in enumerate(failures)])
    names = ["CAST(NULL AS string)" if ch.column is None else f"'{ch.column}'" for ch in checks]
    rows = ", ".join(f"'{ch.model}', '{ch.test}', {names[i]}, c{i}" for i, ch in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {rows}) as (model, test, column_name, failures)")


def _relationship_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of columns of one type that refer to the same parent: the table is read once and
    the ids of all columns are looked up together."""
    ids = df.select(*[F.col(ch.column).alias(f"c{i}") for i, ch in enumerate(checks)]).unpivot(
        [], None, "__check", "__id")
    orphans = violations(ids, replace(checks[0], column="__id"))
    return _counts(orphans, checks, [F.count_if(F.col("__check") == f"c{i}") for i in range(len(checks))])


def failure_counts(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """(model, test, column_name, failures) for every check, in one plan."""
    parts: list[DataFrame] = []
    row_checks: dict[str, list[Check]] = {}
    relationships: dict[tuple, list[Check]] = {}
    for check in checks:
        if _failures_in_pass(check) is not None:
            row_checks.setdefault(check.model, []).append(check)
        elif check.test == "relationships":
            kind = tables[check.model].select(check.column).dtypes[0][1]
            relationships.setdefault((check.model, id(check.parent), check.parent_column, kind), []).append(check)
    for model, group in row_checks.items():
        parts.append(_counts(tables[model], group, [_failures_in_pass(ch) for ch in group]))
    for (model, *_), group in relationships.items():
        parts.append(_relationship_failures(tables[model], group))
    for check in checks:
        if _failures_in_pass(check) is None and check.test != "relationships":
            parts.append(_key_failures(tables[check.model], check).select(
                F.lit(check.model).alias("model"), F.lit(check.test).alias("test"),
                F.lit(check.column).cast("string").alias("column_name"),
                F.col("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "test", "column_name",
                      F.col("failures").cast("bigint").alias("failures"))


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check],
                   model_column: str = "model") -> DataFrame:
    """Failure count and verdict per check: ``passed`` is true when nothing failed."""
    counts = failure_counts(tables, checks)
    return counts.select(F.col("model").alias(model_column), "test", "column_name",
                         "failures", (F.col("failures") == 0).alias("passed"))
