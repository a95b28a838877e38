"""Whole-table validation: every row keeps its typed values plus the list of
rules it breaks.

A rule is a (name, failed) pair where ``failed`` is a boolean Column. A NULL
``failed`` counts as passing, so rules of the form "NULL or in range" need no
extra guards. Rows are never dropped here; callers split on ``valid`` and keep
the rejected rows in a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def error_list(rules: Sequence[Rule]) -> Column:
    """array<string> of the names of failed rules, in rule order.

    ``array_except`` with a NULL-only array drops the passing rules and, unlike
    a lambda filter, keeps the projection inside whole-stage code generation.
    Rule names are distinct, so its de-duplication never merges two failures.
    """
    names = [name for name, _ in rules]
    if len(set(names)) != len(names):
        raise ValueError("rule names must be distinct")
    flagged = [F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in rules]
    return F.array_except(F.array(*flagged), F.array(F.lit(None).cast("string")))


def all_pass(rules: Sequence[Rule]) -> Column:
    """True when no rule fails; computed without building the error array."""
    any_failed = F.lit(False)
    for _, failed in rules:
        any_failed = any_failed | F.coalesce(failed, F.lit(False))
    return ~any_failed


def with_errors(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``errors`` and ``valid`` columns.

    ``valid`` does not read ``errors``, so plans that only need validity (loads,
    counts) never build the array.
    """
    return df.withColumn("errors", error_list(rules)).withColumn("valid", all_pass(rules))


def rule_counts(validated: DataFrame, source: str) -> DataFrame:
    """(source, rule, rejected_rows): rows whose errors name each rule.

    A row failing two rules counts under both.
    """
    return (validated.where(F.size("errors") > 0)
            .select(F.explode("errors").alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.lit(source).alias("source"), "rule", "rejected_rows"))


def missing_or(text: Column, parsed: Column, broken: Column | None = None) -> Column:
    """Failed when the text is NULL, did not parse, or the parsed value breaks a rule."""
    failed = text.isNull() | parsed.isNull()
    if broken is not None:
        failed = failed | broken
    return failed
