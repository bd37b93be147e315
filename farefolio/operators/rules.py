"""Ordered validation rules for filtering rows and attributing each rejection to a rule."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count, count_if, lit, when


class ValidationRule(NamedTuple):
    """A condition that valid rows must satisfy. A null result counts as a failure."""

    name: str
    label: str
    holds: Column

    @property
    def unmet(self) -> Column:
        """Whether the condition is false or null."""
        return ~self.holds.eqNullSafe(True)


def passes_all_rules(rules: Sequence[ValidationRule]) -> Column:
    """Combine the rules into a plain conjunction that supports predicate pushdown."""
    return reduce(operator.and_, (rule.holds for rule in rules), lit(True))


def first_failed_rule(rules: Sequence[ValidationRule]) -> Column:
    """Return the name of the first rule a row fails, or null if the row is valid."""
    return coalesce(*(when(rule.unmet, rule.name) for rule in rules))


def funnel_count_aggregates(
    rules: Sequence[ValidationRule], count_nulls: bool = False
) -> dict[str, Column]:
    """Build aggregates counting input rows, rows rejected by each rule in order, and valid rows.

    A row whose first failed rule evaluates to null rather than false is always rejected, but is
    counted against that rule only if ``count_nulls`` is set. Only then do the counts reconcile.
    """
    counts = {"rows_before": count("*")}
    for index, rule in enumerate(rules):
        fails_rule = rule.unmet if count_nulls else ~rule.holds
        counts[rule.label] = count_if(passes_all_rules(rules[:index]) & fails_rule)
    counts["rows_after"] = count_if(passes_all_rules(rules))
    return counts
