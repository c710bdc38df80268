"""Column expressions for detecting validation rule violations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def violated_rules(rules: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated labels of the rules whose SQL condition is true, or '' if there are none."""
    label_exprs = ", ".join(
        f"if({rules[label]}, '{label}', NULL)" for label in sorted(rules)
    )
    return F.expr(f"concat_ws(',', {label_exprs})")


def violates_any_rule(rules: Mapping[str, str]) -> Column:
    """Return whether any rule's SQL condition is true, in a form that supports predicate pushdown."""
    return F.expr(" OR ".join(f"({condition})" for condition in rules.values()))
