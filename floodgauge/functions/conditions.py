"""Helpers for combining predicates and looking up per-group summary statistics."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, Row
from pyspark.sql.functions import coalesce, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def lookup_group_summary(
    summaries: Iterable[Row],
    variable: str,
    keys: Sequence[str],
    to_expr: Callable[[Row], Column],
) -> Column:
    """Apply `to_expr` to the summary of `variable` for each row's group; null if there is none.

    With only a few groups, inlining the summaries as literals is much cheaper than a join.
    """
    cases = [
        when(all_of(col(key) == summary[key] for key in keys), to_expr(summary))
        for summary in summaries
        if summary.variable == variable
    ]
    return coalesce(*cases, lit(None))
