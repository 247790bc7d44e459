"""Array helpers for nested documents: empty-array defaults and ordered string folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nest_or_empty(c: Column, element_type: str) -> Column:
    """An array column that is ``[]`` (never NULL) for parents without children."""
    return F.coalesce(c, F.array().cast(f"array<{element_type}>"))


def ordered_string_agg(key: Column | str, value: Column | str, sep: str = ", ",
                       rows_distinct: bool = False) -> Column:
    """Aggregate: distinct values joined by ``sep`` in ascending order of ``key``; ''
    when there are none. Pairs are deduplicated by a set before sorting, unless the caller
    states that the rows are already distinct (then a plain list is collected)."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    collect = F.collect_list if rows_distinct else F.collect_set
    pairs = F.sort_array(collect(F.when(v.isNotNull(), F.struct(k.alias("k"), v.alias("v")))))
    return F.coalesce(F.array_join(F.transform(pairs, lambda x: x["v"]), sep), F.lit(""))
