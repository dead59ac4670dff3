"""Array and map column helpers with list (multiset) semantics.

Spark's set-style array functions deduplicate (``array_intersect``, ``array_except``) and
``array_remove`` drops every match; list work often needs multiplicity and "first match only".
These helpers express that with indexed higher-order functions, all evaluated on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def head(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def tail(arr: Column) -> Column:
    """All but the first element (empty for an empty list)."""
    return F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))


def init(arr: Column) -> Column:
    """All but the last element (empty for an empty list)."""
    return F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0)))


def take(arr: Column, n: int) -> Column:
    return F.slice(arr, 1, n)


def take_right(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)


def drop(arr: Column, n: int) -> Column:
    return F.slice(arr, n + 1, F.greatest(F.size(arr) - n, F.lit(0)))


def drop_right(arr: Column, n: int) -> Column:
    return F.slice(arr, 1, F.greatest(F.size(arr) - n, F.lit(0)))


def remove_at(arr: Column, index: int) -> Column:
    """Remove the element at 1-based ``index``."""
    return F.filter(arr, lambda _, i: i != index - 1)


def update_at(arr: Column, index: int, value: Column) -> Column:
    """Replace the element at 1-based ``index``."""
    return F.transform(arr, lambda x, i: F.when(i == index - 1, value).otherwise(x))


def remove_first(arr: Column, value: Column) -> Column:
    """Remove only the first element equal to ``value``."""
    first = F.array_position(arr, value)
    return F.filter(arr, lambda _, i: (first == 0) | (i != first - 1))


def _count_before(arr: Column, x: Column, i: Column) -> Column:
    """How many times ``x`` occurs in ``arr`` before 0-based position ``i``."""
    return F.size(F.filter(F.slice(arr, 1, i), lambda y: y == x))


def multiset_intersect(a: Column, b: Column) -> Column:
    """Elements of ``a`` kept while ``b`` still has an unmatched equal element (order of ``a``)."""
    return F.filter(a, lambda x, i: _count_before(a, x, i) < F.size(F.filter(b, lambda y: y == x)))


def multiset_diff(a: Column, b: Column) -> Column:
    """``a`` with one element removed per equal element of ``b`` (order of ``a``)."""
    return F.filter(a, lambda x, i: _count_before(a, x, i) >= F.size(F.filter(b, lambda y: y == x)))


def zip_shortest(a: Column, b: Column) -> Column:
    """Pairs of equal positions, stopping at the shorter list (Spark's ``arrays_zip`` pads)."""
    return F.slice(F.arrays_zip(a, b), 1, F.least(F.size(a), F.size(b)))


def sliding(arr: Column, size: int, step: int) -> Column:
    """Windows of ``size`` starting every ``step``; stops after the first window reaching the end,
    which may be shorter. An empty list has no windows."""
    n = F.size(arr)
    count = F.greatest(F.lit(1), F.ceil((n - size) / F.lit(step)) + 1)
    windows = F.transform(F.sequence(F.lit(1), count), lambda k: F.slice(arr, (k - 1) * step + 1, size))
    return F.filter(windows, lambda w: F.size(w) > 0)


def fold_left(arr: Column, zero: Column, op) -> Column:
    """``op(op(op(zero, a1), a2), ...)``."""
    return F.aggregate(arr, zero, op)


def fold_right(arr: Column, zero: Column, op) -> Column:
    """``op(a1, op(a2, ... op(an, zero)))``: a left fold over the reversed list."""
    return F.aggregate(F.reverse(arr), zero, lambda acc, x: op(x, acc))


def reduce_left(arr: Column, op) -> Column:
    return F.aggregate(tail(arr), head(arr), op)


def reduce_right(arr: Column, op) -> Column:
    return fold_right(init(arr), last(arr), op)


def map_get(m: Column, key: Column, default: Column) -> Column:
    return F.coalesce(F.try_element_at(m, key), default)


def map_put(m: Column, key: Column, value: Column) -> Column:
    """``m`` with ``key`` set to ``value`` (added or replaced)."""
    return F.map_concat(F.map_filter(m, lambda k, _: k != key), F.create_map(key, value))


def map_remove(m: Column, key: Column) -> Column:
    return F.map_filter(m, lambda k, _: k != key)


def map_merge_right_wins(a: Column, b: Column) -> Column:
    """Union of two maps; on a shared key the right value wins (``map_concat`` would fail)."""
    return F.map_concat(F.map_filter(a, lambda k, _: ~F.array_contains(F.map_keys(b), k)), b)


def map_merge_add(a: Column, b: Column) -> Column:
    """Union of two maps adding the values of shared keys."""
    return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))
