"""Helpers for building column expressions and predicates."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce, wraps
from itertools import chain
from operator import and_, or_
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote a column name, since names from source files may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(map(F.isnotnull, columns))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equi-join condition for two aliased DataFrames."""
    return all_of(
        F.equal_null(f"{left_alias}.{key}", f"{right_alias}.{key}") for key in join_keys
    )


def stack_rows(*rows: Sequence[ColumnOrName]) -> Column:
    """Expand each input row into the given rows. Name the output columns with ``alias``."""
    return F.stack(F.lit(len(rows)), *chain.from_iterable(rows))


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are not in the DataFrame."""
    existing_columns = set(df.columns)
    return df.select(*(name for name in columns if name in existing_columns))


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a column expression builder per SparkContext.

    Every expression operation is a JVM call. Building the expressions for all filing columns takes
    about a third of a second, which streaming jobs and loads would otherwise repeat per batch.
    """
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def without_codegen(column: Column) -> Column:
    """Wrap a column in a no-op that excludes its projection from whole-stage code generation.

    With whole-stage codegen, parsing every filing column produces a method too large for the JVM
    to compile. Without it, the projection is split into small methods and runs over twice as fast.
    """
    return F.transform(F.array(column), lambda value: value)[0]
