"""Small helpers for building and reshaping columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def explode_rows(
    column_names: Sequence[str], rows: Iterable[Sequence[ColumnOrName]]
) -> Column:
    """Build a `stack` generator that expands each input row into `rows` with the given column names."""
    rows = list(rows)
    return F.stack(F.lit(len(rows)), *(value for row in rows for value in row)).alias(
        *column_names
    )


def explode_labelled_rows(
    column_names: Sequence[str], rows: Mapping[str, Sequence[ColumnOrName]]
) -> Column:
    """Expand rows like `explode_rows`, with each row's label as its first column."""
    return explode_rows(
        column_names, ([F.lit(label), *values] for label, values in rows.items())
    )


def evaluate_once(*aliased_exprs: str) -> Column:
    """Evaluate SQL expressions once per row for use inside a higher-order function.

    Spark would inline a plain projection into the lambda and re-evaluate it for every element.
    """
    return F.expr(f"inline(array(struct({', '.join(aliased_exprs)})))")


def coalesce_zero(count: ColumnOrName) -> Column:
    """Replace a null count, such as one from an outer join or an empty sum, with zero."""
    return F.coalesce(count, F.lit(0))
