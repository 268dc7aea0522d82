"""Column-expression building blocks shared by every operator.

Each rule here exists because a Spark built-in with a familiar name returns a
different number than the statistics users expect from pandas/NumPy:

* NaN is a value in Spark but "missing" in the tables we profile, so float
  columns pass through :func:`clean` before any statistic.
* ``round`` rounds halves away from zero; reports round halves to even on the
  binary value (``rint(x * 10^d) / 10^d``), see :func:`rint_round`.
* Division by zero raises under ANSI mode; ratios use ``try_divide``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` appended to every row.

    ``one_row`` is a global aggregate (no grouping keys), so it holds exactly
    one row whatever the data size.  That row is broadcast to every task and
    appended without a shuffle; no product of two tables is ever formed.
    Used as ``df.transform(with_one_row, totals)``.
    """
    return df.crossJoin(F.broadcast(one_row))


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes NULL; other values (and NULL) pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def clean(df: DataFrame, name: str) -> Column:
    """The column ``name`` of ``df`` with NaN read as missing (float types only)."""
    if is_float_type(df.schema[name].dataType):
        return nan_to_null(name)
    return F.col(name)


def clean_double(df: DataFrame, name: str) -> Column:
    """Numeric column as double with NaN read as missing; booleans become 0/1."""
    dt = df.schema[name].dataType
    if isinstance(dt, T.BooleanType):
        return F.col(name).cast("int").cast("double")
    return clean(df, name).cast("double")


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is NULL, or NaN for float columns."""
    c = F.col(name)
    if is_float_type(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def rint_round(c: ColumnLike, decimals: int) -> Column:
    """Round half to even on the binary value, as NumPy's ``round`` does."""
    scale = float(10**decimals)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def safe_div(a: ColumnLike, b: ColumnLike) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(col(a), col(b))


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (NULL counts as false)."""
    return F.count(F.when(predicate, F.lit(1)))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric (not boolean) columns in table order."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of string columns and columns marked categorical, in table order."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if isinstance(f.dataType, T.StringType) or f.metadata.get("categorical"):
            out.append(f.name)
    return out


def as_text(df: DataFrame, name: str) -> Column:
    """Render a value as text for frequency tables: integers as digits,
    booleans as ``true``/``false``."""
    return F.col(name).cast("string")


# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  No thousands separators, no words, no hex.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_plain_number(c: ColumnLike) -> Column:
    return col(c).rlike(PLAIN_NUMBER)


def long_form(
    df: DataFrame,
    columns: Sequence[str],
    values: Sequence[Column],
    keys: Sequence[ColumnLike] = (),
    name: str = "column",
    value: str = "x",
) -> DataFrame:
    """Wide to long: one output row per input row and listed column.

    ``values[i]`` is the expression emitted for ``columns[i]``; all values must
    share one type.  Uses ``inline`` over an array of structs, which stays in
    one whole-stage-codegen span and does not shuffle.
    """
    pairs = [
        F.struct(F.lit(c).alias(name), v.alias(value)) for c, v in zip(columns, values)
    ]
    return df.select(*[col(k) for k in keys], F.inline(F.array(*pairs)))
