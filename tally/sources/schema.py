"""The declared sales record and by-name binding of text columns to it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.parse import parse_value

# The 24 fields of a sales export record, in declared order, with their types.
SALES_FIELDS: list[tuple[str, str]] = [
    ("row_id", "int"),
    ("order_id", "string"),
    ("order_date", "date"),
    ("ship_date", "date"),
    ("ship_mode", "string"),
    ("customer_id", "string"),
    ("customer_name", "string"),
    ("segment", "string"),
    ("postal_code", "string"),
    ("city", "string"),
    ("state", "string"),
    ("country", "string"),
    ("region", "string"),
    ("market", "string"),
    ("product_id", "string"),
    ("category", "string"),
    ("sub_category", "string"),
    ("product_name", "string"),
    ("sales", "double"),
    ("quantity", "int"),
    ("discount", "double"),
    ("profit", "double"),
    ("shipping_cost", "double"),
    ("order_priority", "string"),
]

SALES_NAMES: list[str] = [name for name, _ in SALES_FIELDS]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
}

def struct_type(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType for ``(name, kind)`` pairs."""
    return T.StructType([T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in fields])


SALES_SCHEMA = struct_type(SALES_FIELDS)


class MissingFieldError(ValueError):
    """A declared field has no column of that name."""

    def __init__(self, missing: list[str]):
        super().__init__("missing declared fields: " + ", ".join(missing))
        self.missing = missing


def parse_columns(
    df: DataFrame,
    texts: dict[str, Column],
    fields: list[tuple[str, str]] = SALES_FIELDS,
    keep: list[str] = (),
    strict: bool = False,
    also: Callable[[dict[str, Column]], list[Column]] = lambda texts: [],
) -> DataFrame:
    """``fields`` parsed from their ``texts``, followed by the ``keep`` columns of ``df``.

    ``also`` gets the texts and gives further columns made from them.

    The texts are projected as columns of their own before they are parsed. Each parser
    reads its text two or three times, so Spark keeps that projection apart instead of
    repeating the text expression inside every parser; the generated parsing code stays
    small enough for the JIT compiler, which makes a 24-field record load about four times
    faster than parsing the texts in place.
    """
    staged, parsed = parsing_steps(texts, fields, keep, strict, also)
    return df.select(*staged).select(*parsed)


def parsing_steps(
    texts: dict[str, Column],
    fields: list[tuple[str, str]] = SALES_FIELDS,
    keep: list[str] = (),
    strict: bool = False,
    also: Callable[[dict[str, Column]], list[Column]] = lambda texts: [],
) -> tuple[list[Column], list[Column]]:
    """The two projections of :func:`parse_columns`, for callers that use them on many DataFrames."""
    names = [n for n, _ in fields]
    parsed = [_parse_text(F.col(f"_text_{n}"), n, k, strict).alias(n) for n, k in fields]
    staged = [*map(F.col, keep), *[texts[n].alias(f"_text_{n}") for n in names]]
    return staged, [*parsed, *map(F.col, keep), *also({n: F.col(f"_text_{n}") for n in names})]


def _parse_text(text: Column, name: str, kind: str, strict: bool) -> Column:
    parsed = parse_value(text, kind)
    if strict and kind != "string":
        parsed = F.when(
            text.isNotNull() & (text != "") & parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"invalid {kind} in field {name}: "), text)),
        ).otherwise(parsed)
    return parsed


def bind_schema(df: DataFrame, fields: list[tuple[str, str]] = SALES_FIELDS, strict: bool = False) -> DataFrame:
    """Bind the columns of ``df`` to declared fields by name, ignoring case and column order.

    Each declared name is matched to the first column whose name equals it ignoring case;
    columns that match nothing are dropped, and a declared field without a column raises
    :class:`MissingFieldError` naming it. Text columns are parsed strictly by declared type
    (see :mod:`tally.functions.parse`); columns that already have the declared type pass
    through unchanged. With ``strict=True`` a non-empty value that does not parse raises
    at run time instead of turning into null.
    """
    by_lower: dict[str, str] = {}
    for col_name in df.columns:
        by_lower.setdefault(col_name.lower(), col_name)
    missing = [name for name, _ in fields if name.lower() not in by_lower]
    if missing:
        raise MissingFieldError(missing)
    dtypes = dict(df.dtypes)
    source = {name: by_lower[name.lower()] for name, _ in fields}
    typed = [(name, kind) for name, kind in fields if dtypes[source[name]] == kind]
    to_parse = [(name, kind) for name, kind in fields if dtypes[source[name]] != kind]
    carried = df.select(
        *[F.col(f"`{source[name]}`").alias(f"_typed_{name}") for name, _ in typed],
        *[F.col(f"`{source[name]}`").cast("string").alias(f"_source_{name}") for name, _ in to_parse],
    )
    texts = {name: F.col(f"_source_{name}") for name, _ in to_parse}
    parsed = parse_columns(carried, texts, to_parse, keep=[f"_typed_{name}" for name, _ in typed], strict=strict)
    return parsed.select(*[(F.col(f"_typed_{n}") if (n, k) in typed else F.col(n)).alias(n) for n, k in fields])
