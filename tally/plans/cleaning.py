"""Jobs that clean the sales records before they are scored."""

from __future__ import annotations

import itertools
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.joins import join_small, stored
from tally.sources.tables import read_table

PLACES = ("country", "state", "city")


def composed(text: Column) -> Column:
    """Unicode composed form (NFC), for which Spark has no function; runs in Python workers."""

    def normalise(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return F.pandas_udf(normalise, "string")(text)


def spellings(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``column, value, best``: every spelling in a column that has a more frequent one.

    Spellings belong to one name if they are equal without outer spaces, in lower case and in
    composed form. Ties go to the spelling that is first by code point. Values are counted before
    anything else, so only distinct spellings are normalised.
    """
    counts = rows.groupBy(*columns).count()
    each = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), "count") for c in columns])
    values = counts.select(F.inline(each)).where("value IS NOT NULL").groupBy("column", "value").agg(F.sum("count").alias("n"))
    named = stored(values.select("column", "value", "n", composed(F.lower(F.trim("value"))).alias("name")))
    best = named.groupBy("column", "name").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("best"), F.count("*").alias("ways")).where("ways > 1")
    return named.join(best, ["column", "name"]).where("value != best").select("column", "value", "best")


def one_spelling(rows: DataFrame, columns: tuple[str, ...] = PLACES) -> DataFrame:
    """``rows`` with every value of ``columns`` in the most frequent spelling of its name."""
    found = stored(spellings(rows, columns))
    out = rows
    for c in columns:
        mine = found.where(F.col("column") == c).select(F.col("value").alias(c), F.col("best").alias("_best"))
        out = join_small(out, mine, c, "left", store=False).withColumn(c, F.coalesce("_best", c)).drop("_best")
    return out.select(rows.columns)


def sales_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales records with one spelling for each country, state and city, and no repeated rows.

    Only rows that are equal in all columns after the spelling is settled count as repeated.
    """
    return one_spelling(read_table(spark, tables_dir, "store_orders")).distinct()


_SPELLINGS_SQL = """
{c}_n AS (SELECT {c} AS v, count(*) AS n, nfc_normalize(lower(trim({c}, ' '))) AS name FROM store_orders WHERE {c} IS NOT NULL GROUP BY 1),
{c}_b AS (SELECT v, first_value(v) OVER (PARTITION BY name ORDER BY n DESC, v) AS best FROM {c}_n)"""

SALES_CLEANUP_SQL = (
    "WITH "
    + ",".join(_SPELLINGS_SQL.format(c=c) for c in PLACES)
    + "\nSELECT DISTINCT s.* REPLACE ("
    + ", ".join(f"{c}_b.best AS {c}" for c in PLACES)
    + ") FROM store_orders s "
    + " ".join(f"LEFT JOIN {c}_b ON s.{c} = {c}_b.v" for c in PLACES)
)


# Columns that belong together, by the id that tells them.
KNOWN_BY = (
    ("customer_id", ("customer_name", "segment")),
    ("customer_id", ("city", "state", "country", "region", "market")),
    ("product_id", ("category", "sub_category", "product_name")),
)


def fill_from_same(rows: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with nulls in ``columns`` filled from complete rows with the same ``key``.

    Of the complete rows that agree with the values a row has, the most frequent combination fills
    it; ties go to the first by code point. A row without such rows, or with a null key, stays as it is.

    Every complete combination is listed once per set of missing columns, with nulls in these. So a
    row finds its match by equality, and combinations are never compared with each other.
    """
    lacking = F.greatest(*[F.col(c).isNull() for c in columns])
    asked = stored(rows.where(F.col(key).isNotNull() & lacking).select(key, *columns).distinct())
    known = rows.where(F.col(key).isNotNull() & ~lacking).select(key, *columns)
    counts = join_small(known, asked.select(key).distinct(), key, "left_semi", store=False).groupBy(key, *columns).count()
    kept = [k for k in itertools.product([True, False], repeat=len(columns)) if not all(k)]
    blanked = [F.struct(*[(F.col(c) if keep else F.lit(None).cast("string")).alias(f"_{c}") for c, keep in zip(columns, k, strict=True)]) for k in kept]
    full = F.struct((-F.col("count")).alias("rank"), *columns).alias("_full")
    listed = counts.select(F.col(key).alias("_key"), full, F.inline(F.array(*blanked)))
    match = F.col(key) == F.col("_key")
    for c in columns:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    found = asked.join(listed, match).groupBy("_key", *[f"_{c}" for c in columns]).agg(F.min("_full").alias("_full"))
    filled = {c: F.coalesce(c, f"_full.{c}") for c in columns}
    return join_small(rows, found, match, "left").withColumns(filled).select(rows.columns)


def sales_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales records with missing customer, place and product fields filled from records of the same customer or product."""
    rows = read_table(spark, tables_dir, "store_orders")
    for key, columns in KNOWN_BY:
        rows = fill_from_same(rows, key, columns)
    return rows


def _fill_sql(name: str, key: str, columns: tuple[str, ...]) -> str:
    listed, some = ", ".join(columns), " OR ".join(f"{c} IS NULL" for c in columns)
    agree = " AND ".join(f"(p.{c} IS NULL OR p.{c} = k.{c})" for c in columns)
    return f"""
{name}_p AS (SELECT DISTINCT {key}, {listed} FROM store_orders WHERE {some}),
{name}_k AS (SELECT {key}, {listed}, count(*) AS n FROM store_orders WHERE NOT ({some}) GROUP BY ALL),
{name} AS (SELECT p.{key} AS k, {", ".join(f"p.{c} AS p_{c}, k.{c} AS f_{c}" for c in columns)}
  FROM {name}_p p JOIN {name}_k k ON p.{key} = k.{key} AND {agree}
  QUALIFY row_number() OVER (PARTITION BY p.{key}, {", ".join(f"p.{c}" for c in columns)} ORDER BY n DESC, {", ".join(f"k.{c}" for c in columns)}) = 1)"""


SALES_FILL_MISSING_SQL = (
    "WITH "
    + ",".join(_fill_sql(f"g{i}", *group) for i, group in enumerate(KNOWN_BY))
    + "\nSELECT s.* REPLACE ("
    + ", ".join(f"coalesce(s.{c}, g{i}.f_{c}) AS {c}" for i, (_, columns) in enumerate(KNOWN_BY) for c in columns)
    + ") FROM store_orders s"
    + "".join(
        f" LEFT JOIN g{i} ON s.{key} = g{i}.k" + "".join(f" AND s.{c} IS NOT DISTINCT FROM g{i}.p_{c}" for c in columns)
        for i, (key, columns) in enumerate(KNOWN_BY)
    )
)
