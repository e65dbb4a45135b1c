"""Jobs over delivered sales export files (``export_lines``, or a folder of TSV files).

See :mod:`tally.sources.exports` for the binding rules. The loading job writes the typed
records as a Parquet table (replacing what an earlier, possibly interrupted, run left there, so
a rerun holds each record exactly once) and lists the rejected files beside it.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.parse import parse_date as parse_date_text
from tally.operators.joins import stored
from tally.operators.scoring import city_score
from tally.sources import exports as ex
from tally.sources.redelivered import duplicate_files
from tally.sources.schema import SALES_FIELDS, SALES_NAMES
from tally.sources.tables import fresh_dir, read_table
from tally.sources.tsv import read_tsv, read_tsv_inferred, write_tsv

log = logging.getLogger(__name__)

DEFAULT_COUNTRY = "United States"

# Score table columns as written to and read back from a tab-separated file.
SCORE_FIELDS = [
    ("state", "string"),
    ("city", "string"),
    ("orders", "bigint"),
    ("squash_score_orders", "double"),
    ("tanh_score_orders", "double"),
    ("max_orders", "bigint"),
    ("score_orders", "bigint"),
]


def _export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def load_exports(
    spark: SparkSession, export_lines: DataFrame, table_dir: str, mode: str = "overwrite"
) -> tuple[DataFrame, DataFrame]:
    """Bind export lines, write typed records to ``table_dir`` and rejected files beside it.

    The loading job owns its table: with the default ``mode="overwrite"`` a rerun replaces
    what an earlier, possibly interrupted, run left, so each record is in the table exactly
    once. Pass ``mode="errorifexists"`` to refuse an existing table instead. Returns the
    written table and the rejected-file list (``<table_dir>_rejected``), read back from storage.
    """
    typed, bindings = ex.ingest_table(export_lines)
    typed.write.mode(mode).parquet(table_dir)
    rejected_dir = table_dir.rstrip("/") + "_rejected"
    rejected = ex.rejected_files(bindings).unionByName(ex.headerless_files(export_lines, bindings))
    rejected.write.mode(mode).parquet(rejected_dir)
    return spark.read.parquet(table_dir), spark.read.parquet(rejected_dir)


def export_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load every accepted export file into a typed table; returns the table as written."""
    table_dir = table_dir or fresh_dir(spark, "export-ingest")
    table, _rejected = load_exports(spark, _export_lines(spark, tables_dir), table_dir)
    return table


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export records without writing them: 24 columns, source_file, source_line.

    The small per-file position table is computed when the plan is built; the records
    themselves stay lazy.
    """
    return ex.ingest_table(_export_lines(spark, tables_dir))[0]


def export_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's header checked against the declared fields, before loading."""
    return ex.header_check(_export_lines(spark, tables_dir))


def export_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and records per export file, with its arrival time."""
    return ex.file_stats(_export_lines(spark, tables_dir)).select("file_name", "arrived_at", "n_lines", "n_records")


def export_bad_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field texts of accepted files that are not valid values of their declared type."""
    lines = ex.lines_table(_export_lines(spark, tables_dir))
    bindings = ex.header_bindings(ex.table_headers(lines))
    keep = ["file_name", "line_no"]
    return ex.bad_values(ex.table_records(lines), bindings, "file_name", keep)


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-empty order or ship date text of accepted files, with its parsed date."""
    lines = ex.lines_table(_export_lines(spark, tables_dir))
    bindings = ex.header_bindings(ex.table_headers(lines))
    positions = bindings.where("accepted").select("file_name", "_pos_order_date", "_pos_ship_date")
    joined = ex.join_small(ex.table_records(lines), positions, "file_name")
    fields = F.split(F.col("text"), ex.FIELD_SEPARATOR, -1)
    texts = joined.select(
        F.explode(
            F.array(
                F.try_element_at(fields, F.col("_pos_order_date")),
                F.try_element_at(fields, F.col("_pos_ship_date")),
            )
        ).alias("text")
    )
    distinct = texts.where(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
    return distinct.select("text", parse_date_text(F.col("text")).alias("value"))


def export_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files delivered again under another name, each with the first delivery.

    Changed notes, lines cut short, empty lines and carriage returns do not hide a file.
    """
    return duplicate_files(_export_lines(spark, tables_dir))


def export_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type that fits all values of each column of every delivered export file."""
    return ex.column_types(_export_lines(spark, tables_dir))


def scan_tsv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a folder of export files as the 24 declared typed fields, never inferring."""
    typed, _ = ex.ingest_folder(spark, folder)
    return typed.select(*SALES_NAMES)


def scan_tsv_inferred(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Records of a folder of export files with each column's type inferred from the delivered texts.

    Files can name their fields in different orders, which one inferring read cannot bind. So the
    field texts are first written in one order, unchanged, to ``work_dir`` (by default a new
    folder). A column with a text that is no number stays text.
    """
    work_dir = work_dir or fresh_dir(spark, "export-texts")
    write_tsv(ex.folder_texts(spark, folder), work_dir, quoted=False)
    return read_tsv_inferred(spark, work_dir, quoted=False)


def city_score_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    country: str = DEFAULT_COUNTRY,
    work_dir: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """The whole scoring job: export files in, one sorted tab-separated score file out.

    1. Bind the export files under ``input_dir`` (header by name, file by file) and write the
       typed records to a Parquet table in ``work_dir``: two light scans of the text for the
       headers and one for the records.
    2. Report the number of records read (from the table's metadata, no second pass).
    3. Score ``country``'s cities from the table, reading only the four columns it needs.
    4. Write exactly one tab-separated file, rows in (state, city) order, into ``output_dir``,
       replacing earlier output there (``mode="overwrite"``, as the job is defined; pass
       ``"errorifexists"`` to keep an existing folder instead).

    ``work_dir`` must not hold a ``records`` table yet; by default it is a new folder.
    Returns the written file read back.
    """
    work_dir = work_dir or fresh_dir(spark, "city-score-report")
    typed, bindings = ex.ingest_folder(spark, input_dir)
    table_dir = os.path.join(work_dir, "records")
    typed.write.mode("errorifexists").parquet(table_dir)
    table = spark.read.parquet(table_dir)
    n_records = table.count()
    log.info("records read: %d", n_records)
    scores = city_score(table, country)
    write_tsv(scores, output_dir, mode=mode, single_file=True, order_by=["state", "city"])
    return read_score_file(spark, output_dir)


def read_score_file(spark: SparkSession, folder: str) -> DataFrame:
    """A score table written by :func:`tally.sources.tsv.write_tsv`, typed, in file order."""
    return read_tsv(spark, folder, SCORE_FIELDS)


# --- the export jobs in DuckDB SQL -------------------------------------------------------------

_DUCK_LINES = """
lines AS (
  SELECT file_name, line_no, arrived_at,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM export_lines
)"""

_DUCK_BINDINGS = (
    """
headers AS (
  SELECT file_name, string_split(text, chr(9)) AS names,
         list_transform(string_split(text, chr(9)), lambda x: lower(x)) AS lowered
  FROM lines WHERE line_no = 1
),
bindings AS (
  SELECT file_name, """
    + ", ".join(f"list_position(lowered, '{n}') AS p_{n}" for n in SALES_NAMES)
    + """,
         list_filter(["""
    + ", ".join(f"'{n}'" for n in SALES_NAMES)
    + """], lambda d: NOT list_contains(lowered, d)) AS missing_fields,
         list_filter(names, lambda n: NOT list_contains(["""
    + ", ".join(f"'{n}'" for n in SALES_NAMES)
    + """], lower(n))) AS extra_fields
  FROM headers
),
raw AS (
  SELECT l.file_name, l.line_no, """
    + ", ".join(f"string_split(l.text, chr(9))[b.p_{n}] AS r_{n}" for n in SALES_NAMES)
    + """
  FROM lines l JOIN bindings b USING (file_name)
  WHERE l.line_no > 1 AND l.text <> '' AND len(b.missing_fields) = 0
)"""
)


def _duck_parse(name: str, kind: str) -> str:
    r = f"r_{name}"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({r}, '[+-]?[0-9]+') THEN try_cast({r} AS INTEGER) END"
    if kind == "double":
        return (
            f"CASE WHEN regexp_full_match({r}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({r} AS DOUBLE) END"
        )
    if kind == "date":
        return (
            f"CASE WHEN regexp_full_match({r}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_cast("
            f"split_part({r}, '/', 3) || '-' || lpad(split_part({r}, '/', 1), 2, '0') || '-' || "
            f"lpad(split_part({r}, '/', 2), 2, '0') AS DATE) END"
        )
    return f"nullif({r}, '')"


EXPORT_INGEST_SQL = (
    "WITH "
    + _DUCK_LINES
    + ","
    + _DUCK_BINDINGS
    + "\nSELECT "
    + ", ".join(f"{_duck_parse(n, k)} AS {n}" for n, k in SALES_FIELDS)
    + ", file_name AS source_file, line_no AS source_line FROM raw"
)

EXPORT_HEADER_CHECK_SQL = (
    "WITH "
    + _DUCK_LINES
    + ","
    + _DUCK_BINDINGS
    + """,
stats AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1 AND text <> '') AS n_records FROM lines GROUP BY file_name)
SELECT s.file_name,
       coalesce(len(b.missing_fields) = 0, false) AS accepted,
       coalesce(b.missing_fields, ["""
    + ", ".join(f"'{n}'" for n in SALES_NAMES)
    + """]) AS missing_fields,
       coalesce(b.extra_fields, []::VARCHAR[]) AS extra_fields,
       s.n_records
FROM stats s LEFT JOIN bindings b USING (file_name)"""
)

EXPORT_LINE_COUNTS_SQL = (
    "WITH "
    + _DUCK_LINES
    + """
SELECT file_name, max(arrived_at) AT TIME ZONE 'UTC' AS arrived_at, count(*) AS n_lines,
       count(*) FILTER (WHERE line_no > 1 AND text <> '') AS n_records
FROM lines GROUP BY file_name"""
)

EXPORT_BAD_VALUES_SQL = (
    "WITH "
    + _DUCK_LINES
    + ","
    + _DUCK_BINDINGS
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT file_name, line_no, '{n}' AS field, r_{n} AS raw_value FROM raw "
        f"WHERE r_{n} IS NOT NULL AND r_{n} <> '' AND ({_duck_parse(n, k)}) IS NULL"
        for n, k in SALES_FIELDS
        if k != "string"
    )
)

PARSE_DATE_SQL = (
    "WITH "
    + _DUCK_LINES
    + ","
    + _DUCK_BINDINGS
    + """,
texts AS (
  SELECT DISTINCT t AS r_t FROM (SELECT r_order_date AS t FROM raw UNION ALL SELECT r_ship_date FROM raw)
  WHERE t IS NOT NULL AND t <> ''
)
SELECT r_t AS text, """
    + _duck_parse("t", "date")
    + " AS value FROM texts"
)

EXPORT_DUPLICATE_FILES_SQL = (
    "WITH "
    + _DUCK_LINES
    + ","
    + _DUCK_BINDINGS
    + """,
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record, count(*) OVER (PARTITION BY file_name) AS n FROM raw),
c AS (SELECT file_name, max(arrived_at) AS arrived_at, string_agg(line, chr(10) ORDER BY line_no) AS body FROM export_lines GROUP BY 1),
m AS (
  SELECT x.file_name, y.file_name AS other FROM r x JOIN r y ON x.n = y.n AND x.record = y.record AND x.file_name <> y.file_name
  GROUP BY 1, 2 HAVING bool_and("""
    + " AND ".join(f"coalesce(x.r_{n} = y.r_{n}, true)" for n in SALES_NAMES)
    + ") AND bool_or("
    + " AND ".join(f"x.r_{n} IS NOT NULL AND y.r_{n} IS NOT NULL" for n in SALES_NAMES)
    + """)
  UNION SELECT x.file_name, y.file_name FROM c x JOIN c y ON x.body = y.body AND x.file_name <> y.file_name
  UNION SELECT file_name, file_name FROM c
)
SELECT m.file_name, arg_min(other, (arrived_at, other)) AS first_file
FROM m JOIN c ON m.other = c.file_name GROUP BY 1 HAVING count(*) > 1"""
)

EXPORT_COLUMN_TYPES_SQL = (
    "WITH "
    + _DUCK_LINES
    + """,
s AS (SELECT file_name, line_no, string_split(text, chr(9)) AS f FROM lines WHERE line_no = 1 OR text <> ''),
h AS (SELECT file_name, unnest(f) AS field, generate_subscripts(f, 1) AS position FROM s WHERE line_no = 1),
v AS (SELECT file_name, unnest(f) AS r_t, generate_subscripts(f, 1) AS position FROM s WHERE line_no > 1),
t AS (SELECT file_name, position, count(*) AS n, """
    + ", ".join(f"count({_duck_parse('t', k)}) AS n_{k}" for k in ("int", "double", "date"))
    + """ FROM v WHERE r_t <> '' GROUP BY 1, 2)
SELECT file_name, CAST(position AS INTEGER) AS position, field, coalesce(n, 0) AS n_values,
       CASE WHEN n IS NULL THEN NULL WHEN n_int = n THEN 'INT' WHEN n_double = n THEN 'DOUBLE' WHEN n_date = n THEN 'DATE' ELSE 'STRING' END AS inferred_type
FROM h LEFT JOIN t USING (file_name, position)"""
)


def export_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files whose header lacks a declared field, with the missing names in declared order.

    A file without a first line lacks them all.
    """
    export_lines = _export_lines(spark, tables_dir)
    bindings = stored(ex.header_bindings(ex.table_headers(ex.lines_table(export_lines))))
    return ex.rejected_files(bindings).unionByName(ex.headerless_files(export_lines, bindings))


EXPORT_REJECTED_FILES_SQL = (
    "WITH " + _DUCK_LINES + "," + _DUCK_BINDINGS
    + "\nSELECT file_name, missing_fields FROM bindings WHERE len(missing_fields) > 0"
)


def export_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of accepted files that an earlier-arriving file already delivered."""
    return ex.duplicate_records(_export_lines(spark, tables_dir))


EXPORT_DUPLICATE_RECORDS_SQL = (
    "WITH "
    + _DUCK_LINES
    + ","
    + _DUCK_BINDINGS
    + ",\nr AS (SELECT "
    + ", ".join(f"coalesce(r_{n}, '') AS {n}" for n in SALES_NAMES)
    + ", file_name AS source_file, line_no AS source_line FROM raw),"
    + """
a AS (SELECT file_name, max(arrived_at) AS arrived_at FROM export_lines GROUP BY 1),
x AS (SELECT r.*, a.arrived_at FROM r JOIN a ON r.source_file = a.file_name),
f AS (
  SELECT """
    + ", ".join(SALES_NAMES)
    + """,
         arg_min(source_file, (arrived_at, source_file, source_line)) AS first_file,
         arg_min(source_line, (arrived_at, source_file, source_line)) AS first_line
  FROM x GROUP BY """
    + ", ".join(SALES_NAMES)
    + """
)
SELECT x.source_file, x.source_line, f.first_file, f.first_line
FROM x JOIN f ON """
    + " AND ".join(f"x.{n} IS NOT DISTINCT FROM f.{n}" for n in SALES_NAMES)
    + "\nWHERE f.first_file <> x.source_file"
)
