"""Delivered sales export files: tab-separated text whose first line names the fields.

A file's header is bound to the 24 declared fields by name, ignoring case only, file by file;
a file lacking a declared field is rejected whole. Record field i takes header name i; missing
trailing fields are null, extra fields and unmatched names are ignored, and each value is
parsed strictly by its declared type (:mod:`tally.functions.parse`), invalid text becoming
null. Empty lines are skipped and a final carriage return is dropped from every line.

Exports arrive in two shapes, both handled here:

* a lines table (``file_name, line_no, line, arrived_at``), where line 1 is the header;
* a folder of files, read with Spark's text source split at LF only (so a carriage return is
  kept and dropped by the same rule), where the header is the first line of each file.

Binding is a join of the records with a per-file table of field positions - one row per file,
broadcast when its size is within bound (:func:`tally.operators.joins.join_small`), so a file
holding a third of all lines is never funnelled into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.parse import is_bad_value, parse_value
from tally.functions.tokens import drop_final_cr
from tally.operators.joins import BROADCAST_MAX_ROWS, join_small, stored
from tally.sources.schema import SALES_FIELDS, SALES_NAMES, parse_columns, parsing_steps
from tally.sources.text import decoded_path

FIELD_SEPARATOR = "\t"

# A reader of many batches forgets headers beyond this number.
MAX_HEADERS_KEPT = 10_000


def _pos(name: str) -> str:
    return f"_pos_{name}"


def header_bindings(headers: DataFrame, header: str = "header") -> DataFrame:
    """Field positions per file from its header line.

    Adds ``_pos_<field>`` (1-based position of the first header name equal to the field ignoring
    case, 0 if none), ``missing_fields`` (declared names, in declared order, with no header name),
    ``extra_fields`` (header names as written, in header order, matching no declared name) and
    ``accepted`` (nothing missing). A null header misses every field.
    """
    names = F.coalesce(F.split(F.col(header), FIELD_SEPARATOR, -1), F.array().cast("array<string>"))
    split = headers.select("*", names.alias("_names"))
    split = split.select("*", F.transform(F.col("_names"), lambda n: F.lower(n)).alias("_lowered"))
    lowered = F.col("_lowered")
    declared = F.array(*[F.lit(n) for n in SALES_NAMES])
    out = split.select(
        *headers.columns,
        *[F.array_position(lowered, F.lit(n)).cast("int").alias(_pos(n)) for n in SALES_NAMES],
        F.filter(declared, lambda d: ~F.array_contains(lowered, d)).alias("missing_fields"),
        F.filter(F.col("_names"), lambda n: ~F.array_contains(declared, F.lower(n))).alias("extra_fields"),
    )
    return out.withColumn("accepted", F.size("missing_fields") == 0)


def raw_fields(fields: Column) -> dict[str, Column]:
    """Text of each declared field of a record, by the file's positions; null beyond the line."""
    return {name: F.try_element_at(fields, F.col(_pos(name))) for name in SALES_NAMES}


def text_digest(raw: dict[str, Column]) -> Column:
    """Hexadecimal digest of a record's 24 field texts; a field beyond the end of its line counts as empty.

    The texts are joined by tabs, which no field can hold.
    """
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *[F.coalesce(raw[n], F.lit("")) for n in SALES_NAMES]))


def _split_records(joined: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """Split each record at tabs once, as its own column, before the fields are picked out."""
    positions = [F.col(_pos(n)) for n in SALES_NAMES]
    kept = [col.alias(name) for name, col in keep.items()]
    return joined.select(*kept, *positions, F.split(F.col("text"), FIELD_SEPARATOR, -1).alias("_fields"))


def bind_records(
    records: DataFrame, bindings: DataFrame, key: str, keep: dict[str, Column], store: bool = True
) -> DataFrame:
    """Typed records of accepted files: the 24 declared columns followed by ``keep`` (name -> column).

    ``records`` holds ``key`` and ``text`` (the line without its final carriage return, never
    empty); ``bindings`` is :func:`header_bindings` output keyed by ``key``. With ``store`` the
    positions are stored before their size is checked (pass False when ``bindings`` already is).
    """
    positions = bindings.where("accepted").select(key, *[_pos(n) for n in SALES_NAMES])
    return typed_records(join_small(records, positions, key, store=store), keep)


def typed_records(joined: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """Parse records already joined with their file's ``_pos_<field>`` columns."""
    split = _split_records(joined, keep)
    return parse_columns(split, raw_fields(F.col("_fields")), SALES_FIELDS, keep=list(keep))


def bad_values(records: DataFrame, bindings: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """One row per non-empty field text of an accepted file that is not a valid value.

    Columns: ``*keep, field, raw_value``; only typed (non-string) fields can be invalid.
    """
    positions = bindings.where("accepted").select(key, *[_pos(n) for n in SALES_NAMES])
    joined = _split_records(join_small(records, positions, key), {k: F.col(k) for k in keep})
    raw = raw_fields(F.col("_fields"))
    checks = [
        F.struct(F.lit(name).alias("field"), raw[name].alias("raw_value"), is_bad_value(raw[name], kind).alias("bad"))
        for name, kind in SALES_FIELDS
        if kind != "string"
    ]
    flagged = joined.select(*keep, F.explode(F.filter(F.array(*checks), lambda c: c["bad"])).alias("b"))
    return flagged.select(*keep, "b.field", "b.raw_value")


# --- exports as a lines table ------------------------------------------------------------------


def lines_table(export_lines: DataFrame) -> DataFrame:
    """``file_name, line_no, text, arrived_at`` with the final carriage return dropped."""
    return export_lines.select("file_name", "line_no", drop_final_cr(F.col("line")).alias("text"), "arrived_at")


def table_headers(lines: DataFrame) -> DataFrame:
    """``file_name, header``: line 1 of each file that has one."""
    return lines.where(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))


def table_records(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header."""
    return lines.where((F.col("line_no") > 1) & (F.col("text") != ""))


def ingest_table(export_lines: DataFrame, store: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed records and per-file bindings from an export lines table.

    Records carry ``source_file`` and ``source_line`` after the 24 declared columns. With
    ``store`` the per-file bindings are computed once and kept in the checkpoint folder (see
    :func:`tally.operators.joins.stored`), so the records, their size check and the rejected-file
    list all reuse them; micro-batches of a stream skip that.
    """
    lines = lines_table(export_lines)
    bindings = header_bindings(table_headers(lines))
    if store:
        bindings = stored(bindings)
    keep = {"source_file": F.col("file_name"), "source_line": F.col("line_no")}
    return bind_records(table_records(lines), bindings, "file_name", keep, store=False), bindings


def file_stats(export_lines: DataFrame) -> DataFrame:
    """Per file: ``arrived_at, n_lines`` (all rows) and ``n_records`` (non-empty lines after line 1)."""
    lines = lines_table(export_lines)
    is_record = (F.col("line_no") > 1) & (F.col("text") != "")
    return lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_record).alias("n_records"),
    )


def header_check(export_lines: DataFrame) -> DataFrame:
    """Per file: ``accepted, missing_fields, extra_fields, n_records``."""
    lines = lines_table(export_lines)
    stats = file_stats(export_lines).select("file_name", "n_records")
    checked = header_bindings(stats.join(table_headers(lines), "file_name", "left"))
    return checked.select("file_name", "accepted", "missing_fields", "extra_fields", "n_records")


def column_types(export_lines: DataFrame) -> DataFrame:
    """Type of each header field of every file: ``file_name, position, field, n_values, inferred_type``.

    The type is the first of INT, DOUBLE, DATE and STRING that every non-empty text at that
    position fits, by the same rules as loading; null if there is none. Files that loading would
    reject are included. Each text becomes three flags inside the task that reads it, and only
    counts per file and position are shuffled.
    """
    lines = lines_table(export_lines)
    headers = table_headers(lines).select("file_name", F.posexplode(F.split("header", FIELD_SEPARATOR, -1)).alias("p", "field"))
    texts = table_records(lines).select("file_name", F.posexplode(F.split("text", FIELD_SEPARATOR, -1)).alias("p", "t")).where("t != ''")
    fits = [F.count_if(parse_value(F.col("t"), kind).isNotNull()).alias(kind) for kind in ("int", "double", "date")]
    counts = texts.groupBy("file_name", "p").agg(F.count("*").alias("n"), *fits)
    kind = F.when(F.col("n").isNull(), F.lit(None).cast("string"))
    for name in ("int", "double", "date"):
        kind = kind.when(F.col(name) == F.col("n"), name.upper())
    return headers.join(counts, ["file_name", "p"], "left").select(
        "file_name", (F.col("p") + 1).alias("position"), "field", F.coalesce("n", F.lit(0)).cast("long").alias("n_values"), kind.otherwise("STRING").alias("inferred_type")
    )


def rejected_files(bindings: DataFrame, key: str = "file_name") -> DataFrame:
    """Files whose header lacks a declared field, with the missing names."""
    return bindings.where(~F.col("accepted")).select(F.col(key).alias("file_name"), "missing_fields")


def headerless_files(export_lines: DataFrame, bindings: DataFrame) -> DataFrame:
    """Files of a lines table that have no line 1 at all; they miss every declared field.

    Reads only the ``file_name`` column and folds it per task before the shuffle.
    """
    files = export_lines.select("file_name").distinct()
    missing = files.join(bindings.select("file_name"), "file_name", "left_anti")
    return missing.select("file_name", F.array(*[F.lit(n) for n in SALES_NAMES]).alias("missing_fields"))


# --- exports as a folder of files --------------------------------------------------------------


def folder_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of every file under ``path``: ``_file, _block, _seq, text``.

    ``_seq`` increases along each file within a scan partition, and the partition that starts a
    file (``_block`` 0) holds its first line, so the header is the row with the smallest
    ``_seq`` among a file's ``_block`` 0 rows. The ids are stable across recomputation because
    the split of files into partitions is a function of the listing and the reader settings.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        drop_final_cr(F.col("value")).alias("text"),
    )


def _join_per_file(lines: DataFrame, small: DataFrame, on: str | list[str]) -> DataFrame:
    """Join folder lines with a table of at most one row per file.

    The number of files comes from the scan's listing, so checking the broadcast reads no text.
    """
    few = len(lines.inputFiles()) <= BROADCAST_MAX_ROWS
    return lines.join(F.broadcast(small) if few else small, on)


def folder_headers(lines: DataFrame) -> DataFrame:
    """``_file, _header_seq, header``: the first line of each file, without a byte order mark.

    Only the smallest sequence id per file is aggregated, which hashes without a sort; the text of
    those lines is then picked out by a join. Gathering them by file afterwards keeps filters on the
    header from being moved ahead of the join, where they would be worked out for every line.
    """
    starts = lines.where(F.col("_block") == 0)
    firsts = starts.groupBy("_file").agg(F.min("_seq").alias("_seq"))
    found = _join_per_file(starts, firsts, ["_file", "_seq"])
    found = found.groupBy("_file").agg(F.min("_seq").alias("_seq"), F.collect_list("text")[0].alias("text"))
    # A file saved with a UTF-8 byte order mark carries it before its first field name.
    return found.select("_file", F.col("_seq").alias("_header_seq"), F.regexp_replace("text", "^\ufeff", "").alias("header"))


def _folder_records(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Record lines of accepted files with their field positions, and the bindings of all files.

    The bindings stay part of the same plan as the records, so all scans see the same split of
    files into partitions, and hence the same sequence ids, whatever the reader settings are when
    the job runs. A job over the records scans the text three times: for the sequence ids of the
    headers, for the headers and for the records.
    """
    lines = folder_lines(spark, path)
    bindings = header_bindings(folder_headers(lines))
    accepted = bindings.where("accepted").select("_file", "_header_seq", *[_pos(n) for n in SALES_NAMES])
    joined = _join_per_file(lines, accepted, "_file")
    return joined.where((F.col("_seq") != F.col("_header_seq")) & (F.col("text") != "")), bindings


def ingest_folder(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Typed records (24 declared columns plus ``source_file``) and bindings from a folder of exports."""
    records, bindings = _folder_records(spark, path)
    return typed_records(records, {"source_file": F.col("_file")}), bindings.withColumnRenamed("_file", "file_name")


class FeedReader:
    """Reads export files batch by batch, and keeps what many batches share.

    Building the parsing columns, or binding a header, takes longer than loading a small batch.
    ``name`` makes a file's name of its ``path`` column.
    """

    def __init__(self, name: Column):
        self.name = name
        self.bound: dict[str, Row] = {}
        texts = raw_fields(F.col("_fields"))
        # The digest is made from the texts that are parsed. Made from their expressions, it would have
        # Spark's optimiser try every combination of these expressions and their names.
        parsing = parsing_steps(texts, keep=["source_file", "file"], also=lambda texts: [F.unhex(text_digest(texts)).alias("digest")])
        positions = [F.col(_pos(n)) for n in SALES_NAMES]
        self.steps = [["source_file", "file", *positions, F.split(F.col("text"), FIELD_SEPARATOR, -1).alias("_fields")], *parsing]
        kinds = ["_file string", "_header_seq long", "source_file string", "file int", *[f"{_pos(n)} int" for n in SALES_NAMES]]
        self.schema = T.StructType.fromDDL(", ".join(kinds))

    def bindings(self, spark: SparkSession, headers: set[str]) -> dict[str, Row]:
        """The :func:`header_bindings` of each header; those seen lately are not worked out again."""
        new = [(h,) for h in headers if h not in self.bound]
        if new:
            if len(self.bound) > MAX_HEADERS_KEPT:
                self.bound = {h: self.bound[h] for h in headers if h in self.bound}
            self.bound |= {row.header: row for row in header_bindings(spark.createDataFrame(new, "header string")).collect()}
        return self.bound

    def read(self, batch: DataFrame) -> tuple[DataFrame, list[tuple[str, list[str]]]]:
        """Typed records with ``source_file, file, digest``, and the rejected files with their missing fields.

        ``batch`` holds the files' lines as :func:`tally.streaming.landing.export_stream` gives them.
        ``file`` numbers the files from 1 by arrival, then path; ``digest`` is the record's
        :func:`text_digest` in 16 bytes. The header lines, one per file, are fetched first. Both scans
        see the same sequence ids, as Spark splits the files of a micro-batch only once.
        """
        spark = batch.sparkSession
        lines = batch.select("_file", "_block", "arrived_at", F.monotonically_increasing_id().alias("_seq"), drop_final_cr(F.col("value")).alias("text"))
        firsts = lines.where("_block = 0").groupBy("_file", "arrived_at").agg(F.min(F.struct("_seq", "text")).alias("first"))
        named = firsts.withColumn("path", decoded_path(F.col("_file"))).select("arrived_at", "path", "_file", "first.*", self.name.alias("source_file"))
        found = sorted(named.collect(), key=lambda file: (file.arrived_at, file.path))
        # A file saved with a UTF-8 byte order mark carries it before its first field name.
        headers = [file.text.removeprefix("\ufeff") for file in found]
        bound = self.bindings(spark, set(headers))
        files = [(f._file, f._seq, f.source_file, i + 1, *[bound[h][_pos(n)] for n in SALES_NAMES]) for i, (f, h) in enumerate(zip(found, headers)) if bound[h].accepted]
        accepted = spark.createDataFrame(files, self.schema)
        joined = lines.join(F.broadcast(accepted) if len(files) <= BROADCAST_MAX_ROWS else accepted, "_file")
        records = joined.where((F.col("_seq") != F.col("_header_seq")) & (F.col("text") != ""))
        for columns in self.steps:
            records = records.select(*columns)
        return records, [(f.source_file, bound[h].missing_fields) for f, h in zip(found, headers) if not bound[h].accepted]


def folder_texts(spark: SparkSession, path: str) -> DataFrame:
    """The 24 declared fields of every record of a folder of exports, as the text delivered."""
    records, _ = _folder_records(spark, path)
    raw = raw_fields(F.col("_fields"))
    return _split_records(records, {}).select(*[raw[n].alias(n) for n in SALES_NAMES])


# --- records delivered twice -------------------------------------------------------------------


def duplicate_records(export_lines: DataFrame) -> DataFrame:
    """Records that repeat, in the text of all 24 declared fields, a record of an earlier-arriving file.

    Texts are compared as delivered, so two different unreadable values never match; a field
    beyond the end of its line counts as empty. Each record is reduced to a digest of its fields
    (:func:`text_digest`). Only digests that occur in
    several files are joined back, to report each later record with the first one - earliest
    arrival, then file name, then line - as ``source_file, source_line, first_file, first_line``.
    Records repeated inside the file that delivered them first are not re-deliveries.
    """
    lines = lines_table(export_lines)
    bindings = stored(header_bindings(table_headers(lines)))
    positions = bindings.where("accepted").select("file_name", *[_pos(n) for n in SALES_NAMES])
    keep = {"source_file": F.col("file_name"), "source_line": F.col("line_no")}
    split = _split_records(join_small(table_records(lines), positions, "file_name", store=False), keep)
    digest = text_digest(raw_fields(F.col("_fields")))
    arrivals = export_lines.groupBy(F.col("file_name").alias("source_file")).agg(F.max("arrived_at").alias("arrived_at"))
    rows = join_small(split.select("source_file", "source_line", digest.alias("digest")), arrivals, "source_file")
    firsts = (
        rows.groupBy("digest")
        .agg(F.min(F.struct("arrived_at", "source_file", "source_line")).alias("first"), (F.min("source_file") != F.max("source_file")).alias("spread"))
        .where("spread")
    )
    later = rows.join(firsts, "digest").where(F.col("first.source_file") != F.col("source_file"))
    return later.select("source_file", "source_line", F.col("first.source_file").alias("first_file"), F.col("first.source_line").alias("first_line"))
