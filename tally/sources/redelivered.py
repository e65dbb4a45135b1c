"""Export files that were delivered again, perhaps with small changes.

Two files match if all their lines are equal. Two accepted files also match if they hold equally
many records whose declared fields are equal wherever both lines reach that far, and some record is
whole in both. Notes and other extra fields, lines cut short, empty lines and carriage returns at
line ends therefore make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.operators.joins import join_small, stored
from tally.sources import exports as ex

# Lines of a file that are numbered in one step.
STEP = 10_000


def record_fields(export_lines: DataFrame) -> DataFrame:
    """``file_name, line_no, fields`` of accepted files: the declared fields' texts, null beyond the line's end."""
    lines = ex.lines_table(export_lines)
    bindings = ex.header_bindings(ex.table_headers(lines))
    keep = {"file_name": F.col("file_name"), "line_no": F.col("line_no")}
    positions = bindings.where("accepted").drop("header", "missing_fields", "extra_fields", "accepted")
    split = ex._split_records(join_small(ex.table_records(lines), positions, "file_name"), keep)
    return split.select("file_name", "line_no", F.array(*ex.raw_fields(F.col("_fields")).values()).alias("fields"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` of (file_name, line_no) with ``record``, their number within the file from 1.

    Rows are numbered in steps of so many lines and the steps are added up, so no task holds a
    whole file.
    """
    stepped = rows.withColumn("step", F.floor(F.col("line_no") / STEP))
    before = Window.partitionBy("file_name").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    starts = stepped.groupBy("file_name", "step").count().select("file_name", "step", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("file_name", "step").orderBy("line_no"))
    return stepped.withColumn("within", within).join(starts, ["file_name", "step"]).withColumn("record", F.col("start") + F.col("within")).drop("step", "within", "start")


def matching_classes(fields: DataFrame, records: DataFrame, classes: DataFrame) -> DataFrame:
    """``a, b``: pairs of different classes that match, each in both orders.

    Classes without a line cut short differ in some field, so at least one of a pair has such a
    line. As matching files are equal in some record that is whole in both, candidates are found by
    number of records, record number and digest, and then compared record by record.
    """
    keyed = records.join(classes.select("file_name", "n", "n_whole"), "file_name").where("whole").select("n", "record", "digest", "file_name", (F.col("n_whole") < F.col("n")).alias("cut"))
    others = keyed.select("n", "record", "digest", F.col("file_name").alias("b"), F.col("cut").alias("b_cut"))
    found = keyed.where("cut").withColumnRenamed("file_name", "a").join(others, ["n", "record", "digest"]).where("a != b AND (a < b OR NOT b_cut)")
    pairs = stored(found.select("a", "b").distinct())
    texts = fields.join(records.select("file_name", "line_no", "record"), ["file_name", "line_no"])
    left = join_small(texts.select(F.col("file_name").alias("a"), "record", F.col("fields").alias("x")), pairs, "a", store=False)
    both = left.join(texts.select(F.col("file_name").alias("b"), "record", F.col("fields").alias("y")), ["b", "record"])
    agree = F.forall(F.zip_with("x", "y", lambda x, y: x.isNull() | y.isNull() | (x == y)), lambda same: same)
    matched = both.groupBy("a", "b").agg(F.every(agree).alias("agree")).where("agree").select("a", "b")
    return matched.unionByName(matched.select(F.col("b").alias("a"), F.col("a").alias("b")))


def duplicate_files(export_lines: DataFrame) -> DataFrame:
    """Files that match another file: ``file_name, first_file``.

    ``first_file`` is the first to arrive, then by name, among a file and those it matches. Files
    are first folded to digests: of all lines, and of the records with their numbers. Files with
    equal records form a class, and only one file of each class is compared with other classes.
    """
    arrived = F.struct(F.max("arrived_at").alias("arrived_at"), "file_name").alias("file")
    line = [F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (1, 2)]
    files = stored(export_lines.groupBy("file_name").agg(F.count("*").alias("lines"), line[0].alias("s1"), line[1].alias("s2"), arrived))
    equal = files.groupBy("lines", "s1", "s2").agg(F.min("file").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    by_line = files.join(equal, ["lines", "s1", "s2"]).select("file_name", "first")

    fields = record_fields(export_lines)
    # No text holds a line feed, so it can stand for a field that is not there.
    digest = F.unhex(F.md5(F.array_join("fields", "\t", "\n")))
    whole = F.forall("fields", lambda f: f.isNotNull())
    records = stored(numbered(fields.select("file_name", "line_no", digest.alias("digest"), whole.alias("whole"))))
    content = [F.bit_xor(F.xxhash64(F.lit(seed), "record", "digest")) for seed in (1, 2)]
    summed = records.groupBy("file_name").agg(F.count("*").alias("n"), F.count_if("whole").alias("n_whole"), content[0].alias("s1"), content[1].alias("s2"))
    key = ["n", "n_whole", "s1", "s2"]
    known = summed.where("n_whole > 0").join(files.select("file_name", "file"), "file_name")
    classes = stored(known.groupBy(*key).agg(F.min("file_name").alias("file_name"), F.min("file").alias("first"), F.count("*").alias("copies")))
    near = matching_classes(fields, records, classes).join(classes.select(F.col("file_name").alias("b"), F.col("first").alias("theirs")), "b")
    nearest = near.groupBy(F.col("a").alias("class")).agg(F.min("theirs").alias("theirs"))
    placed = classes.withColumnRenamed("file_name", "class").join(nearest, "class", "left").where("copies > 1 OR theirs IS NOT NULL")
    by_record = known.join(placed, key).select("file_name", F.least("first", "theirs").alias("first"))
    return by_line.unionByName(by_record).groupBy("file_name").agg(F.min("first").alias("first")).select("file_name", F.col("first.file_name").alias("first_file"))
