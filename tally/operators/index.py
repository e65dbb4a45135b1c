"""A search index of text lines: for each word, the files and lines that hold it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.keywords import tokens

# Folders of an index; a word's entries are all in the one that its hash names.
FOLDERS = 64


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def index_words(lines: DataFrame) -> DataFrame:
    """``word, file_name, n_tokens, line_nos`` for every distinct token and file of (file_name, line_no, value).

    ``line_nos`` lists each line that holds the token once, in ascending order.
    """
    found = tokens(lines, keep=["file_name", "line_no"]).groupBy("word", "file_name")
    return found.agg(F.count("*").alias("n_tokens"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def write_index(index: DataFrame, index_dir: str, mode: str = "errorifexists") -> None:
    """Write an index for lookups: one folder per hash of the word, and every file in word order.

    A range of words goes to each file, so a folder with much in it has several files, and their
    statistics tell which of them to open.
    """
    placed = index.withColumn("folder", _folder(F.col("word")))
    order = ["folder", "word", "file_name"]
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("folder").mode(mode).parquet(index_dir)


INDEX_SCHEMA = "word string, file_name string, n_tokens bigint, line_nos array<bigint>, folder int"


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The whole index as it was written."""
    return spark.read.schema(INDEX_SCHEMA).parquet(index_dir).drop("folder")


def look_up(spark: SparkSession, index_dir: str, word: str) -> DataFrame:
    """The entries of one word: reads one folder and, in it, the parts whose range holds the word."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(index_dir)
    return index.where((F.col("folder") == _folder(F.lit(word))) & (F.col("word") == word)).drop("folder")
