"""A pipeline that turns raw documents into token ids for training.

Each stage takes all documents that the one before it kept and returns them with their columns;
the last returns token ids. Between stages the documents are written as Parquet to the cluster's
shared folder and read again, so a lost executor never costs more than the stage at hand.

Null and repeated values have a defined result in every stage. Texts that are null or have no
letters leave in the first. Documents without an id pass the near-duplicate stage. Rows with the
same id are dropped together as near copies only if none of them stays, and are mixed equally often.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.bpe import encode_texts
from tally.llm.exact import drop_exact_copies
from tally.llm.langid import fit_languages, identify_languages, training_rows
from tally.llm.minhash import find_near_copies
from tally.llm.mixture import mix_sources
from tally.sources.tables import fresh_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; the models come from the documents themselves."""
    models = fit_languages(docs.where(training_rows()))
    others = F.struct([c for c in docs.columns if c != "text"]).alias("row")
    judged = identify_languages(docs.select(others, "text"), models)
    return judged.where("not rejected").select("row.*", "text").select(docs.columns)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return drop_exact_copies(docs, keep="largest")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by shingles of five words."""
    dropped = find_near_copies(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, up to twice."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("n")).where("n > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"))
    taken = rows.join(copies, F.col("own").eqNullSafe(F.col("id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "n"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids) with the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_distinct_texts),
    ("near_copies", keep_one_of_near_copies),
    ("mixture", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
