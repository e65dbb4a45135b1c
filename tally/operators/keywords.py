"""Tokens of text lines, and keyword counts over them in five equivalent forms.

A token matches a keyword only when their code points are equal. The forms differ only in how
the plan is written - pair-and-add, grouping, SQL over a view, a predicate on a bound record
field, a column predicate - and all give the same (word, count) rows. Each keeps the work
in the JVM and never materialises non-matching tokens as rows:

* lines that cannot hold any keyword are dropped first by a substring test, which is far cheaper
  than splitting (it is a superset test, so no match is lost; an empty keyword keeps every line);
* the token array is filtered before it is exploded, so only matching tokens become rows;
* counting is a partial + final aggregate, so a hot keyword is folded inside each task and only
  one row per keyword and task is shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.functions.tokens import split_lines, split_tokens
from tally.operators.joins import BROADCAST_MAX_ROWS, join_small, stored
from tally.sources.schema import bind_schema

DEFAULT_KEYWORDS = ("Humpty", "Dumpty")

# The record a token is bound to in the typed forms.
WORD_RECORD = [("word", "string")]


def unique_keywords(keywords: Iterable[str]) -> list[str]:
    """Keywords in first-seen order, each once; None entries are dropped."""
    seen: dict[str, None] = {}
    for k in keywords:
        if k is not None:
            seen.setdefault(k, None)
    return list(seen)


# Longest keyword list for which lines are first tested by substring; beyond it the test would
# cost more than it saves, and every line is tokenised.
PREFILTER_MAX_KEYWORDS = 64


def _may_hold_any(line: Column, keywords: Sequence[str]) -> Column:
    """Cheap superset test: the line contains at least one keyword as a substring."""
    if not keywords:
        return F.lit(False)
    if len(keywords) > PREFILTER_MAX_KEYWORDS:
        return F.lit(True)
    return functools.reduce(lambda a, b: a | b, [line.contains(k) for k in keywords])


def may_hold_any_keyword(df: DataFrame, column: str, keywords: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` contains at least one keyword as a substring (a cheap superset test)."""
    return df.where(_may_hold_any(F.col(column), unique_keywords(keywords)))


def document_lines(documents: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line of each multi-line text (split at CRLF, CR or LF); column ``value``."""
    return documents.select(*keep, F.explode(split_lines(F.col(text))).alias("value"))


def tokens(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of every line: ``*keep, word``."""
    return lines.select(*keep, F.explode(split_tokens(F.col(column))).alias("word"))


def token_positions(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with its 1-based place in the line: ``*keep, pos, word``."""
    exploded = lines.select(*keep, F.posexplode(split_tokens(F.col(column))).alias("p", "word"))
    return exploded.select(*keep, (F.col("p") + 1).cast("int").alias("pos"), "word")


def matching_tokens(
    lines: DataFrame, keywords: Sequence[str], column: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per token equal to a keyword: ``*keep, word``."""
    kws = unique_keywords(keywords)
    line = F.col(column)
    candidates = lines.where(_may_hold_any(line, kws))
    hits = F.filter(split_tokens(line), lambda t: t.isin(kws))
    return candidates.select(*keep, F.explode(hits).alias("word"))


def matching_token_positions(
    lines: DataFrame, keywords: Sequence[str], column: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per matching token with its 1-based place: ``*keep, pos, word``."""
    kws = unique_keywords(keywords)
    line = F.col(column)
    placed = F.transform(split_tokens(line), lambda t, i: F.struct((i + 1).cast("int").alias("pos"), t.alias("word")))
    hits = F.filter(placed, lambda s: s["word"].isin(kws))
    exploded = lines.where(_may_hold_any(line, kws)).select(*keep, F.explode(hits).alias("h"))
    return exploded.select(*keep, "h.pos", "h.word")


def keyword_hits(line: Column, keywords: Sequence[str]) -> Column:
    """Number of tokens of ``line`` equal to any keyword."""
    kws = unique_keywords(keywords)
    return F.size(F.filter(split_tokens(line), lambda t: t.isin(kws)))


# --- the five counting forms --------------------------------------------------------------------


def keyword_count(lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, column: str = "value") -> DataFrame:
    """Grouping form: ``groupBy(word).count()`` over the matching tokens."""
    return matching_tokens(lines, keywords, column).groupBy("word").count()


def keyword_count_reduce(
    lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, column: str = "value"
) -> DataFrame:
    """Pair-and-add form: each matching token is paired with 1 and the ones are added per word."""
    pairs = matching_tokens(lines, keywords, column).select("word", F.lit(1).alias("one"))
    return pairs.groupBy("word").agg(F.sum("one").cast("bigint").alias("count"))


KEYWORD_COUNT_VIEW_SQL = """
SELECT /*+ BROADCAST(k) */ t.word, count(t.word) AS count
FROM tally_tokens t LEFT SEMI JOIN tally_keywords k ON t.word = k.keyword
GROUP BY t.word
"""


def keyword_count_sql(
    spark: SparkSession, lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, column: str = "value"
) -> DataFrame:
    """SQL form: tokens and keywords are named views; the match is a semi join in SQL.

    The token view covers the lines that can hold a keyword at all (the substring test).
    The keyword view is built from the given values (never pasted into SQL text). Its size is
    the length of the keyword list, known on the driver, so the semi join is hinted to broadcast
    it when it is within the broadcast bound: the tokens are then matched where they are
    produced and never shuffled.
    """
    kws = unique_keywords(keywords)
    tokens(may_hold_any_keyword(lines, column, kws), column).createOrReplaceTempView("tally_tokens")
    spark.createDataFrame([(k,) for k in kws], "keyword string").createOrReplaceTempView("tally_keywords")
    sql = KEYWORD_COUNT_VIEW_SQL
    if len(kws) > BROADCAST_MAX_ROWS:
        sql = sql.replace("/*+ BROADCAST(k) */ ", "")
    return spark.sql(sql)


KEYWORD_COUNT_PARAMETERISED_SQL = """
SELECT word, count(*) AS count
FROM tally_tokens
WHERE array_contains(:keywords, word)
GROUP BY word
"""


def keyword_count_sql_parameterised(
    spark: SparkSession, lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, column: str = "value"
) -> DataFrame:
    """SQL form with the keywords bound as an array parameter, so quotes are matched literally."""
    kws = unique_keywords(keywords)
    tokens(may_hold_any_keyword(lines, column, kws), column).createOrReplaceTempView("tally_tokens")
    bound = F.array(*[F.lit(k) for k in kws]) if kws else F.array().cast("array<string>")
    return spark.sql(KEYWORD_COUNT_PARAMETERISED_SQL, args={"keywords": bound})


def _word_records(lines: DataFrame, column: str) -> DataFrame:
    """Tokens bound to the one-field word record by name."""
    return bind_schema(tokens(lines, column), WORD_RECORD)


def keyword_count_typed(
    lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, column: str = "value"
) -> DataFrame:
    """Typed-record form: tokens bound to a word record, kept by a predicate on its field."""
    kws = unique_keywords(keywords)
    records = _word_records(lines.where(_may_hold_any(F.col(column), kws)), column)
    field = F.col("word")
    predicate = functools.reduce(lambda a, b: a | b, [field == F.lit(k) for k in kws], F.lit(False))
    return records.where(predicate).groupBy("word").count()


def keyword_count_column(
    lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, column: str = "value"
) -> DataFrame:
    """Column-predicate form: tokens bound to a word record, kept by ``word IN (keywords)``."""
    kws = unique_keywords(keywords)
    records = _word_records(lines.where(_may_hold_any(F.col(column), kws)), column)
    return records.where(F.col("word").isin(kws)).groupBy("word").count()


# --- full word counts -------------------------------------------------------------------------


def word_count(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every distinct token (empty token included): ``*keep, word, count``."""
    return tokens(lines, column, keep).groupBy(*keep, "word").count()


def word_count_reduce(lines: DataFrame, column: str = "value") -> DataFrame:
    """Word count in the pair-and-add form."""
    pairs = tokens(lines, column).select("word", F.lit(1).alias("one"))
    return pairs.groupBy("word").agg(F.sum("one").cast("bigint").alias("count"))


def top_words(lines: DataFrame, k: int = 20, column: str = "value") -> DataFrame:
    """The k most frequent tokens, ties broken by word ascending: ``rank, word, count``.

    ``orderBy(...).limit(k)`` runs as a per-task top-k followed by one merge of at most
    k rows per task, so the ranking never gathers the vocabulary in one place.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines, column).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def keyword_count_lists(
    lines: DataFrame, keyword_lists: DataFrame, column: str = "value", broadcast_max_rows: int = 100_000
) -> DataFrame:
    """Keyword counts for every stored list at once: ``list_id, word, count``.

    The distinct keywords of all lists are counted once and the counts joined back to the
    lists. When the distinct keywords are few (checked with a bounded count), tokens are
    matched against them by a broadcast semi join before any shuffle. Otherwise every token is
    counted first - a skew-proof partial aggregate - and the counts are joined to the keywords,
    both sides then being one row per word.
    """
    entries = list_entries(keyword_lists)
    counts, small = listed_word_counts(lines, entries, column, broadcast_max_rows=broadcast_max_rows)
    return entries.join(F.broadcast(counts) if small else counts, "word").select("list_id", "word", "count")


def list_entries(keyword_lists: DataFrame) -> DataFrame:
    """``list_id, word``: each non-null keyword of every list once."""
    return keyword_lists.where(F.col("keyword").isNotNull()).select("list_id", F.col("keyword").alias("word")).distinct()


def listed_word_counts(
    lines: DataFrame, entries: DataFrame, column: str = "value", keep: Sequence[str] = (), broadcast_max_rows: int = 100_000
) -> tuple[DataFrame, bool]:
    """``*keep, word, count`` for the words of ``entries``, and whether these words are few."""
    words = entries.select("word").distinct()
    small = words.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows
    if small:
        matched = tokens(lines, column, keep).join(F.broadcast(words), "word", "left_semi")
        return matched.groupBy(*keep, "word").count(), True
    return word_count(lines, column, keep).join(words, "word", "left_semi"), False


def file_relevance(lines: DataFrame, keyword_lists: DataFrame) -> DataFrame:
    """How much each file is about each list's keywords: ``list_id, file_name, n_hits, n_keywords, score``.

    A keyword adds its share of the file's tokens, weighted by ln(1 + files / files that hold it),
    so words found everywhere count little. Only files with a hit are listed.
    """
    entries = list_entries(keyword_lists)
    found, _ = listed_word_counts(lines, entries, keep=["file_name"])
    counts = stored(found)
    sizes = stored(lines.groupBy("file_name").agg(F.sum(F.size(split_tokens(F.col("value")))).alias("tokens")))
    rarity = counts.groupBy("word").agg(F.count("*").alias("files"))
    weighted = rarity.select("word", F.log(1 + sizes.select(F.count("*")).scalar() / F.col("files")).alias("weight"))
    placed = join_small(join_small(counts, sizes, "file_name", store=False), weighted, "word")
    share = F.col("count") / F.col("tokens") * F.col("weight")
    return join_small(placed, entries, "word").groupBy("list_id", "file_name").agg(
        F.sum("count").alias("n_hits"), F.count("*").alias("n_keywords"), F.sum(share).alias("score")
    )
