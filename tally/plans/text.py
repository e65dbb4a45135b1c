"""Jobs over text: keyword counts, word counts and token profiles of ``text_lines``.

``text_lines`` holds one row per line of a text file (file_name, line_no, value). Every row
is one line, so equal lines all count. Documents whose text spans many lines are cut into
lines first (see :func:`tally.operators.keywords.document_lines`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.tokens import split_tokens
from tally.operators import keywords as kw
from tally.operators.index import index_words, read_index, write_index
from tally.sources.tables import fresh_dir, read_table

DEFAULT_KEYWORDS = kw.DEFAULT_KEYWORDS
DOCUMENT_KEYWORDS = ("the", "and")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


# DuckDB form of the tokenising rule, shared by the DuckDB SQL of the text jobs.
TOKENS_SQL = """
SELECT file_name, line_no, unnest(string_split(rtrim(value, ' '), ' ')) AS word
FROM text_lines
WHERE value = '' OR rtrim(value, ' ') <> ''
"""


def _keyword_sql(words: Sequence[str]) -> str:
    listed = ", ".join("'" + w.replace("'", "''") + "'" for w in words)
    return f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) WHERE word IN ({listed}) GROUP BY word"


def keyword_count(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Occurrences of each keyword as a whole space-separated token, matched exactly."""
    return kw.keyword_count(_lines(spark, tables_dir), keywords)


KEYWORD_COUNT_SQL = _keyword_sql(DEFAULT_KEYWORDS)


def keyword_count_reduce(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Keyword count in the pair-and-add form."""
    return kw.keyword_count_reduce(_lines(spark, tables_dir), keywords)


def keyword_count_sql(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Keyword count in SQL over named views of the tokens and the keywords."""
    return kw.keyword_count_sql(spark, _lines(spark, tables_dir), keywords)


def keyword_count_sql_parameterised(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Keyword count in SQL with the keywords bound as a parameter."""
    return kw.keyword_count_sql_parameterised(spark, _lines(spark, tables_dir), keywords)


def keyword_count_typed(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Keyword count over tokens bound to a word record, with a field predicate."""
    return kw.keyword_count_typed(_lines(spark, tables_dir), keywords)


def keyword_count_column(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Keyword count over tokens bound to a word record, with a column predicate."""
    return kw.keyword_count_column(_lines(spark, tables_dir), keywords)


FORMS = ("reduce", "dataset", "sql", "typed", "column")


def run_all_forms(spark: SparkSession, lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The five keyword-count forms on the same lines, side by side: ``form, word, count``."""
    results = {
        "reduce": kw.keyword_count_reduce(lines, keywords),
        "dataset": kw.keyword_count(lines, keywords),
        "sql": kw.keyword_count_sql(spark, lines, keywords),
        "typed": kw.keyword_count_typed(lines, keywords),
        "column": kw.keyword_count_column(lines, keywords),
    }
    framed = [results[f].select(F.lit(f).alias("form"), "word", F.col("count").cast("bigint")) for f in FORMS]
    out = framed[0]
    for other in framed[1:]:
        out = out.unionByName(other)
    return out


def word_count_examples(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The word-count program: all five forms over ``text_lines``."""
    return run_all_forms(spark, _lines(spark, tables_dir), keywords)


WORD_COUNT_EXAMPLES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS form, word, count FROM ({KEYWORD_COUNT_SQL})" for f in FORMS
)


def keyword_count_by_file(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Keyword counts per text file (no zero rows)."""
    hits = kw.matching_tokens(_lines(spark, tables_dir), keywords, keep=["file_name"])
    return hits.groupBy("file_name", "word").count()


KEYWORD_COUNT_BY_FILE_SQL = (
    f"SELECT file_name, word, count(*) AS count FROM ({TOKENS_SQL}) WHERE word IN ('Humpty', 'Dumpty') GROUP BY 1, 2"
)


def keyword_count_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword counts for every stored keyword list (``keyword_lists``) at once."""
    return kw.keyword_count_lists(_lines(spark, tables_dir), read_table(spark, tables_dir, "keyword_lists"))


KEYWORD_COUNT_LISTS_SQL = f"""
WITH k AS (SELECT DISTINCT list_id, keyword FROM keyword_lists WHERE keyword IS NOT NULL),
     t AS ({TOKENS_SQL})
SELECT k.list_id, t.word, count(*) AS count
FROM t JOIN k ON t.word = k.keyword
GROUP BY 1, 2
"""


def file_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files by relevance for every stored keyword list (see :func:`tally.operators.keywords.file_relevance`)."""
    return kw.file_relevance(_lines(spark, tables_dir), read_table(spark, tables_dir, "keyword_lists"))


FILE_SEARCH_SQL = f"""
WITH e AS (SELECT DISTINCT list_id, keyword AS word FROM keyword_lists WHERE keyword IS NOT NULL),
     t AS ({TOKENS_SQL}),
     s AS (SELECT file_name, count(*) AS tokens FROM t GROUP BY 1),
     k AS (SELECT file_name, word, count(*) AS k FROM t WHERE word IN (SELECT word FROM e) GROUP BY 1, 2),
     d AS (SELECT word, count(*) AS d FROM k GROUP BY 1)
SELECT list_id, file_name, CAST(sum(k) AS BIGINT) AS n_hits, count(*) AS n_keywords,
       sum(k / tokens * ln(1 + (SELECT count(DISTINCT file_name) FROM text_lines) / d)) AS score
FROM k JOIN s USING (file_name) JOIN d USING (word) JOIN e USING (word) GROUP BY 1, 2
"""


def word_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write a search index of the text files and read it back; :func:`tally.operators.index.look_up` finds a word in it."""
    index_dir = index_dir or fresh_dir(spark, "word-index")
    write_index(index_words(_lines(spark, tables_dir)), index_dir, mode)
    return read_index(spark, index_dir)


WORD_INDEX_SQL = f"""
SELECT word, file_name, count(*) AS n_tokens, list_sort(list(DISTINCT line_no)) AS line_nos FROM ({TOKENS_SQL}) GROUP BY 1, 2
"""


def keyword_line_hits(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Lines holding at least one keyword, with their number of keyword tokens. No shuffle."""
    lines = _lines(spark, tables_dir)
    kws = kw.unique_keywords(keywords)
    candidates = kw.may_hold_any_keyword(lines, "value", kws)
    counted = candidates.select("file_name", "line_no", kw.keyword_hits(F.col("value"), kws).cast("bigint").alias("hits"))
    return counted.where(F.col("hits") > 0)


KEYWORD_LINE_HITS_SQL = (
    f"SELECT file_name, line_no, count(*) AS hits FROM ({TOKENS_SQL}) WHERE word IN ('Humpty', 'Dumpty') GROUP BY 1, 2"
)


def split_tokens_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's tokens in order: ``file_name, line_no, tokens``."""
    return _lines(spark, tables_dir).select("file_name", "line_no", split_tokens(F.col("value")).alias("tokens"))


SPLIT_TOKENS_SQL = """
SELECT file_name, line_no,
       CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
FROM text_lines
"""


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its line and 1-based place: ``file_name, line_no, pos, word``."""
    return kw.token_positions(_lines(spark, tables_dir), keep=["file_name", "line_no"])


EXPLODE_TOKENS_SQL = """
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT file_name, line_no, string_split(rtrim(value, ' '), ' ') AS t
      FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')
"""


def filter_keywords(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Only the tokens equal to a keyword, with their line and place."""
    return kw.matching_token_positions(_lines(spark, tables_dir), keywords, keep=["file_name", "line_no"])


FILTER_KEYWORDS_SQL = f"SELECT * FROM ({EXPLODE_TOKENS_SQL}) WHERE word IN ('Humpty', 'Dumpty')"


def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full word count in the pair-and-add form."""
    return kw.word_count_reduce(_lines(spark, tables_dir))


WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full word count by grouping."""
    return kw.word_count(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tokens with deterministic tie-breaking."""
    return kw.top_words(_lines(spark, tables_dir), k)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20
"""


def token_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, tokens, empty tokens and distinct tokens.

    The lines are tokenised once: occurrences are counted per (file, word) - a partial
    aggregate, so a file holding a third of all lines and its hot words are folded inside each
    task - and the per-file token, empty-token and distinct-token figures are sums and counts
    over those rows. Line counts come from a separate aggregate that reads no text.
    """
    lines = _lines(spark, tables_dir)
    per_word = kw.word_count(lines, keep=["file_name"])
    per_file = per_word.groupBy("file_name").agg(
        F.sum("count").alias("n_tokens"),
        F.sum(F.when(F.col("word") == "", F.col("count")).otherwise(F.lit(0))).alias("n_empty_tokens"),
        F.count(F.lit(1)).alias("n_distinct_tokens"),
    )
    line_counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    joined = line_counts.join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        "n_lines",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_empty_tokens", F.lit(0)).cast("bigint").alias("n_empty_tokens"),
        F.coalesce("n_distinct_tokens", F.lit(0)).cast("bigint").alias("n_distinct_tokens"),
    )


TOKEN_STATS_BY_FILE_SQL = f"""
WITH l AS (SELECT file_name, count(*) AS n_lines FROM text_lines GROUP BY file_name),
     t AS (SELECT file_name, count(*) AS n_tokens, count(*) FILTER (WHERE word = '') AS n_empty_tokens,
                  count(DISTINCT word) AS n_distinct_tokens
           FROM ({TOKENS_SQL}) GROUP BY file_name)
SELECT l.file_name, l.n_lines, coalesce(t.n_tokens, 0) AS n_tokens,
       coalesce(t.n_empty_tokens, 0) AS n_empty_tokens, coalesce(t.n_distinct_tokens, 0) AS n_distinct_tokens
FROM l LEFT JOIN t USING (file_name)
"""


def distinct_words_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, relative standard deviation ``rsd``)."""
    toks = kw.tokens(_lines(spark, tables_dir))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_distinct"))


# --- documents -------------------------------------------------------------------------------


def _document_lines(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    return kw.document_lines(_documents(spark, tables_dir), keep=keep)


def _document_tokens_sql(group: str) -> str:
    """DuckDB form of the documents' tokens, keeping one grouping column."""
    return f"""
WITH lines AS (
  SELECT {group}, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS value FROM documents WHERE text IS NOT NULL
)
SELECT {group}, unnest(string_split(rtrim(value, ' '), ' ')) AS word
FROM lines WHERE value = '' OR rtrim(value, ' ') <> ''
"""


DOCUMENT_TOKENS_SQL = _document_tokens_sql("lang")


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full word count over multi-line documents."""
    return kw.word_count(_document_lines(spark, tables_dir))


WORD_COUNT_DOCUMENTS_SQL = f"SELECT word, count(*) AS count FROM ({DOCUMENT_TOKENS_SQL}) GROUP BY word"


def keyword_count_documents(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DOCUMENT_KEYWORDS
) -> DataFrame:
    """Keyword count over multi-line documents ('The' is not 'the').

    Documents that hold no keyword as a substring are dropped before their lines are split.
    """
    docs = kw.may_hold_any_keyword(_documents(spark, tables_dir), "text", keywords)
    return kw.keyword_count(kw.document_lines(docs), keywords)


KEYWORD_COUNT_DOCUMENTS_SQL = (
    f"SELECT word, count(*) AS count FROM ({DOCUMENT_TOKENS_SQL}) WHERE word IN ('the', 'and') GROUP BY word"
)


def keyword_count_by_lang(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DOCUMENT_KEYWORDS
) -> DataFrame:
    """Keyword counts per document language (null a language of its own)."""
    docs = kw.may_hold_any_keyword(_documents(spark, tables_dir), "text", keywords)
    hits = kw.matching_tokens(kw.document_lines(docs, keep=["lang"]), keywords, keep=["lang"])
    return hits.groupBy("lang", "word").count()


KEYWORD_COUNT_BY_LANG_SQL = (
    f"SELECT lang, word, count(*) AS count FROM ({DOCUMENT_TOKENS_SQL}) WHERE word IN ('the', 'and') GROUP BY 1, 2"
)


def frequent_words_approx(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with their counts.

    The counts are exact, which meets any error bound: with partial aggregation an exact
    count is one pass plus a shuffle of one row per distinct token and task, and the total
    is a one-row scalar subquery that reuses that shuffle.
    """
    counts = kw.word_count(_lines(spark, tables_dir))
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(share)).select("word", F.col("count").alias("est_count"))


FREQUENT_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, count AS est_count FROM c WHERE count >= 0.001 * (SELECT sum(count) FROM c)
"""


def keyword_count_by_source(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DOCUMENT_KEYWORDS
) -> DataFrame:
    """Keyword counts per document source (null a source of its own)."""
    docs = kw.may_hold_any_keyword(_documents(spark, tables_dir), "text", keywords)
    hits = kw.matching_tokens(kw.document_lines(docs, keep=["source"]), keywords, keep=["source"])
    return hits.groupBy("source", "word").count()


KEYWORD_COUNT_BY_SOURCE_SQL = (
    f"SELECT source, word, count(*) AS count FROM ({_document_tokens_sql('source')}) "
    "WHERE word IN ('the', 'and') GROUP BY 1, 2"
)
