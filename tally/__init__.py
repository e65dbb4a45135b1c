"""tally: keyword counting and grouped sales scoring as lazy Spark DataFrame jobs.

The package is organised by layer:

* ``tally.functions`` - Column -> Column helpers (tokenising, scores, strict text parsing).
* ``tally.sources``   - readers and writers (Parquet tables, text files, TSV, sales exports).
* ``tally.operators`` - DataFrame -> DataFrame building blocks (totals, keyword counts, sketches).
* ``tally.plans``     - whole jobs that take a folder of tables and return a result DataFrame.
* ``tally.streaming`` - Structured Streaming versions of the counting and loading jobs.

Every function is lazy unless its docstring says otherwise; callers own the SparkSession.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
