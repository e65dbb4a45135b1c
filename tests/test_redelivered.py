"""Export files delivered again, and the types of their columns, on lines made up for the test."""

from __future__ import annotations

import datetime

from tally.sources import redelivered
from tally.sources.exports import column_types
from tally.sources.schema import SALES_NAMES


def lines_of(spark, files):
    """An export lines table from (name, day of arrival, lines)."""
    rows = [(name, i + 1, line, datetime.datetime(2016, 1, day)) for name, day, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp")


def record(tag, upto=24):
    return "\t".join([tag] + [f"v{i}" for i in range(1, 24)][: upto - 1])


def test_small_changes_do_not_hide_a_file(spark, monkeypatch):
    monkeypatch.setattr(redelivered, "STEP", 2)
    header = "\t".join(SALES_NAMES)
    noted, short = header + "\tnote", header.rsplit("\t", 1)[0]
    three = [record("a"), record("b"), record("c")]
    files = [
        ("late", 9, [header, *three]),
        ("note", 3, [noted, *(r + "\tnew" for r in three)]),
        ("cut", 5, [header, record("a"), "", record("b", 7) + "\r", record("c")]),
        # Cut where the file above is cut, and different beyond: it matches that file, but not the others.
        ("other", 2, [header, record("a"), record("b").replace("v9", "w9"), record("c")]),
        ("more", 1, [header, *three, record("d")]),
        # Lacks a field, so only equal lines match it.
        ("rejected-2", 4, [short, *three]), ("rejected-1", 4, [short, *three]), ("rejected-3", 4, [short, *three, ""]),
        # No record is whole in both.
        ("half-1", 1, [header, record("z", 5)]), ("half-2", 2, [header, record("z", 6)]),
        ("alone", 1, [header, record("q")]), ("empty", 1, [header]), ("bare", 1, [header, ""]),
    ]
    got = {r.file_name: r.first_file for r in redelivered.duplicate_files(lines_of(spark, files)).collect()}
    assert got == {
        "late": "note", "note": "note", "cut": "other", "other": "other", "rejected-1": "rejected-1", "rejected-2": "rejected-1",
    }


def test_column_types_need_every_value_to_fit(spark):
    files = [
        ("x", 1, ["i\td\tt\ts\tnone\tbig", "1\t1.5\t2/29/2016\ta\t\t2147483648", "\r", "-2\t2\t12/01/2016\t1\t\t1\tbeyond"]),
        ("y", 2, ["i\tt\r", "1,000\t2/30/2016\r", "3\r"]),
        ("z", 3, ["only"]),
    ]
    got = sorted(tuple(r) for r in column_types(lines_of(spark, files)).collect())
    assert got == [
        ("x", 1, "i", 2, "INT"), ("x", 2, "d", 2, "DOUBLE"), ("x", 3, "t", 2, "DATE"), ("x", 4, "s", 2, "STRING"), ("x", 5, "none", 0, None), ("x", 6, "big", 2, "DOUBLE"),
        ("y", 1, "i", 2, "STRING"), ("y", 2, "t", 1, "STRING"), ("z", 1, "only", 0, None),
    ]
