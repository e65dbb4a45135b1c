"""Export loading: header binding per file, strict values, rejections, folders and duplicates."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from tally.sources import exports as ex
from tally.sources.redelivered import duplicate_files
from tally.sources.schema import SALES_NAMES

HEADER = "\t".join(SALES_NAMES)
ARRIVED = datetime.datetime(2016, 2, 1, 6, 0, 0)


def _record(**values):
    return "\t".join(values.get(n, "") for n in SALES_NAMES)


def _lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, ARRIVED))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp")


def _files():
    # Export files made up for the test: plain, CRLF, reordered upper-case header, missing field.
    reordered = list(reversed(SALES_NAMES))
    return {
        "a.tsv": [
            HEADER + "\tnote",
            _record(row_id="1", order_id="O-1", order_date="1/5/2016", postal_code="02134", country="United States", quantity="3", sales="1.5") + "\tfree text",
            "",
            _record(row_id="x", order_id="O-2", order_date="2/30/2016", quantity=" 4", sales="1,234.50"),
            "1\tO-3",
        ],
        "b.tsv": [line + "\r" for line in [HEADER, _record(row_id="2", order_id="O-4", order_date="01/05/2016", quantity="7"), ""]],
        "c.tsv": [
            "\t".join(n.upper() for n in reordered),
            "\t".join({"row_id": "9", "order_id": "O-9", "quantity": "5"}.get(n, "") for n in reordered),
        ],
        "d.tsv": [HEADER.replace("sub_category", "Sub Category"), _record(row_id="5", quantity="1")],
    }


def test_ingest_binds_each_file_by_its_header(spark):
    typed, bindings = ex.ingest_table(_lines_df(spark, _files()))
    rows = {(r.source_file, r.source_line): r for r in typed.collect()}
    assert set(rows) == {("a.tsv", 2), ("a.tsv", 4), ("a.tsv", 5), ("b.tsv", 2), ("c.tsv", 2)}
    first = rows[("a.tsv", 2)]
    assert (first.row_id, first.order_date, first.postal_code, first.quantity, first.sales) == (1, datetime.date(2016, 1, 5), "02134", 3, 1.5)
    bad = rows[("a.tsv", 4)]
    assert (bad.row_id, bad.order_date, bad.quantity, bad.sales) == (None, None, None, None)
    short = rows[("a.tsv", 5)]
    assert (short.row_id, short.order_id, short.order_date, short.order_priority) == (1, "O-3", None, None)
    assert rows[("b.tsv", 2)].order_priority is None and rows[("b.tsv", 2)].quantity == 7
    assert (rows[("c.tsv", 2)].row_id, rows[("c.tsv", 2)].quantity) == (9, 5)
    assert typed.columns == SALES_NAMES + ["source_file", "source_line"]


def test_header_check_lists_missing_and_extra(spark):
    checked = {r.file_name: r for r in ex.header_check(_lines_df(spark, _files())).collect()}
    assert checked["a.tsv"].accepted and checked["a.tsv"].extra_fields == ["note"] and checked["a.tsv"].n_records == 3
    assert checked["b.tsv"].accepted and checked["b.tsv"].n_records == 1
    assert checked["d.tsv"].missing_fields == ["sub_category"] and checked["d.tsv"].extra_fields == ["Sub Category"]
    assert not checked["d.tsv"].accepted


def test_bad_values_quarantine(spark):
    lines = ex.lines_table(_lines_df(spark, _files()))
    bindings = ex.header_bindings(ex.table_headers(lines))
    got = {(r.file_name, r.line_no, r.field, r.raw_value) for r in ex.bad_values(ex.table_records(lines), bindings, "file_name", ["file_name", "line_no"]).collect()}
    assert got == {("a.tsv", 4, "row_id", "x"), ("a.tsv", 4, "order_date", "2/30/2016"), ("a.tsv", 4, "quantity", " 4"), ("a.tsv", 4, "sales", "1,234.50")}


def test_folder_form_equals_table_form(spark, tmp_path):
    files = _files()
    folder = tmp_path / "exports"
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in lines).encode("utf-8"))
    from_folder, bindings = ex.ingest_folder(spark, str(folder))
    from_table, _ = ex.ingest_table(_lines_df(spark, files))
    norm = lambda df: sorted((tuple(r) for r in df.select(*SALES_NAMES).collect()), key=repr)
    assert norm(from_folder) == norm(from_table)
    rejected = {os.path.basename(r.file_name) for r in bindings.where(~F.col("accepted")).collect()}
    assert rejected == {"d.tsv"}


def test_folder_form_ignores_byte_order_mark(spark, tmp_path):
    folder = tmp_path / "bom"
    folder.mkdir()
    (folder / "x.tsv").write_bytes(("\ufeff" + HEADER + "\n" + _record(row_id="4", quantity="2") + "\n").encode("utf-8"))
    typed, bindings = ex.ingest_folder(spark, str(folder))
    assert [(r.row_id, r.quantity) for r in typed.collect()] == [(4, 2)]


def test_folder_form_finds_headers_across_many_splits(spark, tmp_path):
    # One file large enough to be read in several splits; only its first line is a header.
    folder = tmp_path / "big"
    folder.mkdir()
    body = "".join(_record(row_id=str(i), quantity="1") + "\n" for i in range(20000))
    (folder / "big.tsv").write_text(HEADER + "\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        typed, _ = ex.ingest_folder(spark, str(folder))
        assert typed.rdd.getNumPartitions() > 1
        got = typed.agg(F.count(F.lit(1)), F.sum("row_id"), F.sum("quantity")).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tuple(got) == (20000, sum(range(20000)), 20000)


def test_folder_form_survives_a_change_of_split_size(spark, tmp_path):
    folder = tmp_path / "resplit"
    folder.mkdir()
    body = "".join(_record(row_id=str(i), quantity="1") + "\n" for i in range(20000))
    (folder / "big.tsv").write_text(HEADER + "\n" + body)
    typed, _ = ex.ingest_folder(spark, str(folder))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = typed.agg(F.count(F.lit(1)), F.sum("row_id")).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tuple(got) == (20000, sum(range(20000)))


def test_folder_form_never_sorts_the_lines(spark, tmp_path):
    (tmp_path / "a.tsv").write_text(HEADER + "\n" + _record(row_id="1") + "\n")
    typed, _ = ex.ingest_folder(spark, str(tmp_path))
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_types_are_inferred_from_delivered_texts(spark, tmp_path):
    from tally.plans.exports import scan_tsv_inferred

    # Made up for the test: two field orders, one unreadable quantity, an inch mark and an empty file.
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.tsv").write_text(HEADER + "\n" + _record(row_id="1", quantity="x", sales="2.5", product_name='"Frame 5"') + "\n")
    backwards = list(reversed(SALES_NAMES))
    record = {"row_id": "2", "quantity": "3", "sales": "4", "product_name": 'Shelf 10"'}
    (folder / "b.tsv").write_text("\t".join(backwards) + "\r\n" + "\t".join(record.get(n, "") for n in backwards) + "\r\n")
    (folder / "c.tsv").write_text("")
    found = scan_tsv_inferred(spark, str(folder), str(tmp_path / "work"))
    types = dict(found.dtypes)
    assert (types["row_id"], types["quantity"], types["sales"]) == ("int", "string", "double")
    rows = sorted(tuple(r) for r in found.select("row_id", "quantity", "sales", "product_name").collect())
    assert rows == [(1, "x", 2.5, '"Frame 5"'), (2, "3", 4.0, 'Shelf 10"')]


def test_line_counts_leave_out_empty_lines_and_the_header(spark):
    stats = {r.file_name: (r.n_lines, r.n_records) for r in ex.file_stats(_lines_df(spark, _files())).collect()}
    assert stats == {"a.tsv": (5, 3), "b.tsv": (3, 1), "c.tsv": (2, 1), "d.tsv": (2, 1)}


def test_loading_again_after_a_broken_write_holds_each_record_once(spark, tmp_path):
    from tally.plans.exports import load_exports

    table = tmp_path / "records"
    lines = _lines_df(spark, _files())
    load_exports(spark, lines, str(table))
    # As an interrupted write leaves it: data files without the mark of a finished job.
    (table / "_SUCCESS").unlink()
    again, rejected = load_exports(spark, lines, str(table))
    assert (again.count(), rejected.count()) == (5, 1)


def test_duplicate_files_by_content(spark):
    later = datetime.datetime(2016, 3, 1)
    rows = [
        ("x.tsv", 1, "h", ARRIVED), ("x.tsv", 2, "r1", ARRIVED),
        ("x-resent.tsv", 1, "h", later), ("x-resent.tsv", 2, "r1", later),
        ("y.tsv", 1, "h", ARRIVED), ("y.tsv", 2, "r2", ARRIVED),
        ("z.tsv", 1, "r1", ARRIVED), ("z.tsv", 2, "h", ARRIVED),
        ("w.tsv", 1, "h", ARRIVED), ("w.tsv", 2, "r1", ARRIVED),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp")
    got = {(r.file_name, r.first_file) for r in duplicate_files(df).collect()}
    assert got == {("x.tsv", "w.tsv"), ("x-resent.tsv", "w.tsv"), ("w.tsv", "w.tsv")}


def test_city_score_report_end_to_end(spark, tmp_path):
    from tally.plans.exports import city_score_report

    folder = tmp_path / "in"
    folder.mkdir()
    us = {"country": "United States"}
    # Export files made up for the test: one plain, one CRLF and re-sent, one rejected.
    files = {
        "a.tsv": [HEADER, _record(**us, state="Texas", city="Waco", quantity="3"), _record(**us, state="Ohio", city="Kent", quantity="5")],
        "a-resent.tsv": [HEADER, _record(**us, state="Texas", city="Waco", quantity="3")],
        "b.tsv": [line + "\r" for line in [HEADER.upper(), _record(**us, state="", city="Nowhere", quantity="x"), _record(country="Canada", state="Ontario", city="Toronto", quantity="9")]],
        "c.tsv": [HEADER.replace("\tquantity", ""), _record(**us, state="Texas", city="Waco")],
    }
    for name, lines in files.items():
        (folder / name).write_text("".join(line + "\n" for line in lines))
    out = tmp_path / "out"
    out.mkdir()
    (out / "stale.csv").write_text("old output\n")
    rows = [tuple(r) for r in city_score_report(spark, str(folder), str(out), work_dir=str(tmp_path / "work")).collect()]
    assert [(r[0], r[1], r[2], r[6]) for r in rows] == [(None, "Nowhere", None, None), ("Ohio", "Kent", 5, 8), ("Texas", "Waco", 6, 10)]
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1 and not (out / "stale.csv").exists()
    text = (out / parts[0]).read_text().splitlines()
    assert text[0].startswith("state\tcity\torders") and len(text) == 4


def test_loader_lists_rejected_and_headerless_files(spark, tmp_path):
    from tally.plans.exports import load_exports

    files = _files()
    df = _lines_df(spark, files)
    # A file whose first line is missing from the table, made up for the test.
    orphan = spark.createDataFrame([("e.tsv", 2, _record(row_id="1"), ARRIVED)], "file_name string, line_no long, line string, arrived_at timestamp")
    table, rejected = load_exports(spark, df.unionByName(orphan), str(tmp_path / "records"))
    assert table.count() == 5
    got = {r.file_name: r.missing_fields for r in rejected.collect()}
    assert got == {"d.tsv": ["sub_category"], "e.tsv": SALES_NAMES}


def test_redelivered_records_are_found_by_their_delivered_text(spark):
    # Made up for the test: a re-delivery, a repeat inside one file, and two different unreadable values.
    again, twice = _record(row_id="1", quantity="3"), _record(row_id="2", quantity="5")
    files = {
        "first.tsv": [HEADER, again, twice, twice, _record(row_id="3", quantity="x")],
        "second.tsv": [HEADER, _record(row_id="3", quantity="1,234"), again],
    }
    found = ex.duplicate_records(_lines_df(spark, files)).collect()
    assert [tuple(r) for r in found] == [("second.tsv", 3, "first.tsv", 2)]
