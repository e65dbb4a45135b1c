"""The command line runs its jobs on files."""

from __future__ import annotations

import os
import re
import subprocess
import sys

from tally.sources.schema import SALES_NAMES

RHYME = [
    "Humpty Dumpty sat on a wall,",
    "Humpty Dumpty had a great fall.",
    "All the king's horses and all the king's men",
    "Couldn't put Humpty together again.",
]


def test_word_count_program(tmp_path):
    (tmp_path / "rhyme.txt").write_text("\n".join(RHYME) + "\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "tally", "word-count", "local[2]", str(tmp_path / "rhyme.txt")],
        capture_output=True, text=True, env=env, timeout=300, cwd=repo,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    rows = [line.split("|")[1:4] for line in done.stdout.splitlines() if line.startswith("|") and "form" not in line]
    got = {(f.strip(), w.strip(), int(c)) for f, w, c in rows}
    forms = ("reduce", "dataset", "sql", "typed", "column")
    assert got == {(f, w, c) for f in forms for w, c in (("Humpty", 3), ("Dumpty", 2))}


def test_export_load_command(tmp_path, sf001):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    table = tmp_path / "records"
    done = subprocess.run(
        [sys.executable, "-m", "tally", "export-load", "--lines", os.path.join(sf001, "export_lines.parquet"),
         "--table", str(table), "--master", "local[2]"],
        capture_output=True, text=True, env=env, timeout=300, cwd=repo,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "records loaded:" in done.stderr
    assert any(p.name.startswith("part-") for p in table.iterdir())
    assert any(p.name.startswith("part-") for p in (tmp_path / "records_rejected").iterdir())


def test_city_score_report_command(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    # An export file made up for the test: three records, one of them from another country.
    record = {"country": "United States", "state": "Ohio", "city": "Dayton", "quantity": "2"}
    records = [record, dict(record, quantity="3"), dict(record, country="France")]
    lines = ["\t".join(SALES_NAMES)] + ["\t".join(r.get(n, "") for n in SALES_NAMES) for r in records]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_text("\n".join(lines) + "\n")
    done = subprocess.run(
        [sys.executable, "-m", "tally", "city-score-report", "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out"), "--master", "local[2]"],
        capture_output=True, text=True, env=env, timeout=300, cwd=repo,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert re.search(r"\b3\b", next(line for line in done.stderr.splitlines() if "records" in line))
    (part,) = (tmp_path / "out").glob("part-*")
    rows = [line.split("\t") for line in part.read_text().splitlines()]
    assert len(rows) == 2 and dict(zip(*rows, strict=True))["orders"] == "5"
