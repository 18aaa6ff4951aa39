"""The file jobs from end to end. The malformed lines are made up for the tests."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import udf

from fourmill import cli
from fourmill.jobs import catalog
from fourmill.jobs.audit import MALFORMED_LINES
from fourmill.jobs.runner import (
    MALFORMED,
    RESULT,
    MalformedInput,
    read_result,
    run_job,
    run_jobs,
)
from fourmill.plans.files import audit_input_lines, load_link_files, load_movie_files
from fourmill.settings import ROWS_PER_TASK, configured
from fourmill.sources.store import Store
from tests.odd_rows import FLOWER_FILE, LINK_FILE, MATRIX_FILE, MOVIE_FILE
from tests.support import Stop, rows, snapshot_mtimes, write_file, write_tables


def read_result_lines(spark, output_dir):
    (result_dir,) = Store(spark, output_dir).folders(RESULT)
    part_files = Path(result_dir).glob("part-*")
    return sorted(line for file in part_files for line in file.read_text().splitlines())


@pytest.mark.parametrize(
    ("job", "lines", "expected"),
    [
        (
            catalog.GenreKeywords(),
            MOVIE_FILE,
            [
                '"(no genres listed):"\t["dont","stop"]',
                '"Action:"\t["train","fall","iron","ironmans","night"]',
                '"Drama:"\t["night","train","bakers","nuit"]',
                '"Musical:"\t["fly","gon","na"]',
            ],
        ),
        (
            catalog.ReverseLinks(),
            LINK_FILE,
            ['"2"\t["1","1","4"]', '"3"\t["1","10","2","3"]'],
        ),
        (catalog.ClassifyFlowers(k=1), FLOWER_FILE, ['[5]\t"a"', '[6]\t"c"']),
        (catalog.ClassifyFlowers(k=2), FLOWER_FILE, ['[5]\t"b"', '[6]\t"c"']),
        (catalog.ClassifyFlowers(), FLOWER_FILE, ['[5]\t"c"', '[6]\t"c"']),
        (catalog.FrobeniusNorm(), MATRIX_FILE, ["13.0\tnull"]),
        (catalog.FrobeniusNorm(), [""], ["0.0\tnull"]),
        (catalog.FrobeniusNorm(), ["1e200"], ["1e999\tnull"]),
        (catalog.FrobeniusNorm(), ["n/a"], []),
    ],
)
def test_writes_expected_lines(spark, tmp_path, job, lines, expected):
    report = run_job(
        spark, job, write_file(tmp_path / "input.txt", lines), tmp_path / "out"
    )
    assert read_result_lines(spark, tmp_path / "out") == expected
    assert (report.lines_read, report.lines_written) == (len(lines), len(expected))


def test_multi_chunk_hub_produces_one_line_and_one_row(spark, tmp_path):
    in_degrees = {"hub": 103, 'a"b': 20, "full": 10, "small": 9}
    inlinks = {
        dst: sorted(str(n % 70) for n in range(degree))
        for dst, degree in in_degrees.items()
    }
    path = write_file(
        tmp_path / "in.txt", (f"{src} {dst}" for dst in inlinks for src in inlinks[dst])
    )
    with configured(spark, {ROWS_PER_TASK.key: 10}):
        assert (
            run_job(spark, "reverse_links_job", path, tmp_path / "out").lines_written
            == 4
        )
    lines = read_result_lines(spark, tmp_path / "out")
    assert [tuple(map(json.loads, line.split("\t"))) for line in lines] == sorted(
        inlinks.items()
    )
    assert rows(read_result(spark, "reverse_links_job", tmp_path / "out")) == sorted(
        inlinks.items()
    )


def test_archive_load_is_idempotent(spark, small_tables, tmp_path):
    first_result = rows(load_link_files(spark, small_tables, str(tmp_path)))
    mtimes_before = snapshot_mtimes(tmp_path)
    assert rows(load_link_files(spark, small_tables, str(tmp_path))) == first_result
    assert (
        snapshot_mtimes(tmp_path) == mtimes_before
        and len(list((tmp_path / RESULT).iterdir())) == 1
    )


def test_loader_and_audit_handle_byte_order_mark_consistently(spark, tmp_path):
    lines = [(1, "m.csv", "\ufeff1,a,b"), (2, "m.csv", "2,c,d")]
    data_dir = write_tables(tmp_path, movie_lines=lines)
    assert rows(load_movie_files(spark, data_dir)) == [("m.csv", 2, "c", "d")]
    assert rows(audit_input_lines(spark, data_dir).select("accepted", "skipped")) == [
        (1, 1)
    ]


def test_malformed_lines_are_quarantined(spark, tmp_path):
    path = write_file(tmp_path / "links.txt", ["# comment", "1 2", "lonely"])
    assert (
        run_job(spark, "load_link_files", path, tmp_path / "out").lines_malformed == 1
    )
    malformed_df = Store(spark, tmp_path / "out").read(MALFORMED)
    assert rows(malformed_df) == [("links.txt", "lonely", "a source without a target")]
    with pytest.raises(MalformedInput):
        run_job(spark, "load_link_files", path, tmp_path / "out", strict=True)


@pytest.mark.parametrize(
    ("job", "lines", "bad", "strict"),
    [
        ("genre_keywords_job", MOVIE_FILE, ["9,cut off"], False),
        ("reverse_links_job", LINK_FILE, ["lonely"], False),
        ("classify_flowers_job", FLOWER_FILE, ["9,1,x,1,1,a"], False),
        ("frobenius_norm_job", MATRIX_FILE, ["1 x"], False),
        ("load_flower_files", FLOWER_FILE, ["9,1,x,1,1,a"], False),
        ("load_matrix_files", MATRIX_FILE, ["1 x", "1 x"], False),
        ("load_link_files", LINK_FILE, [], True),
    ],
)
def test_input_is_scanned_once(spark, tmp_path, job, lines, bad, strict):
    lines_scanned = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_line(line):
        lines_scanned.add(1)
        return line

    def scan_with_counter(spark, path):
        value = count_line.asNondeterministic()("value").alias("value")
        return spark.read.text(path).select(value, "_metadata")

    path = write_file(tmp_path / "in.txt", [*lines, *bad])
    with mock.patch("fourmill.jobs.runner.scan_text", scan_with_counter):
        report = run_job(spark, job, path, tmp_path / "out", strict)
    assert lines_scanned.value == report.lines_read == len(lines) + len(bad)
    assert [
        row[1] for row in rows(Store(spark, tmp_path / "out").read(MALFORMED))
    ] == bad
    assert read_result(spark, job, tmp_path / "out").count() == report.lines_written > 0
    assert Store(spark, tmp_path / "out").stale_folders() == []


def test_strict_mode_fails_without_writing_output(spark, tmp_path):
    path = write_file(tmp_path / "matrix.txt", ["1 2", "3 x"])
    with pytest.raises(MalformedInput, match="matrix.txt.*3 x"):
        run_job(spark, "frobenius_norm_job", path, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()


def test_rerun_is_noop_unless_input_changes(spark, tmp_path):
    path = write_file(tmp_path / "links.txt", ["1 2"])
    output_dir = tmp_path / "out"
    run_job(spark, "load_link_files", path, output_dir)
    mtimes_before = snapshot_mtimes(output_dir)
    run_job(spark, "load_link_files", path, output_dir)
    assert snapshot_mtimes(output_dir) == mtimes_before
    write_file(tmp_path / "links.txt", ["30 40"])
    run_job(spark, "load_link_files", path, output_dir)
    assert rows(read_result(spark, "load_link_files", output_dir)) == [
        ("links.txt", "30", "40")
    ]


def test_interrupted_run_resumes_from_unfinished_job(spark, tmp_path):
    jobs = [
        ("reverse_links_job", write_file(tmp_path / "links.txt", LINK_FILE)),
        ("frobenius_norm_job", write_file(tmp_path / "matrix.txt", MATRIX_FILE)),
    ]
    output_dir = tmp_path / "out"

    def interrupt_second_job(report):
        if report.job_name == "frobenius_norm_job":
            raise Stop

    with pytest.raises(Stop):
        run_jobs(spark, jobs, output_dir, before_publish=interrupt_second_job)
    with pytest.raises(FileNotFoundError):
        read_result(spark, "frobenius_norm_job", output_dir / "frobenius_norm_job")
    mtimes_before = snapshot_mtimes(output_dir / "reverse_links_job")
    assert [report.finished_in_run for report in run_jobs(spark, jobs, output_dir)] == [
        1,
        2,
    ]
    assert snapshot_mtimes(output_dir / "reverse_links_job") == mtimes_before
    assert read_result_lines(spark, output_dir / "frobenius_norm_job") == ["13.0\tnull"]


def test_audit_stores_every_malformed_line_with_reason(spark, odd_tables, tmp_path):
    counts = audit_input_lines(spark, odd_tables, str(tmp_path)).collect()
    malformed_rows = Store(spark, tmp_path).read(MALFORMED_LINES).collect()
    assert len(malformed_rows) == sum(row.malformed for row in counts)
    reasons = {(row.input_name, row.line_text): row.reason for row in malformed_rows}
    assert reasons["matrix_lines", "1e999"] == "a cell is too large"
    assert reasons["flower_lines", "7x,1,1,1,1,a"] == "the id is not 1 to 18 digits"


def test_cli_runs_jobs(spark, tmp_path, capsys):
    first_path = write_file(tmp_path / "a.csv", ["1,Red Red Moon,Drama"])
    second_path = write_file(tmp_path / "b.csv", ["2,Sea Sea,Drama", "3,cut off"])
    args = [
        "run",
        f"genre_keywords_job={first_path}",
        f"genre_keywords_job={second_path}",
        "-k",
        "1",
    ]
    args += ["--stop-words", write_file(tmp_path / "stop.txt", ["red"])]
    args += ["--output", str(tmp_path / "out")]
    assert cli.main([*args, "--strict"]) == 1
    assert cli.main(args) == 0
    assert json.loads(capsys.readouterr().out)["lines_malformed"] == 1
    assert read_result_lines(spark, tmp_path / "out" / "genre_keywords_job") == [
        '"Drama:"\t["sea"]'
    ]


def test_cli_lists_and_runs_plans(spark, small_tables, tmp_path, capsys):
    cli.main(["list"])
    assert "feature_bounds" in capsys.readouterr().out
    cli.main(
        [
            "plan",
            "feature_bounds",
            "--tables",
            small_tables,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
