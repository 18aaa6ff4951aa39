"""Readers, result files and the shared folder. The malformed lines are made up for the tests."""

import json
import math
import random
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from fourmill.settings import ROWS_PER_TASK, configured
from fourmill.sources import formats
from fourmill.sources.filesystem import FileSystem
from fourmill.sources.key_value import read_key_value, write_key_value
from fourmill.sources.lines import Archive, as_numbered_lines, read_lines, scan_text
from fourmill.sources.scratch import get_checkpoint_root
from fourmill.sources.tables import create_local_df
from tests import odd_rows
from tests.support import assert_rows, rows, write_file, write_tables


def test_preserves_commas_and_quotes_in_titles(spark, tmp_path):
    movies_df = formats.read_tagged_text(
        spark, write_file(tmp_path / "m.csv", odd_rows.MOVIE_FILE)
    )
    assert rows(movies_df)[1:3] == [
        ("m.csv", 2, "Night of the Night, The (2001)", "Drama"),
        ("m.csv", 3, 'The Fall of "Iron Train": What, Now? (2015)', "Action"),
    ]


def test_reads_samples_with_custom_feature_count(spark, tmp_path):
    path = write_file(
        tmp_path / "s.csv", ["Id,x,y,label", "1, .5,2e1 ,NA,extra", "2,1,1,"]
    )
    samples_df = formats.read_samples(spark, path, n_features=2).drop("file_name")
    assert rows(samples_df) == [(1, [0.5, 20.0], "NA"), (2, [1.0, 1.0], None)]


@pytest.mark.parametrize(
    ("reader", "good", "bad"),
    [
        (formats.read_tagged_text, "1,A,B", "1,A"),
        (formats.read_edge_list, "1 2", "1"),
        (formats.read_samples, "1,1,1,1,1,a", "1,1,x,1,1,a"),
        (formats.read_matrix, "1 2", "1 nan"),
    ],
)
def test_readers_fail_on_malformed_line_only_in_strict_mode(
    spark, tmp_path, reader, good, bad
):
    path = write_file(tmp_path / "input.txt", [good, bad])
    assert reader(spark, path, strict=False).count() == 1
    with pytest.raises(PySparkException, match="malformed line"):
        reader(spark, path).count()


def test_lines_are_numbered_across_splits(spark, tmp_path):
    expected = []
    for subdir, line_count in (("a", 3000), ("b", 700)):
        lines = [
            f"{subdir}{line_no}" * (line_no % 3) for line_no in range(1, line_count + 1)
        ]
        write_file(tmp_path / subdir / "same name.txt", lines)
        expected += [
            ("same name.txt", *numbered_line)
            for numbered_line in enumerate(lines, start=1)
        ]
    paths = [tmp_path / "a", tmp_path / "b"]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        assert read_lines(spark, paths).rdd.getNumPartitions() > 10
        assert_rows(as_numbered_lines(scan_text(spark, paths)), expected)


def test_archive_round_trip_preserves_lines_and_order_for_any_file_name(
    spark, tmp_path
):
    names = [
        "plain.txt",
        "a b+%41é=[1].txt",
        "_a.txt",
        ".a",
        "a:b.txt",
        "a.gz",
        "7",
        "x" * 255,
    ]
    texts = ["\ufeffmarked", "", "\x1bescaped", "\ufeff", "last"]
    lines = [
        (name, line_no, text)
        for name in names
        for line_no, text in enumerate(texts, start=1)
    ]
    archive_rows = [
        (line_id, name, text) for line_id, (name, _, text) in enumerate(lines)
    ]
    tables_dir = write_tables(tmp_path, movie_lines=reversed(archive_rows))
    restored_df = scan_text(spark, Archive(f"{tables_dir}/movie_lines.parquet"))
    assert_rows(as_numbered_lines(restored_df), lines)


def make_skewed_archive(directory):
    """Write a skewed archive in random row order and return it with its expected numbered lines."""
    sizes = {"long é.txt": 3000, "also long": 900, "short": 20}
    lines = [
        (name, n + 1, f"{n}" * (n % 4))
        for name, size in sizes.items()
        for n in range(size)
    ]
    archive_rows = [(20 * n + len(name), name, text) for name, n, text in lines]
    random.Random(0).shuffle(archive_rows)
    return (
        Archive(
            f"{write_tables(directory, movie_lines=archive_rows)}/movie_lines.parquet"
        ),
        lines,
    )


def test_large_file_is_sorted_in_parts_and_concatenated(spark, tmp_path):
    archive, lines = make_skewed_archive(tmp_path)
    with configured(spark, {ROWS_PER_TASK.key: 250}):
        restored_df = scan_text(spark, archive)
    names = [Path(file).name for file in restored_df.inputFiles()]
    assert len(names) == 3 and names.count("joined.txt") == 2
    assert_rows(as_numbered_lines(restored_df), lines)


@pytest.mark.parametrize("can_concatenate", [False, True])
def test_part_files_on_remote_file_systems_are_small_and_ordered(
    spark, tmp_path, can_concatenate
):
    archive, lines = make_skewed_archive(tmp_path)
    with (
        configured(spark, {ROWS_PER_TASK.key: 250}),
        mock.patch.object(FileSystem, "is_mounted", False),
        mock.patch.object(FileSystem, "can_concatenate", return_value=can_concatenate),
        mock.patch.object(FileSystem, "concatenate") as mock_concatenate,
    ):
        restored_df = scan_text(spark, archive)

    def read_file_lines(file):
        return Path(urlparse(file).path).read_text().splitlines()

    assert (
        max(len(read_file_lines(file)) for file in restored_df.inputFiles()) < 2 * 250
    )
    assert_rows(as_numbered_lines(restored_df), lines)
    concatenated = [
        sum(map(read_file_lines, call.args[0]), [])
        for call in mock_concatenate.call_args_list
    ]
    texts = [text for *_, text in lines]
    assert sorted(concatenated) == [texts[:900], texts[:3000]] * can_concatenate


@pytest.mark.parametrize(
    ("key_type", "value_type", "pairs"),
    [
        (
            "string",
            "array<string>",
            [('a\t"\\\n]', ["[", "é\u2028"]), ("", []), ("NaN", None)],
        ),
        ("double", "array<bigint>", [(1e-7, [5]), (13.0, None), (math.inf, [2**62])]),
    ],
)
def test_key_value_files_contain_valid_json_and_round_trip(
    spark, tmp_path, key_type, value_type, pairs
):
    output_dir = tmp_path / "out"
    df = create_local_df(spark, pairs, f"k {key_type}, v {value_type}")
    write_key_value(df, str(output_dir), "k", "v")
    lines = [
        line
        for part in output_dir.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    parsed = [
        tuple(
            json.loads(field, parse_constant=pytest.fail) for field in line.split(b"\t")
        )
        for line in lines
    ]
    assert dict(parsed) == dict(pairs)
    assert_rows(read_key_value(spark, output_dir, key_type, value_type), pairs)


def session_without_checkpoints(master, shared_dir=None):
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = shared_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    get_checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session_without_checkpoints(master))


def test_local_session_uses_temporary_checkpoint_dir():
    session = session_without_checkpoints("local[2]")
    get_checkpoint_root(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
