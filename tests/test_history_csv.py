"""Writing and loading folders of CSV histories. The broken files are made up for the tests."""

import gzip
import logging

import pytest
from pyspark.sql.functions import lit

from tests.building import pages
from tests.comparing import assert_same_rows, physical_plan
from wickline.sources import history_folder
from wickline.sources.history_folder import restore_folder

HEADER = "timestamp,open,high,low,close,volume"
FULL_HEADER = (
    "open_time,open,high,low,close,volume,close_time,quote_asset_volume,num_trades,taker_buy_base,taker_buy_quote,"
    "ignore,symbol"
)
ARCHIVE_SCHEMA = "file_name string, content string"


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "my histories+"
    path.mkdir()
    return path


def test_whole_file_read_of_small_files_matches_text_source(spark, folder, monkeypatch):
    bom = "\ufeff".encode()
    contents = [
        bom + b"\na\r\nb\rc\n\n d\x0be ",
        bom * 2 + b"f\n" + bom,
        "星\u2028\x85g\r".encode(),
        bom,
        b"",
    ]
    for i, content in enumerate([*contents, b"long\n" * 20]):
        (folder / f"{i}.csv").write_bytes(content)
    expected_df = (
        spark.read.text(str(folder))
        .selectExpr("_metadata.file_path", "0L", "value")
        .filter("value != ''")
    )
    for threshold_bytes, has_large_files in ((100, False), (99, True), (0, True)):
        monkeypatch.setattr(history_folder, "SHORT_FILE_BYTES", threshold_bytes)
        lines_df = history_folder.read_lines(spark, str(folder))
        assert_same_rows(lines_df, expected_df)
        assert ("Scan text" in physical_plan(lines_df)) == has_large_files


def test_small_gzip_part_file_is_decompressed(spark, folder):
    (folder / "A_1m.csv").mkdir()
    (folder / "A_1m.csv" / "part-0.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    (folder / "B_1m.csv").write_text("c\n")
    assert_same_rows(
        history_folder.read_lines(spark, str(folder)).select("line"),
        [("a",), ("b",), ("c",)],
    )


def test_archive_is_restored_as_one_plain_file_per_history(spark, folder):
    contents = {f"S{i}_1m.csv": f"{HEADER}\r\n{i},1,2,3,4,5" for i in range(20)}
    archive_df = spark.createDataFrame(contents.items(), ARCHIVE_SCHEMA)
    output_dir = folder / "restored"
    restore_folder(archive_df, str(output_dir))
    assert sorted(output_dir.rglob("*")) == sorted(
        output_dir / f"file_name={name}" for name in contents
    )
    with pytest.raises(FileExistsError):
        restore_folder(archive_df.withColumn("content", lit("")), str(output_dir))
    for name, content in contents.items():
        assert (
            output_dir / f"file_name={name}"
        ).read_bytes() == f"{content}\n".encode()
