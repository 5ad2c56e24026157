"""Tests for the compression that limits disk usage when exporting large tables."""

import csv
import gzip

from groundstop.runtime import create_local_df
from groundstop.sources import csv_files
from groundstop.sources.outputs import OutputFolder
from tests.support import assert_same_rows


def test_multi_file_csv_export_is_gzipped_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 100)
    # Synthetic strings that cover CSV edge cases.
    texts = [None, "", 'a,"b"', "two\nlines", " é "]
    df = create_local_df(
        spark,
        [(row_id, texts[row_id % 5]) for row_id in range(250)],
        "id int, text string",
    )
    path = OutputFolder(spark, tmp_path).write_csv("table", df)
    part_files = list((tmp_path / "table").glob("part-*"))
    assert [file.suffix for file in part_files] == [".gz"] * 3
    with gzip.open(part_files[0], "rt", encoding="utf-8", newline="") as lines:
        assert (
            next(csv.reader(lines))
            == csv_files.read_csv_header(spark, path)
            == ["id", "text"]
        )
    assert_same_rows(csv_files.read_csv(spark, path, df.schema), df)
