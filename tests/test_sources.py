"""Tests for readers, writers, raw file ingestion and the CLI."""

import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from groundstop import cli
from groundstop.catalog import get_all_jobs
from groundstop.flights.layout import CLEANED_SCHEMA
from groundstop.plans import cleaning, features, ingest
from groundstop.runtime import get_partition_count, create_local_df
from groundstop.sources import raw_files, tables
from groundstop.sources.csv_files import read_csv, write_csv
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import to_ddl
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_reference_sql,
)

FLIGHT_HEADER = (
    "MONTH,DAY,AIRLINE,FLIGHT_NUMBER,TAIL_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,SCHEDULED_TIME,Flight_Status,"
    "CANCELLATION_REASON,AIR_SYSTEM_DELAY,SECURITY_DELAY,AIRLINE_DELAY,LATE_AIRCRAFT_DELAY,WEATHER_DELAY,DISTANCE"
)


def test_csv_round_trips_strings_numbers_and_timestamps(spark, tmp_path):
    rng = random.Random(9)
    # Synthetic fuzz strings built from the characters most likely to break CSV handling.
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "a",
        "#",
        "\0",
        "﻿",
        "é",
        "NA",
        "null",
        " ",
        "😀",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)),
    ]
    timestamp = datetime(2020, 3, 8, 2, 30)
    rows = [
        (
            text,
            row_id,
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300),
            timestamp.replace(microsecond=row_id),
            text,
        )
        for row_id, text in enumerate(texts)
    ]
    df = create_local_df(
        spark, rows, "first string, id int, x double, at timestamp_ntz, last string"
    )
    write_csv(df, str(tmp_path / "csv"))
    actual_rows = read_csv(spark, str(tmp_path / "csv"), df.schema).collect()
    assert sorted(map(tuple, actual_rows), key=lambda row: row[1]) == rows


@pytest.mark.parametrize("line_break", [False, True])
def test_large_csv_is_splittable_unless_it_has_multiline_fields(
    spark, tmp_path, request, line_break
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    rng = random.Random(4)
    # Synthetic fuzz strings.
    tokens = ['"', ",", "\\", "\r", "\t", " ", "a", "#", "\0", "\ufeff", "é", "NA"]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)),
    ]
    rows = [
        (text, row_id, text)
        for row_id, text in enumerate([*texts, "a\nb" * line_break])
    ]
    df = create_local_df(spark, rows, "first string, id int, last string")
    write_csv(df, str(tmp_path / "csv"))
    actual_df = read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert (get_partition_count(actual_df) == 1) == line_break
    assert sorted(map(tuple, actual_df.collect()), key=lambda row: row[1]) == rows
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(
            spark, str(tmp_path / "csv"), "last string, id int, first string"
        ).select("id").collect()


def test_read_csv_raises_on_header_schema_mismatch(spark, tmp_path):
    write_csv(create_local_df(spark, [(1, 2)], "a int, b int"), str(tmp_path / "csv"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path / "csv"), "b int, a int").collect()


def test_cleaning_overwrites_partial_output_and_preserves_unrelated_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "flights_cleaned").mkdir()
    (tmp_path / "flights_cleaned" / "part-0.csv").write_text("row_id\n1\n")
    (tmp_path / "notes.txt").write_text("mine")
    cleaned_df = cleaning.clean_flights(spark, awkward_dir, tmp_path)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "flights_cleaned"), to_ddl(CLEANED_SCHEMA)),
        cleaned_df,
    )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_read_table_raises_with_missing_column_name(spark, awkward_dir, tmp_path):
    incomplete_df = tables.read_table(spark, awkward_dir, "flights").drop("tail_number")
    OutputFolder(spark, tmp_path).write_table("flights.parquet", incomplete_df)
    with pytest.raises(ValueError, match="tail_number"):
        tables.read_table(spark, tmp_path, "flights")


def test_code_sheets_are_read_by_position_and_must_have_two_columns(spark, tmp_path):
    sheet_df = create_local_df(
        spark,
        [(1, 10397, "Port", "x")],
        "line_no int, Code int, `Descr.` string, extra string",
    )
    OutputFolder(spark, tmp_path).write_tables(
        **{"wide.parquet": sheet_df, "fine.parquet": sheet_df.drop("extra")}
    )
    codes = collect_rows(tables.read_code_sheet(spark, tmp_path, "fine"))
    assert codes == [{"line_no": 1, "iata_code": "10397", "airport": "Port"}]
    with pytest.raises(ValueError, match="two columns"):
        tables.read_code_sheet(spark, tmp_path, "wide")


def test_ingest_quarantines_invalid_lines_and_can_be_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        results = index_by_key(
            ingest.flights_csv_ingest(spark, awkward_dir, tmp_path), "line_id"
        )
    output = OutputFolder(spark, tmp_path)
    accepted, rejected = (
        index_by_key(output.read_table(name), "line_id")
        for name in ("accepted_flights", "quarantine")
    )
    assert set(accepted) == {
        line_id for line_id, row in results.items() if row["verdict"] == "ok"
    }
    assert set(rejected) == set(results) - set(accepted)
    assert {row["verdict"] for row in rejected.values()} == {
        "bad_shape",
        "bad_number",
        "missing_value",
        "bad_label",
    }
    assert all(
        row["line_text"] and row["file_name"] and row["line_no"]
        for row in rejected.values()
    )


def test_rerun_archives_previous_output_and_can_use_it_as_input(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    first_df = output.write_table("numbers", spark.range(3))
    (tmp_path / "numbers" / "_remark").write_text("mine")
    second_df = output.write_table("numbers", first_df.selectExpr("id + 10 AS id"))
    (archive_dir,) = (tmp_path / "_earlier" / "numbers").iterdir()
    assert_same_rows(second_df, spark.range(10, 13))
    assert_same_rows(spark.read.parquet(str(archive_dir)), spark.range(3))
    assert (archive_dir / "_remark").read_text() == "mine"


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.write_table("numbers", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError), match="on purpose"):
        output.write_table(
            "numbers", spark.range(3).where("assert_true(id < 2, 'on purpose') IS NULL")
        )
    assert_same_rows(output.read_table("numbers"), spark.range(3))


def test_invalid_dates_are_reported(spark, awkward_dir, tmp_path):
    rows = features.date_features(spark, awkward_dir, tmp_path).collect()
    invalid_ids = {row.row_id for row in rows if not row.flight_date}
    assert (
        invalid_ids
        and set(
            index_by_key(
                OutputFolder(spark, tmp_path).read_table("impossible_dates"), "row_id"
            )
        )
        == invalid_ids
    )


def test_import_casts_types_and_numbers_rows_in_source_order_across_splits(
    spark, tmp_path
):
    (tmp_path / "raw").mkdir()
    for name, numbers in (("a.csv", range(1, 301)), ("b.csv", range(301, 1001))):
        lines = [
            f"1,2,AA,{number},NA,007,B,60,0,,,,,,,100,{number}.5" for number in numbers
        ]
        (tmp_path / "raw" / name).write_text(
            "\n".join([f"{FLIGHT_HEADER},TAXI_OUT", *lines])
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        flights = raw_files.import_table(
            spark, "flights", tmp_path / "raw", tmp_path
        ).collect()
        lines = raw_files.import_table(
            spark, "flight_csv_lines", tmp_path / "raw", tmp_path
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert len(flights) == 1000
    assert all(row.row_id == row.flight_number == row.taxi_out - 0.5 for row in flights)
    parsed_values = {
        (row.flight_month, row.tail_number, row.origin_airport, row.scheduled_time)
        for row in flights
    }
    assert parsed_values == {(1, None, "007", 60.0)}
    assert [row.line_no for row in sorted(lines)] == [*range(1, 302), *range(1, 702)]
    assert all((row.line_no == 1) == row.line_text.startswith("MONTH") for row in lines)


def test_import_raises_on_invalid_value(spark, tmp_path):
    (tmp_path / "flights.csv").write_text(
        f"{FLIGHT_HEADER}\nMay,2,AA,1,T,A,B,60,0,,,,,,,100\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="flight_month"):
        raw_files.import_table(spark, "flights", tmp_path / "flights.csv", tmp_path)


def test_cli_runs_job_and_saves_result(spark, small_dir, tmp_path, capsys):
    cli.main(["class_balance", small_dir, "--output-dir", str(tmp_path)])
    assert "flight_share" in capsys.readouterr().out
    saved_df = OutputFolder(spark, tmp_path).read_table("results/class_balance")
    assert_same_rows(saved_df, run_reference_sql(small_dir, "class_balance"))


def test_cli_lists_all_jobs_and_parses_job_parameters():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in get_all_jobs())
    args = parser.parse_args(
        ["minority_neighbours", "data", "--features", "a", "b", "--neighbours", "3"]
    )
    assert (args.data_dir, args.features, args.neighbours) == ("data", ["a", "b"], 3)
