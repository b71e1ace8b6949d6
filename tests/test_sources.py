"""Test CSV I/O, roster file parsing, input validation and output tables."""

from __future__ import annotations

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from courtsight.plans import ingest, reports
from courtsight.runtime import create_small_dataframe
from courtsight.sources.csv_files import read_csv, write_csv
from courtsight.sources.outputs import Outputs
from courtsight.sources.roster_files import roster_lines
from courtsight.sources.schemas import HISTORY_TABLES
from courtsight.sources.tables import InputError, validate_tables, read_table
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
    settings,
    table,
    write_inputs,
)

# Synthetic test data: strings that CSV readers often corrupt.
EDGE_CASE_STRINGS = [
    *(" padded ", "\t", "a,b", "#1", "null", "None"),
    *('say "hi"', '"', '""', "back\\", '\\"'),
    *("two\nlines", "a\r\nb", "a\rb", "end\r"),
    *("é", "﻿marked", "a\0b"),
]
TEAM_SCHEMA = "tmname string, season int"


def write_csv_file(folder: Path, text: str, name: str = "teams.csv") -> str:
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


@pytest.mark.parametrize("dialect", [{"quote_all": True}, {"line_end": "\r\n"}])
def test_csv_round_trip_preserves_text(spark, tmp_path, dialect):
    records = [(text, n, text) for n, text in enumerate([*EDGE_CASE_STRINGS, None])]
    df = create_small_dataframe(
        spark, [*records, ("", None, "")], "first string, n int, last string"
    )
    write_csv(df, str(tmp_path / "t.csv"), **dialect)
    loaded_df = read_csv(spark, str(tmp_path / "t.csv"), df.schema, multi_line=True)
    assert set(collect_sorted_rows(loaded_df)) == {*records, (None, None, None)}


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_is_splittable_unless_multiline(spark, tmp_path, multi_line):
    texts = [
        text for text in EDGE_CASE_STRINGS if multi_line or not set(text) & set("\r\n")
    ]
    df = create_small_dataframe(spark, enumerate(texts * 20), "n int, text string")
    write_csv(df.coalesce(1), str(tmp_path / "t.csv"), line_end="\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = read_csv(
            spark, str(tmp_path / "t.csv"), df.schema, multi_line=multi_line
        )
        assert (loaded_df.rdd.getNumPartitions() == 1) == multi_line
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("header", "body"),
    [
        ("year,name\n", "1,x\r\n"),
        ("year,name\r\n", "1,x\n"),
        ("year,name\n", "1,x\n   \n\r\n"),
        ("year,name\r\n", '1,"x"\r'),
    ],
)
def test_handles_mixed_line_endings_and_blank_lines_at_any_file_size(
    spark, tmp_path, header, body
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for num_rows in (1, 1_000):
            path = write_csv_file(tmp_path, header + body * num_rows, f"{num_rows}.csv")
            assert (
                collect_sorted_rows(
                    read_csv(spark, path, StructType.fromDDL(TEAM_SCHEMA))
                )
                == [("x", 1)] * num_rows
            )


def test_resolves_columns_by_name_or_alias_ignoring_case(spark, tmp_path):
    path = write_csv_file(tmp_path, '\ufeff"YEAR",extra,Name\r\n11,x,Comets \r\n')
    assert collect_sorted_rows(
        read_csv(spark, path, StructType.fromDDL(TEAM_SCHEMA))
    ) == [("Comets ", 11)]


def test_error_names_missing_file_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"), StructType.fromDDL(TEAM_SCHEMA))
    with pytest.raises(InputError, match="season"):
        read_csv(
            spark,
            write_csv_file(tmp_path, "name\nComets\n"),
            StructType.fromDDL(TEAM_SCHEMA),
        )


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        ("name,year\nComets,XI\n", "column season needs int values, not XI"),
        ("name,year\nComets,1.5\n", "not 1.5"),
        ("name,year\nComets,1,surplus\n", "MALFORMED"),
        ('name,year\n"two\nlines",1\n', "MALFORMED"),
        ("year,name\n1,2\n", "header does not conform"),
    ],
)
def test_malformed_csv_fails_to_load(spark, tmp_path, second_file, complaint):
    write_csv_file(tmp_path, "name,year\nRockets,1\nRockets,2\nRockets,3\n", "a.csv")
    write_csv_file(tmp_path, second_file, "b.csv")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), StructType.fromDDL(TEAM_SCHEMA)).collect()


def test_loaded_history_is_valid_input_for_downstream_jobs(spark, one_league, tmp_path):
    for name in HISTORY_TABLES:
        df = read_table(spark, one_league, name)
        reordered_df = df.select(*[column.upper() for column in reversed(df.columns)])
        write_csv(reordered_df, str(tmp_path / "csv" / f"{name}.csv"), quote_all=True)
    tables_dir = str(tmp_path / "tables")
    totals_df = ingest.load_history(spark, str(tmp_path / "csv"), tables_dir)

    expected_wins_df = read_table(spark, one_league, "coaches").selectExpr(
        "count(*)", "double(sum(won))"
    )
    actual_wins_df = totals_df.filter("table_name = 'coaches' AND column_name = 'won'")
    assert collect_sorted_rows(
        actual_wins_df, "n_rows", "total"
    ) == collect_sorted_rows(expected_wins_df)
    validate_tables(spark, tables_dir, HISTORY_TABLES)
    assert_same_rows(
        reports.titles(spark, tables_dir), run_reference_sql(one_league, "titles")
    )
    assert reports.metrics_by_scaler(spark, tables_dir).isEmpty()


def test_append_new_season_is_idempotent(spark, one_league, tmp_path):
    for _ in range(2):
        ingest.append_new_season(spark, one_league, tmp_path)
    extended_dir = str(tmp_path / "extended")
    validate_tables(spark, extended_dir, HISTORY_TABLES)
    for name, sources in {
        "teams": ["teams", "roster_teams"],
        "players": ["players"],
    }.items():
        row_counts = [
            read_table(spark, one_league, source).count() for source in sources
        ]
        assert read_table(spark, extended_dir, name).count() == sum(row_counts)


def test_load_new_season_accepts_export_headers(spark, tmp_path):
    write_csv_file(
        tmp_path, "playerID,year,stint,tmID,lgID\r\np,11,0,T,L\r\n", "players_teams.csv"
    )
    write_csv_file(
        tmp_path, "coachID,year,tmID,lgID,stint\r\nc,11,T,L,0\r\n", "coaches.csv"
    )
    write_csv_file(
        tmp_path,
        "year,lgID,tmID,franchID,confID,name,arena\r\n11,L,T,F,EA,Owls ,Hall\r\n",
    )
    assert collect_sorted_rows(ingest.load_new_season(spark, str(tmp_path))) == [
        ("roster_coaches", "c", 11, 0, "T", "L", None, None, None, None),
        ("roster_players", "p", 11, 0, "T", "L", None, None, None, None),
        ("roster_teams", None, 11, None, "T", "L", "F", "EA", "Owls ", "Hall"),
    ]


def test_roster_lines_are_parsed_with_per_file_headers(spark):
    # Synthetic test data: roster files covering each kind of malformed input.
    header = "playerID,year,stint,tmID,lgID"
    malformed_lines = [
        'a"b,11,0,T,L',
        '"a,11,0,T,L',
        '"a"b,11,0,T,L',
        "a,11,0,T",
        "a,11,0,T,L,x",
        " ",
    ]
    malformed_lines += [
        '"",11,0,T,L',
        "a,XI,0,T,L",
        "a,11,-1,T,L",
        "a,1234567890,0,T,L",
        "a,\u0661,0,T,L",
    ]
    file_contents = [
        '\ufeffLGID,"tmid",note,Stint,year,playerID,year\r\n\r\nL, T,"x,""y""",007,"11","a""b",12',
        "\n".join([header, *malformed_lines, header]),
        "playerID,year,stint,tmID\na,11,0,T\n",
        f'{header}\n"{"x," * 200_000}",11,0,T,L\n',
        header,
        "",
        None,
    ]
    file_records = [
        {"file_id": n, "csv_text": text} for n, text in enumerate(file_contents)
    ]
    files_df = table(spark, "roster_files", file_records)
    parsed_lines = collect_sorted_rows(
        roster_lines(files_df).drop("received_at", "raw_line")
    )
    rejected_fields = (False, None, None, None, None, None)
    assert parsed_lines == [
        (0, 3, True, 'a"b', 11, 7, " T", "L"),
        *[
            (1, line_no, *rejected_fields)
            for line_no in range(2, len(malformed_lines) + 3)
        ],
        (2, 2, *rejected_fields),
        (3, 2, True, "x," * 200_000, 11, 0, "T", "L"),
    ]


def test_invalid_roster_lines_are_quarantined_verbatim(spark, tmp_path):
    text = "playerID,year,stint,tmID,lgID\na,11,0,T,L\na,XI,0,T,L\n"
    input_dir = write_inputs(
        tmp_path / "in", roster_files=[{"file_id": 4, "csv_text": text}]
    )
    ingest.parse_roster_files(spark, input_dir, tmp_path / "out")
    outputs = Outputs(spark, tmp_path / "out")
    assert collect_sorted_rows(outputs.read("roster_lines"), "line_no", "season") == [
        (2, 11)
    ]
    assert collect_sorted_rows(outputs.read("rejected_roster_lines")) == [
        (4, 3, "a,XI,0,T,L")
    ]


def test_all_validation_errors_are_reported_together(spark, tmp_path):
    pq.write_table(
        pa.table({"season": ["1"], "TMID": ["T"]}), tmp_path / "teams_post.parquet"
    )
    with pytest.raises(InputError) as exc_info:
        validate_tables(spark, str(tmp_path), ["teams_post", "coaches"])
    for message in (
        "season is string, not int",
        "teams_post.w is missing",
        "coaches: nothing at",
    ):
        assert message in str(exc_info.value)
    assert "tmid" not in str(exc_info.value)


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        outputs.read("t")
    outputs.write("t", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        outputs.write(
            "t", spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) id")
        )
    assert outputs.read("t").count() == 2
    outputs.write("t", outputs.read("t").filter("id = 1"))
    assert collect_sorted_rows(outputs.read("t")) == [(1,)]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = create_small_dataframe(spark, [], "season int, x double")
    stored_df = Outputs(spark, tmp_path).write("t", empty_df, partition_by=["season"])
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_season_overwrite_preserves_other_partitions_as_plain_parquet(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    schema = "season int, v string"
    outputs.replace_periods(
        "t", create_small_dataframe(spark, [(1, "a"), (2, "a"), (2, "b")], schema)
    )
    replaced_df = outputs.replace_periods(
        "t", create_small_dataframe(spark, [(2, "c")], schema)
    )
    assert (
        collect_sorted_rows(replaced_df),
        collect_sorted_rows(outputs.read("t")),
    ) == ([(2, "c")], [(1, "a"), (2, "c")])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/t/v00000002/season=1")
    ) == [("a",)]
