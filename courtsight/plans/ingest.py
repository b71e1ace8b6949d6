"""Jobs that ingest league exports and roster files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from courtsight.operators.panel import union_catalogs, union_with_source_label
from courtsight.operators.profiling import compute_control_totals
from courtsight.runtime import materialize, run_concurrently
from courtsight.sources.csv_files import read_csv
from courtsight.sources.outputs import Outputs
from courtsight.sources.roster_files import (
    select_rejected_lines,
    select_valid_lines,
    roster_lines,
)
from courtsight.sources.schemas import HISTORY_TABLES, ROSTER_TABLES, SCHEMAS
from courtsight.sources.tables import has_table, read_table, read_tables

# The column used to reconcile each extended table; it is null in all roster rows.
_CONTROL_MEASURES = {"players_teams": "points", "coaches": "won", "teams": "won"}


def load_history(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load the seven history tables from `<table>.csv` and return control totals per column.

    The output directory then serves as the input directory for all other jobs. `multi_line` allows
    line breaks in quoted values, as in `read_csv`.
    """
    files = {name: name for name in HISTORY_TABLES}
    return compute_control_totals(
        _load_csv_tables(spark, csv_dir, files, Outputs(spark, output_dir), multi_line)
    )


def load_new_season(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load an unplayed season's `players_teams.csv`, `coaches.csv` and `teams.csv` as rosters."""
    tables = _load_csv_tables(
        spark, csv_dir, ROSTER_TABLES, Outputs(spark, output_dir), multi_line
    )
    id_cols = (
        "coalesce(playerid, coachid) AS person_id",
        "season",
        "stint",
        "tmid",
        "lgid",
    )
    detail_cols = ("franchid", "confid", "tmname", "arena")
    return union_with_source_label(tables, "table_name").selectExpr(
        "table_name", *id_cols, *detail_cols
    )


def parse_roster_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming roster files, writing valid lines and quarantining invalid ones."""
    lines = materialize(
        roster_lines(read_table(spark, data_dir, "roster_files")), "lines"
    )
    Outputs(spark, output_dir).write_all(
        {
            "roster_lines": select_valid_lines(lines),
            "rejected_roster_lines": select_rejected_lines(lines),
        }
    )
    return lines.drop("received_at", "raw_line")


def append_new_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history tables with the new season's rosters appended and return control totals.

    Tables without a roster pass through unchanged, so `extended` in the output directory holds the
    full history. The job is idempotent: it always rebuilds from the history and roster inputs, so
    a rerun cannot append a season twice.
    """
    existing_tables = [
        name for name in HISTORY_TABLES if has_table(spark, data_dir, name)
    ]
    history = read_tables(spark, data_dir, *existing_tables, *ROSTER_TABLES.values())
    rosters = {
        name: read_table(spark, data_dir, roster)
        for roster, name in ROSTER_TABLES.items()
    }
    extended = union_catalogs(history, rosters)
    stored_tables = Outputs(spark, output_dir).write_all(extended, prefix="extended/")

    def compute_season_totals(df: DataFrame, measure_col: str) -> DataFrame:
        return df.groupBy("season").agg(
            count("*").alias("n_rows"),
            count_distinct("tmid").alias("n_teams"),
            count_if(isnull(measure_col)).alias("n_blank"),
            F.sum(measure_col).alias("total"),
        )

    totals = {
        name: compute_season_totals(stored_tables[name], column)
        for name, column in _CONTROL_MEASURES.items()
    }
    return union_with_source_label(totals, "table_name")


def _load_csv_tables(
    spark: SparkSession,
    csv_dir: str,
    files: Mapping[str, str],
    outputs: Outputs,
    multi_line: bool,
) -> dict[str, DataFrame]:
    """Load CSV files into tables, validating all headers before overwriting any table."""
    readers = [
        partial(
            read_csv,
            spark,
            f"{csv_dir}/{file}.csv",
            SCHEMAS[name],
            multi_line=multi_line,
        )
        for name, file in files.items()
    ]
    return outputs.write_all(dict(zip(files, run_concurrently(spark, readers))))
