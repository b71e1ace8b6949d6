"""Generate a synthetic copy of a dataset with skew, duplicates and invalid values for testing.

Table constraints still hold: keys are non-null, and rows that share a key are exact duplicates.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from courtsight.sources.schemas import SCHEMAS
from tests.helpers import write_inputs

NON_NULL_COLUMNS = {
    *("bioid", "playerid", "coachid", "season", "stint", "tmid", "lgid", "series"),
    *("tmidwinner", "tmidloser", "lgidwinner", "lgidloser", "file_id", "received_at"),
    *(
        "result_id",
        "run_id",
        "task",
        "model_name",
        "finished_at",
        "fixture_id",
        "team1",
        "team2",
    ),
}
UNIQUE_ROW_TABLES = ("players", "roster_files")
EDGE_CASE_STRINGS = (
    "",
    " ",
    'say "when", then',
    "e\u0301",
    "\uffee",
    "\U0001f3c0",
    "back\\slash",
    "#1",
)


def write_messy_copy(source_dir: str, output_dir: Path) -> str:
    """Write the corrupted tables to `output_dir` and return its path for use as job input."""
    rng = random.Random(7)
    tables = {}
    for name in SCHEMAS:
        records = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        tables[name] = list({repr(record): record for record in records}.values())
    _inject_skew(tables, rng)
    for name, records in tables.items():
        for record in records:
            _corrupt_record(record, rng)
        if name not in UNIQUE_ROW_TABLES:
            records += rng.choices(records, k=len(records) // 20) + [records[0]] * 200
        rng.shuffle(records)
    return write_inputs(output_dir, **tables)


def _inject_skew(tables: dict[str, list[dict]], rng: random.Random) -> None:
    """Merge three leagues into one and assign a sixth of all stints to a single player."""
    merged_leagues = sorted({record["lgid"] for record in tables["teams"]})[:3]
    for name in ("teams", "players_teams", "roster_teams"):
        for record in tables[name]:
            if record["lgid"] in merged_leagues:
                record["lgid"] = merged_leagues[0]
    player = next(
        p for p in tables["players"] if p["pos"] and p["birthdate"] != "0000-00-00"
    )
    player.update(dict.fromkeys(set(player) - {"bioid"}), pos="G", bioid="everyone")
    stints = tables["players_teams"]
    for stint_number, record in enumerate(rng.sample(stints, len(stints) // 6)):
        record.update(playerid="everyone", stint=stint_number)


def _corrupt_record(record: dict, rng: random.Random) -> None:
    if record.get("bioid") == "everyone":
        return
    for column, value in record.items():
        if column not in NON_NULL_COLUMNS and rng.random() < 0.015:
            edge_case = {
                str: rng.choice(EDGE_CASE_STRINGS),
                float: math.nan,
                int: -1,
            }.get(type(value))
            record[column] = rng.choice([None, edge_case])
