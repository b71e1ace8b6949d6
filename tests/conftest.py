"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import pytest

from courtsight.runtime import build_session
from tests.helpers import data_folder
from tests.messy_data import write_messy_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def one_league() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def ten_leagues() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy(ten_leagues, tmp_path_factory) -> str:
    """Ten-league dataset with added missing values, duplicates, and player and league key skew."""
    return write_messy_copy(ten_leagues, tmp_path_factory.mktemp("messy"))
