"""Shared fixtures: one local Spark session, the test-data folder, and small hand-built studies."""

from __future__ import annotations

import os

import pytest

from cohortkit.plans.study import Study
from cohortkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app_name="cohortkit-tests")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def dictionary_rows(spark, entries):
    """Dictionary rows from (dataset, udi, type, description); row_no follows the list order per dataset."""
    counters: dict[str, int] = {}
    rows = []
    for dataset, udi, type_, description in entries:
        counters[dataset] = counters.get(dataset, 0) + 1
        rows.append((dataset, counters[dataset], udi, udi, type_, description))
    return spark.createDataFrame(rows, "dataset string, row_no int, column_cell string, udi string, type string, description string")


def raw_extract(spark, columns, rows):
    """A raw extract: eid bigint then text cells."""
    schema = ", ".join(["eid bigint", *[f"{c} string" for c in columns]])
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def two_extracts(spark):
    """Two overlapping extracts: people 1-4 in 'core', 3-6 in 'health'; column c25_0_0 in both.

    All participants and values are made up for the tests."""
    core = raw_extract(
        spark,
        ["c12_0_0", "c14_0_0", "c25_0_0", "c41_0_0"],
        [
            (1, "1950", "60", "170.5", "2"),
            (2, "1940", "70", "", "0"),
            (3, "NA", "45", "180", "2"),
            (4, "1960", "", "N/A", "-3"),
        ],
    )
    health = raw_extract(
        spark,
        ["c25_0_0", "c210_0_0", "c210_0_1", "c210_1_0", "c232_0_0"],
        [
            (3, "150", "1201", "1201", "9", "2015-03-01"),
            (4, "151", "", "7", "", ""),
            (5, "152", "1201", "", "", "2016-01-02"),
            (6, "153", "", "", "", ""),
        ],
    )
    desc = "Code<br>Uses data-coding <a href='x'>905</a> members"
    dictionary = dictionary_rows(
        spark,
        [
            ("core", "eid", "Sequence", "id"),
            ("core", "12-0.0", "Integer", "Year of birth"),
            ("core", "14-0.0", "Integer", "Age"),
            ("core", "25-0.0", "Continuous", "Height"),
            ("core", "41-0.0", "Categorical (single)", "Smoking"),
            ("health", "eid", "Sequence", "id"),
            ("health", "25-0.0", "Continuous", "Height"),
            ("health", "210-0.0", "Categorical (multiple)", desc),
            ("health", "210-0.1", None, None),
            ("health", "210-1.0", None, None),
            ("health", "232-0.0", "Date", "First diagnosis"),
        ],
    )
    return Study(spark, [("core", core), ("health", health)], dictionary)
