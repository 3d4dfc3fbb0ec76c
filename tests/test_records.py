"""Affiliation history, registry audit and reference file; all records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from claimweave import jobs
from claimweave.functions.params import DEFAULT_PARAMS
from claimweave.sources import sinks
from claimweave.sources.tables import SCHEMAS


def day(n: int) -> dt.datetime:
    return dt.datetime(2023, 1, n)


def frame(spark, table: str, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[table].names) for r in rows], SCHEMAS[table])


def test_reference_file_is_replaced_as_a_whole(spark, sf_small, tmp_path):
    first = jobs.run_hcp_reference_file(spark, sf_small, str(tmp_path)).count()
    jobs.run_hcp_reference_file(spark, sf_small, str(tmp_path))
    assert sinks.read_snapshot(spark, str(tmp_path / "hcp_reference")).count() == first > 0


def test_parameters_of_the_earlier_refresh():
    before = DEFAULT_PARAMS.one_month_earlier()
    assert (before.as_of, before.history_start, before.recent_tx_start) == (
        dt.date(2024, 1, 31), dt.date(2020, 7, 1), dt.date(2023, 7, 1))
    assert before.study_start == DEFAULT_PARAMS.study_start and before.new_launch == DEFAULT_PARAMS.new_launch
