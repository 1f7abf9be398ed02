"""End-to-end tests for the jobs and the CLI, starting from raw input files."""

import json
import shutil
from dataclasses import replace

import pandas as pd
import pytest

from clickrank import cli
from clickrank.operators.columns import union_with_source
from clickrank.queries.features import BUILD_FEATURES_SQL
from clickrank.settings import Settings
from tests.support import (
    make_impression,
    write_raw_inputs,
    write_tables,
)

OPTIONS = (
    "--max-rounds 3 --patience 2 --extra-rounds 2 --depth 3 --negatives 700".split()
)
SETTINGS = Settings(max_rounds=3, patience=2, extra_rounds=2, depth=3, negatives=700)


@pytest.fixture(scope="module")
def delivery(small_tables, tmp_path_factory):
    return write_raw_inputs(small_tables, tmp_path_factory.mktemp("delivery"))


def test_step_fails_when_upstream_step_is_incomplete(spark, delivery, tmp_path, capsys):
    assert (
        cli.main(["step", "validate", "--source", delivery, "--output", str(tmp_path)])
        == 1
    )
    assert "features must finish before validate" in capsys.readouterr().err


def test_check_fails_on_day_with_invalid_data(spark, delivery, tmp_path, capsys):
    assert cli.main(["check", "--source", delivery]) == 0
    # The user ID is deliberately corrupted for this test.
    scoring_rows = [make_impression(dt="2023-05-14", uid="12x")]
    invalid_source = write_raw_inputs(
        write_tables(tmp_path, [make_impression()], scoring_rows, {}), tmp_path
    )
    assert cli.main(["check", "--source", invalid_source]) == 1
    assert "labels in: scoring 2023-05-14" in capsys.readouterr().err
