"""Tests for row clustering within the Parquet files of output tables."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickrank.plans.features import features_from_raw
from clickrank.plans.prepare import prepare_logs
from clickrank.plans.workspace import Workspace
from clickrank.schema import CREATIVE, LABELLED
from tests.support import LABELLED_DAYS, make_impression, make_spark_log


@pytest.mark.parametrize(
    "job, folder",
    [(prepare_logs, Workspace.prepared), (features_from_raw, Workspace.features)],
)
def test_rows_are_clustered_by_creative_within_files(spark, tmp_path, job, folder):
    rows = [
        make_impression(dt=LABELLED_DAYS[n % 2], creative_image_md5="abc"[n % 3])
        for n in range(60)
    ]
    workspace = Workspace(str(tmp_path))
    job({LABELLED: make_spark_log(spark, rows).coalesce(1)}, workspace)
    paths = Path(folder(workspace, LABELLED)).glob("*/*.parquet")
    creatives_per_file = (
        pq.ParquetFile(path).read()[CREATIVE].to_pylist() for path in paths
    )
    assert [
        len(list(run))
        for creatives in creatives_per_file
        for _, run in groupby(creatives)
    ] == [10] * 6
