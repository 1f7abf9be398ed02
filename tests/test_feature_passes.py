"""Tests for the work performed by the feature job's passes."""

from clickrank.operators import group_features
from clickrank.plans.features import build_features_from_prepared
from clickrank.plans.prepare import trim_logs
from clickrank.plans.workspace import Workspace
from clickrank.sources.stages import write_stage
from clickrank.sources.tables import read_logs
from tests.support import physical_plan


def test_hot_key_detection_avoids_lookup_joins(
    spark, odd_tables, tmp_path, monkeypatch
):
    workspace = Workspace(str(tmp_path))
    plans = []
    find_hot_keys = group_features.find_hot_keys_of_each

    def find_hot_keys_spy(df, keys):
        plans.append(physical_plan(df.select(*keys)))
        return find_hot_keys(df, keys)

    for name, log in trim_logs(read_logs(spark, odd_tables)).items():
        write_stage(log, workspace.prepared(name))
    monkeypatch.setattr(group_features, "find_hot_keys_of_each", find_hot_keys_spy)
    tables = build_features_from_prepared(spark, workspace)
    assert [table.count() for table in tables.values()] == [
        log.count() for log in read_logs(spark, odd_tables).values()
    ]
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
