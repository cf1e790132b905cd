"""Test that jobs are independent of SparkSession config and require shared scratch storage."""

from types import SimpleNamespace

import pytest

from shoptrail.plans.etl.cleaning import run_silver_transform
from shoptrail.plans.quality.arrivals import run_late_event_routing
from shoptrail.session import changed_settings
from shoptrail.sources.scratch import CHECKPOINT_SETTING, scratch_folder
from shoptrail.sql_text import load_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (run_silver_transform, "silver_transform"),
        (run_late_event_routing, "late_event_routing"),
    ],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, awkward_dir, job, sql
):
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.ansi.enabled": "false",
    }
    with changed_settings(spark, conf_overrides):
        assert_matches_sql(job(spark, awkward_dir), load_sql(sql), awkward_dir)


def test_cluster_requires_shared_scratch_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
