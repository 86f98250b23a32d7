"""The refresh flow runs its steps in order and stops at the first failure."""

import os

from ratewise.plans.flow import refresh_flow


def test_all_steps_run_in_order(spark, sf_dir):
    small = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    steps = refresh_flow(spark, small).orderBy("step").collect()
    assert [s["name"] for s in steps] == ["check_export", "publish_events", "train_and_export", "ingest_once"]
    assert all(s["ok"] for s in steps)
    published, ingested = steps[1]["rows"], steps[3]["rows"]
    assert ingested > published > 0


def test_missing_export_stops_the_flow(spark, tmp_path):
    steps = refresh_flow(spark, str(tmp_path)).collect()
    assert len(steps) == 1
    assert steps[0]["name"] == "check_export" and steps[0]["ok"] is False
    assert "review export not found" in steps[0]["detail"]
