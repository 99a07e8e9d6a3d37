"""Stage tables: written once, read back after a restart, never overwritten."""

from __future__ import annotations

import os

import pytest

from fiscalflow.plans.context import Workspace


def test_stage_resumes_and_keeps_unfinished_attempts(spark, tmp_path):
    stage_dir = str(tmp_path / "stages")
    ws = Workspace(spark, "/nonexistent-source", stage_dir=stage_dir)
    # A stopped run left a half-written attempt with no commit record.
    os.makedirs(os.path.join(stage_dir, "t", "attempt-stale"))
    built = ws.stage("t", lambda: spark.range(5).toDF("v"))
    assert built.count() == 5

    def must_not_build():
        raise AssertionError("a committed stage is rebuilt")

    again = Workspace(spark, "/nonexistent-source", stage_dir=stage_dir).stage("t", must_not_build)
    assert sorted(r["v"] for r in again.collect()) == [0, 1, 2, 3, 4]
    assert os.path.isdir(os.path.join(stage_dir, "t", "attempt-stale"))


def test_a_rejected_stage_is_never_served(spark, tmp_path):
    def reject(df):
        raise ValueError("rejected")

    for _ in range(2):
        with pytest.raises(ValueError):
            Workspace(spark, "/nonexistent-source", stage_dir=str(tmp_path)).stage("t", lambda: spark.range(5).toDF("v"), check=reject)


def test_a_table_that_shrinks_on_disk_is_not_sent_through_the_driver(spark, tmp_path):
    ws = Workspace(spark, "/nonexistent-source", stage_dir=str(tmp_path))
    notes = ws.stage("notes", lambda: spark.range(400_000).selectExpr("id", "repeat('the same long note ', 20) AS note"))
    joined = spark.range(10_000_000).join(notes, "id")
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().sparkPlan().toString()


def test_methods_stay_small_enough_to_be_compiled_unless_the_session_decides(spark, tmp_path):
    limit = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    Workspace(session, "/nonexistent-source", stage_dir=str(tmp_path))
    assert session.conf.get(limit) == "8000"
    session.conf.set(limit, "20000")
    Workspace(session, "/nonexistent-source", stage_dir=str(tmp_path))
    assert session.conf.get(limit) == "20000"
