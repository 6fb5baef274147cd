"""Stored results take no disk beyond their own files."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from candlelake.session import stored_once


def test_stored_results_leave_no_shuffle_files(spark):
    root = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    shuffles = lambda: set(glob.glob(f"{root}/blockmgr-*/*/shuffle_*.data"))
    before = shuffles()
    assert spark.range(1000).repartition("id").selectExpr("id % 7 AS k").distinct().count() == 7
    known = shuffles()
    assert known - before
    assert stored_once(spark.range(1000).repartition("id"), "shuffled").count() == 1000
    until = time.time() + 20
    while shuffles() - known and time.time() < until:
        time.sleep(0.2)
    # Only the count has shuffled since: one row from each task.
    assert sum(os.path.getsize(path) for path in shuffles() - known) < 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
