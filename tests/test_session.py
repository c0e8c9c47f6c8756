"""Work folders come from the session's checkpoint setting and are new for every run."""

from __future__ import annotations

import os

from corpusmill.session import checkpointed, fresh_dir, work_root


def test_work_root_follows_the_checkpoint_setting(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_fresh_folders_are_new_and_under_the_root(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(work_root(spark) + "/job-") and not os.path.exists(a)


def test_checkpointed_frames_read_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    stored = checkpointed(df, "test")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    assert stored.inputFiles() and all(f.endswith(".parquet") for f in stored.inputFiles())
