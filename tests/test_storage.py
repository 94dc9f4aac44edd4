"""Job output lives under the session's shared checkpoint folder."""

from __future__ import annotations

from loanscope.storage import checkpoint_root, ensure_checkpoint_dir, job_folder


def test_job_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = job_folder(spark, "job"), job_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert job_folder(spark, "job", "resume") == job_folder(spark, "job", "resume")


def test_checkpoint_dir_is_available(spark):
    assert ensure_checkpoint_dir(spark)
