"""The command line: run a job, one sync, and argument errors before any write."""

import os

import pytest

from timeledger.__main__ import main
from timeledger.operators.distribute import fresh_folder
from timeledger.sources.storage import StateStore


def test_run_writes_the_job_result(spark, data_dir):
    out = fresh_folder(spark, "t-cli-run")
    main(["run", "event_counts", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).count() == 1


def test_sync_commits_a_version(spark, data_dir):
    state = fresh_folder(spark, "t-cli-sync")
    main(["--as-of", "2026-01-12T07:00:00", "sync", os.path.join(data_dir, "sf0.001"), state, "--date", "2026-01-12"])
    assert StateStore(spark, state).latest() == 1


def test_bad_date_fails_before_writing(spark, data_dir):
    state = fresh_folder(spark, "t-cli-bad")
    with pytest.raises(ValueError, match="Invalid date"):
        main(["sync", os.path.join(data_dir, "sf0.001"), state, "--date", "2026-02-30"])
    assert StateStore(spark, state).latest() is None


def test_unknown_job(spark, data_dir):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", os.path.join(data_dir, "sf0.001"), fresh_folder(spark, "t-cli-x")])
