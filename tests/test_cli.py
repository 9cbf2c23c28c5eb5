"""The command line runs a job and publishes a command operator's outputs."""

from __future__ import annotations

import os

from wardline.__main__ import job_names, main


def test_cli_run_and_apply(spark, sf0001, scratch):
    assert "ward_scorecard" in job_names() and "stream_intake" in job_names()
    main(["run", "ward_scorecard", sf0001, os.path.join(scratch, "card")])
    assert spark.read.parquet(os.path.join(scratch, "card")).count() > 0
    main(["apply", "create_wards", sf0001, os.path.join(scratch, "wards")])
    for part in ("result.parquet", "quarantine.parquet", os.path.join("tables", "ward.parquet")):
        assert os.path.isdir(os.path.join(scratch, "wards", part)), part
