"""The command-line job runner."""

import pytest

from tablesmith import run
from tablesmith.session import work_dir


def test_lists_every_job_with_a_description(capsys):
    run.main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(run.JOBS)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_refuses_unknown_jobs_and_missing_arguments():
    with pytest.raises(SystemExit):
        run.main(["no_such_job", "in", "out"])
    with pytest.raises(SystemExit):
        run.main(["encode_severity"])


def test_runs_a_job_into_a_folder(spark, sf001):
    out = work_dir(spark, "cli-test")
    run.main(["encode_severity", sf001, out])
    labels = {r.gravedad for r in spark.read.parquet(out).collect()}
    assert {"GRAVE", "MEDIO", "LEVE"} <= labels
