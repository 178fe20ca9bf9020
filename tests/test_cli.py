"""The command line runs the reporting job and prints a job's result."""

from __future__ import annotations

import contextlib
import io
import tempfile

from salesdeck.__main__ import main
from salesdeck.sources.layers import latest_run, read_csv
from salesdeck.plans.reporting import quality_schema
from tests.fixtures import write_example


def test_run_publishes_one_committed_run(spark):
    exports = write_example(spark, tempfile.mkdtemp(prefix="cli-exports-"))
    out = tempfile.mkdtemp(prefix="cli-out-") + "/reporting"
    assert main(["run", "--exports", exports, "--out", out]) == 0
    run_dir = latest_run(spark, out)
    (dq,) = read_csv(spark, f"{run_dir}/data_quality", quality_schema()).collect()
    assert tuple(dq) == (14, 1, 1, 1, 1, 2, 1, 2, 1)


def test_show_prints_the_job(spark):
    exports = write_example(spark, tempfile.mkdtemp(prefix="cli-exports-"))
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        assert main(["show", "channel_ranking", "--exports", exports]) == 0
    assert "Market" in printed.getvalue() and "Direct" in printed.getvalue()
