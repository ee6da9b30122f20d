import os
import tempfile

from cagestat.__main__ import available_jobs, main


def test_cli_lists_and_runs_a_job(spark, sf0001, capsys):
    names = available_jobs()
    assert "fighter_features" in names and "career_totals" in names
    main(["--list"])
    assert "career_totals" in capsys.readouterr().out.split()
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "result")
    main(["career_totals", sf0001, out])
    assert spark.read.parquet(out).count() > 0
