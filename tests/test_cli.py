"""The command-line entry runs a report and writes it where asked."""

from leadflow.__main__ import job_names, main


def test_cli_writes_a_report(spark, data_dir, tmp_path):
    out = str(tmp_path / "funnel")
    main(["funnel_by_cohort", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_cli_lists_every_job():
    names = job_names()
    assert "full_refresh" in names and "leads" in names and "model" not in names
