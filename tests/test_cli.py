"""The command-line runner lists every report and runs one into a new version folder."""

from __future__ import annotations

from marketlens.__main__ import main, reports


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "rfm_scores" in out and "stream_payment_alerts" in out and len(reports()) >= 141


def test_run_writes_a_version(spark, data_dir, scratch, capsys):
    assert main(["run", "risk_band_counts", f"{data_dir}/sf0.001", "--out", f"{scratch}/risk"]) == 0
    folder = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(folder).count() == 4


def test_unknown_report_is_an_error():
    assert main(["run", "no_such_report", "/nowhere"]) == 2
