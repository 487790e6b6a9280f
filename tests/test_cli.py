"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

from alertlens.__main__ import job_names, main


def test_cli_writes_job_result(spark, sf0001, tmp_path):
    assert {"district_report", "feed_status", "export_report_csv"} <= set(job_names())
    out = tmp_path / "regions"
    main(["region_report", sf0001, "--start", "2019-01-01", "--end", "2019-12-31", "--out", str(out)])
    written = spark.read.parquet(str(out))
    assert written.columns == ["adm1_name", "total_households", "alert_count", "adm1_code"]
    assert written.count() > 0
