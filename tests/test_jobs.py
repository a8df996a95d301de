import os

import pytest

from tickerlens.plans import jobs


@pytest.mark.parametrize("job", ["ticker_summary", "sector_report", "similar_tickers", "clean_companies"])
def test_submitted_job_writes_outputs(spark, data_root, workdir, job):
    out = os.path.join(workdir, "out")
    assert jobs.main([job, "--input", f"{data_root}/sf0.01", "--output", out]) == 0
    written = sorted(os.listdir(out))
    assert written
    for folder in written:
        assert os.path.exists(os.path.join(out, folder, "_SUCCESS"))


def test_report_job_text_matches_table(spark, data_root, workdir):
    out = os.path.join(workdir, "out")
    jobs.main(["ticker_summary", "--input", f"{data_root}/sf0.001", "--output", out])
    table = spark.read.parquet(os.path.join(out, "ticker_summary")).count()
    lines = spark.read.text(os.path.join(out, "ticker_summary_report")).count()
    assert lines == table + 1
