"""The command line runs a job by name and writes its result."""

import tempfile

from marquee.__main__ import main, parse_params


def test_params_parse_integers():
    assert parse_params(["year=2023", "month=6", "base=https://x.test"]) == {
        "year": 2023,
        "month": 6,
        "base": "https://x.test",
    }


def test_job_writes_its_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    assert main(["silver_month_read", sf001, "--output", out, "--param", "year=2023", "--param", "month=6"]) == 0
    rows = spark.read.parquet(out)
    assert rows.count() > 0 and rows.where("release_year != 2023 OR release_month != 6").count() == 0
