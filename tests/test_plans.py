"""Plan shapes the jobs rely on for scale: few shuffles, no Python stage, pruning, no per-key windows."""

import tempfile

from marquee.operators.latest import latest_per_key
from marquee.plans.gold import batch_winners, gold_versions, silver_batch
from marquee.plans.silver import read_bronze, read_silver, silver_from_bronze, write_silver
from marquee.sources.files import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_silver_has_one_shuffle_and_no_python(spark, sf001):
    text = plan(silver_from_bronze(read_bronze(spark, sf001)))
    assert text.count("Exchange") == 1
    assert "Python" not in text and "ArrowEval" not in text


def test_month_read_prunes_partitions(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/silver"
    write_silver(silver_from_bronze(read_bronze(spark, sf001)), path)
    month = read_silver(spark, path).where("release_year = 2023 AND release_month = 6")
    text = formatted(month)
    assert "PartitionFilters" in text and "release_year" in text.split("PartitionFilters")[1].split("\n")[0]


def test_latest_per_key_aggregates_instead_of_windowing(spark, sf001):
    responses = read_table(spark, sf001, "detail_responses")
    text = plan(latest_per_key(responses, ["id"], ["fetched_at", "request_id"], ["status", "body"]))
    assert "Window" not in text
    assert text.count("Aggregate") >= 2


def test_winners_are_partial_aggregations(spark, sf001):
    text = plan(batch_winners(gold_versions(silver_batch(spark, sf001))))
    assert "Window" not in text
    assert "partial_min" in text or "partial_count" in text


def test_narrow_bronze_read_prunes_movie_fields(spark, sf001):
    text = formatted(read_bronze(spark, sf001, fields=["id", "vote_count"]).select("movie_results"))
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "overview" not in schema_line and "vote_count" in schema_line
