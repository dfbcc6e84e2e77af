"""How many pairs of sets the search for best matches compares."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.operators import matching


@pytest.mark.parametrize("sharing", [200, 900])
def test_pairs_grow_no_faster_than_the_sets(spark, sharing):
    # Made-up sets: all share one item, and each has one of its own.
    item = "struct<n: bigint, item: string, weight: double>"
    rows = [(i, i, [(1, f"own {i}", 1.0), (sharing, "shared", 1.0)], 2.0) for i in range(sharing)]
    sets = spark.createDataFrame(rows, f"asked bigint, id bigint, items array<{item}>, weight double")
    sets = sets.withColumns({"name": matching.name_of("items"), "vote_count": F.lit(1)})
    others = sets.select(F.col("asked").alias("other"), "name", "items", "weight", F.col("id").alias("leader"), F.col("vote_count").alias("votes"))
    owners = sets.select(F.col("asked").alias("other"), "id", "vote_count")
    pairs = matching.scored_pairs(sets.select("asked", "name", "items", "weight"), others, owners, 5, matching.COMMON_FROM)
    # Each set meets itself and the five that lead under the shared item.
    assert pairs.count() == 6 * sharing


def test_sets_of_many_items_are_not_written_under_each_pair_of_them(spark, monkeypatch):
    # Made-up sets of 12 items: each item is common, two together are not.
    rng, many, sharing = random.Random(1), 12, 60
    item = "struct<n: bigint, item: string, weight: double>"
    rows = [(i, [(1, f"{k:02}", 1.0) for k in sorted(rng.sample(range(60), many))], float(many), i, 1) for i in range(sharing)]
    others = spark.createDataFrame(rows, f"other bigint, items array<{item}>, weight double, leader bigint, votes int")
    others = others.withColumn("name", matching.name_of("items"))
    owners = others.select("other", F.col("leader").alias("id"), F.col("votes").alias("vote_count"))
    written = []

    def counted(df, write=matching.materialize):
        out = write(df)
        written.append(out.count())
        return out

    monkeypatch.setattr(matching, "materialize", counted)
    wanted = others.select(F.col("other").alias("asked"), "name", "items", "weight")
    pairs = matching.scored_pairs(wanted, others, owners, 5, common_from=8)
    assert sum(written) <= 3 * sharing * many
    # Nor do they travel under each pair.
    assert not re.search(r"hashpartitioning\(stem#\w+, key", pairs._jdf.queryExecution().executedPlan().toString())
