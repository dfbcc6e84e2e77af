"""Learned fills: held-out quality on made-up data with a clear signal, and sane output on real tables."""

import random

from pyspark.sql import functions as F

from marquee import schemas
from marquee.sinks.files import newest_version
from marquee.sources.files import read_table
from marquee.plans.models import (
    genre_from_overview_model,
    train_genre_model,
    train_rating_model,
    vote_average_model,
)


def test_genre_model_learns_genre_words(spark, tmp_path):
    # Made-up overviews: each genre has its own vocabulary, mixed with shared filler words.
    rng = random.Random(3)
    vocab = {101: ["laser", "starship", "alien"], 102: ["kiss", "wedding", "heart"], 103: ["ghost", "blood", "scream"]}
    filler = ["the", "city", "night", "river", "friend", "story", "journey"]
    rows = []
    for i in range(600):
        # Every other movie has two genres.
        genres = [101 + i % 3, 101 + (i + 1) % 3][: 1 + i % 2]
        words = [word for genre in genres for word in rng.choices(vocab[genre], k=4)] + rng.choices(filler, k=8)
        rng.shuffle(words)
        rows.append((i, " ".join(words), [(genre, f"g{genre}") for genre in genres]))
    movies = spark.createDataFrame(rows, f"id bigint, overview string, genres {schemas.DETAIL['genres'].dataType.simpleString()}")
    _, classes, metrics = train_genre_model(movies, str(tmp_path))
    m = metrics.first()
    assert sorted(classes) == [101, 102, 103]
    assert m.heldout_precision > 0.9 and m.heldout_recall > 0.9


def test_genre_predictions_cover_movies_without_genres(spark, sf001):
    rows = genre_from_overview_model(spark, sf001).collect()
    assert len({(r.id, r.genre_id) for r in rows}) == len(rows) > 0
    assert all(0.0 <= r.share <= 1.0 and r.genre for r in rows)


def test_rating_model_learns_a_real_signal(spark, tmp_path):
    # Made-up movies whose rating follows runtime and popularity, plus noise.
    rng = random.Random(5)
    rows = []
    for i in range(800):
        runtime, pop = rng.uniform(60, 180), rng.uniform(0, 5)
        rating = 2.0 + runtime / 40 + 0.5 * pop + rng.gauss(0, 0.2)
        rows.append((i, 100, rating, pop, 10.0, 12.0, runtime, 2010.0, 2.0, 0.0, "en" if i % 2 else "fr", 4.6))
    schema = ("id bigint, vote_count bigint, vote_average double, log_popularity double, log_budget double, "
              "log_revenue double, runtime double, release_year double, genre_count double, adult double, "
              "language string, log_votes double")
    _, metrics = train_rating_model(spark.createDataFrame(rows, schema), str(tmp_path))
    m = metrics.first()
    assert m.heldout_rmse < 0.5 * m.mean_baseline_rmse


def test_rating_model_on_the_tables_is_no_worse_than_the_mean(spark, sf001, tmp_path):
    out = vote_average_model(spark, sf001, folder=str(tmp_path))
    metrics = spark.read.parquet(newest_version(spark, f"{tmp_path}/metrics")).first()
    assert metrics.heldout_rmse <= 1.05 * metrics.mean_baseline_rmse
    gold_few = read_table(spark, sf001, "loaded_movies").where(F.col("vote_count") < 50).select("id")
    unexpected = out.where(F.col("vote_count") >= 50).join(gold_few, "id", "left_anti")
    assert unexpected.count() == 0
    assert out.count() == out.select("id").distinct().count() > 0
    assert out.where(F.col("predicted_vote_average").isNull()).count() == 0
