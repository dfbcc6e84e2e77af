"""Gold loads: accepted plus rejected rows are the silver rows; reruns add nothing; merges are idempotent."""

import tempfile

from marquee.operators.gold import GOLD
from marquee.plans.gold import (
    WHOLE_BRONZE,
    GoldTables,
    gold_movies_merge,
    load_genres,
    load_movies,
    plan_movie_load,
    silver_batch,
)
from marquee.sources.files import read_table
from rows import frame_rows


def test_accepted_plus_rejected_is_silver(spark, sf001):
    silver = silver_batch(spark, sf001)
    accepted, rejected, _ = plan_movie_load(silver, read_table(spark, sf001, "loaded_movies"))
    together = accepted.select(*GOLD).unionByName(rejected.select(*GOLD))
    assert frame_rows(together) == frame_rows(silver.select(*GOLD))
    ids = accepted.select("id")
    assert ids.count() == ids.distinct().count()
    assert ids.join(read_table(spark, sf001, "loaded_movies"), "id", "left_semi").count() == 0


def test_second_load_adds_nothing_and_resume_adds_missing_pairs(spark, sf001):
    gold = GoldTables.starting_from(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/gold")
    silver = silver_batch(spark, sf001)
    accepted, best = load_movies(silver, gold)
    first_movies = accepted.count()
    assert first_movies > 0
    # The run stops here; the next run loads movies again (nothing new) and the pairs.
    again, best_again = load_movies(silver, gold)
    assert again.count() == 0
    pairs = load_genres(best_again, gold).count()
    assert pairs > 0
    assert load_genres(best, gold).count() == 0
    genres = gold.genres(spark)
    assert genres.count() == genres.distinct().count()
    movies = gold.movies(spark)
    assert movies.count() == movies.select("id").distinct().count()


def test_merge_twice_gives_the_same_table(spark, sf001):
    once = gold_movies_merge(spark, sf001)
    ids = once.select("id")
    assert ids.count() == ids.distinct().count()
    twice = gold_movies_merge(spark, sf001)
    assert frame_rows(once) == frame_rows(twice)
    loaded = read_table(spark, sf001, "loaded_movies")
    assert once.join(loaded, "id", "left_semi").count() == loaded.count()


def test_appended_plus_refused_genre_pairs_are_all_winner_pairs(spark, sf001):
    from marquee.operators.gold import bridge_movie_genres

    gold = GoldTables.starting_from(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/gold")
    _, best = load_movies(silver_batch(spark, sf001), gold)
    appended = load_genres(best, gold)
    refused = gold.rejects(spark, "genre", WHOLE_BRONZE)
    pairs = bridge_movie_genres(best).selectExpr("movie_id", "CAST(genre_id AS INT) AS genre_id")
    together = appended.select("movie_id", "genre_id").unionByName(refused.select("movie_id", "genre_id"))
    assert frame_rows(together) == frame_rows(pairs)
    assert refused.where("reason = 'orphan_movie'").count() == 0
