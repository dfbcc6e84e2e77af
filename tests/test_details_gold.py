"""Gold from details: accepted and refused movies are all there, and a rerun loads nothing."""

import tempfile

from marquee.plans.details import details_current
from marquee.plans.details_gold import BATCH, load_details
from marquee.plans.gold import GoldTables


def test_reruns_load_nothing_and_no_movie_is_lost(spark, sf0001):
    gold = GoldTables.starting_from(spark, sf0001, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    details = details_current(spark, sf0001)
    accepted = load_details(details, gold)
    refused = gold.rejects(spark, "movie", BATCH)
    assert sorted(r.id for r in accepted.select("id").unionByName(refused.select("id")).collect()) == sorted(r.id for r in details.collect())
    assert {r.reason for r in refused.collect()} <= {"incomplete", "language_too_long", "already_loaded"}
    pairs = {(r.id, g) for r in accepted.collect() for g in r.genre_ids}
    added = gold.genres(spark, "batch").where("batch = 'details'")
    assert {(r.movie_id, r.genre_id) for r in added.collect()} <= pairs
    counts = gold.movies(spark).count(), gold.genres(spark).count()
    assert load_details(details, gold).count() == 0
    assert (gold.movies(spark).count(), gold.genres(spark).count()) == counts
