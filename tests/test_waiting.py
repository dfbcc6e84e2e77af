"""Genre pairs that come before their movie."""

import datetime

from marquee.plans.waiting import GenreBridge

DAY = [datetime.date(2024, 3, d) for d in range(1, 9)]
PAIRS = "movie_id BIGINT, genre_id INT, arrived DATE"
MOVIES = "id BIGINT, entered DATE"


def test_pairs_are_let_in_once_their_movie_is_there(spark, tmp_path):
    base = spark.createDataFrame([(1, 101)], "movie_id BIGINT, genre_id INT")
    bridge = GenreBridge(spark, base, str(tmp_path))

    def load(pairs, movies):
        return sorted(tuple(r) for r in bridge.load(spark.createDataFrame(pairs, PAIRS), spark.createDataFrame(movies, MOVIES)).collect())

    in_gold = [(1, None)]
    first = [(1, 101, DAY[0]), (1, 102, DAY[0]), (2, 103, DAY[0]), (2, 103, DAY[0]), (3, 104, DAY[0])]
    assert load(first, in_gold) == [(1, 102, DAY[0], DAY[0])]
    assert sorted(r.movie_id for r in bridge.waiting().collect()) == [2, 3]
    # The next day brings movie 2, and nothing of the first day's batch is given again.
    in_gold += [(2, DAY[1])]
    assert load([(2, 105, DAY[2])], in_gold) == [(2, 103, DAY[0], DAY[1]), (2, 105, DAY[2], DAY[2])]
    assert [r.movie_id for r in bridge.waiting().collect()] == [3]
    # Runs repeated, whole or in part, load nothing twice.
    assert load(first, in_gold) == []
    assert bridge.appended().count() == 3
    assert load([], [(3, DAY[5]), (3, DAY[4])]) == [(3, 104, DAY[0], DAY[4])]
    assert bridge.waiting().count() == 0
