"""The best matches among weighted sets, without comparing every pair.

Two sets match as well as the weight of what they share, over that of all they hold.
Sets that share a rare item are compared directly.  A common item would pair far too
many, so of the sets holding it only those with the least weight are taken: the rest
can't be among the best.  They might be if they share further items, so the same is
asked of each common item together with every other, and so on until such a
combination is rare or no set has more.

What two sets share is found whole under the combination of its rarest items: only
the items after those are compared.  They travel with a combination's first part, since
a set of many items has far too many longer combinations to send each on its own.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.workspace import materialize

#: A combination of items in more sets than this is common.
COMMON_FROM = 50
#: Longer keys that one task makes and compares, on average.
KEYS_PER_PART = 200_000
#: What is told of a set that was found.
_FOUND = "other", "leader", "votes", "other_weight"
#: Owners of equal matches stand in this order.
_POPULAR = (F.desc_nulls_last, "vote_count"), (F.asc, "id")


def first(rows: DataFrame, group: str, count: int, *order: Column) -> DataFrame:
    """The first ``count`` rows of each group, with their ``rank``."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= count)


def total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda sum, item: sum + item["weight"])


def name_of(items: str) -> Column:
    """A set as one text, which tells it from all others."""
    return F.array_join(F.col(f"{items}.item"), "\x1f")


def _longer(keys: DataFrame) -> DataFrame:
    """Each key with one more of the items after it; ``gained`` is the key's weight, ``rest`` the items that are left."""
    longer = keys.select("*", F.posexplode("rest").alias("at", "i")).withColumns(
        {
            "key": F.array_append("key", F.col("i.item")),
            "gained": F.col("gained") + F.col("i.weight"),
            "rest": F.slice("rest", F.col("at") + 2, F.size("rest")),
        }
    )
    return longer.drop("at", "i")


def _opened(sets: DataFrame) -> DataFrame:
    """Each set under each of its items."""
    rest = F.transform("items", lambda i: F.struct(i["item"].alias("item"), i["weight"].alias("weight")))
    start = {"key": F.array().cast("array<string>"), "gained": F.lit(0.0), "rest": rest}
    return _longer(sets.withColumns(start).drop("items", "name"))


def _meeting(left: DataFrame, right: DataFrame, common: DataFrame) -> DataFrame:
    """Sets of both sides under the same longer key, where that is not ``common``.

    A set of many items has far more longer keys than keys, each with its own rest.  So the
    sets travel once under each key, their ``stem``, and longer ones are made where they meet.
    """
    ends = common.groupBy(F.slice("key", 1, F.size("key") - 1).alias("key")).agg(F.collect_list(F.element_at("key", -1)).alias("ends"))
    sides = left.withColumn("found", F.lit(None)).unionByName(right.select("key", "gained", "rest", F.struct(*_FOUND).alias("found")), True)
    # Sets with common longer keys only stay behind: under very common items that is nearly all.
    known = F.array_intersect("rest.item", F.coalesce("ends", F.array().cast("array<string>")))
    sides = sides.join(ends, "key", "left").withColumn("known", known).drop("ends").where("size(known) < size(rest)")
    longer = sides.agg(F.sum(F.size("rest"))).first()[0] or 0
    dealt = _longer(sides.withColumn("stem", F.col("key")).repartition(1 + longer // KEYS_PER_PART, "stem"))
    dealt = dealt.where(~F.array_contains("known", F.element_at("key", -1)))
    # At most as many as make a key common.  A join would deal both sides out anew by the longer key.
    found = F.collect_list(F.when(F.col("found").isNotNull(), F.struct("found.*", F.col("rest").alias("other_rest"))))
    met = dealt.withColumn("others", found.over(Window.partitionBy("stem", "key"))).where("asked IS NOT NULL")
    return met.select("asked", "weight", "gained", "rest", F.inline("others"))


def scored_pairs(wanted: DataFrame, others: DataFrame, owners: DataFrame, count: int, common_from: int) -> DataFrame:
    """``(asked, other, leader, votes, score)``: pairs of sets, among them the best ``count`` of each set in ``wanted``.

    A pair may come several times, but those among the best have their full score at least
    once, and none has more.  ``leader`` is the first owner of the other set.
    """
    popular = [order(column) for order, column in _POPULAR]

    def scored(pairs: DataFrame, shared: Column) -> DataFrame:
        score = shared / (F.col("weight") + F.col("other_weight") - shared)
        return pairs.select("asked", "other", "leader", "votes", score.alias("score"))

    # What is shared beyond the key is compared for rare keys only.
    whole = F.aggregate(F.array_intersect("rest", "other_rest"), F.col("gained"), lambda sum, item: sum + item["weight"])
    left, right, pairs = _opened(wanted), _opened(others.withColumnRenamed("weight", "other_weight")), []
    shorter = None
    while True:
        common = materialize(right.groupBy("key").count().where(F.col("count") > common_from).select("key"))
        if shorter:
            met = _meeting(*shorter, common)
        else:
            beside = right.select("key", *_FOUND, F.col("rest").alias("other_rest")).join(common, "key", "left_anti")
            met = left.join(common, "key", "left_anti").join(beside, "key")
        pairs.append(scored(met, whole))
        left = materialize(left.join(common, "key", "left_semi"))
        if left.isEmpty():
            break
        right = materialize(right.join(left.select("key").distinct(), "key", "left_semi"))
        # Of the sets with these items, those of the owners with the least other items.
        holders = right.select("key", *_FOUND).join(owners, "other")
        least = F.struct(F.round("other_weight", 10).alias("rounded"), "other", "other_weight", "leader", "votes")
        holders = holders.groupBy("key", "id").agg(F.min(least).alias("least"), F.max("vote_count").alias("vote_count"))
        leading = first(holders, "key", count, F.col("least.rounded").asc(), *popular).select("key", "least.*").distinct()
        pairs.append(scored(left.join(leading, "key"), F.col("gained")))
        shorter = left, right
        left, right = _longer(left), _longer(right)

    return functools.reduce(DataFrame.union, pairs)


def best_matches(asked: DataFrame, owned: DataFrame, count: int, common_from: int = COMMON_FROM) -> DataFrame:
    """``(asked, rank, id, score)``: the ``count`` best owners for each distinct set in ``asked``.

    ``asked`` has ``items``, and ``owned`` also ``id`` and ``vote_count``; an owner's best
    set counts.  Items are ``(n, item, weight)`` in ascending order, with the same ``n``
    and ``weight`` for an item everywhere; the search is quickest if ``n`` is the number of
    sets holding it.  Equal scores, to nine decimals, go to the higher vote count, then to
    the smaller id.  The column ``asked`` is the set's ``name_of``.  ``common_from`` decides
    how matches are found, not which.
    """
    popular = [order(column) for order, column in _POPULAR]

    # Equal sets match alike, so only distinct ones are compared, by number, and of each only the first owners matter.
    def distinct_sets(sets: DataFrame, number: str) -> DataFrame:
        numbered = sets.select("items").distinct().withColumn(number, F.monotonically_increasing_id())
        return materialize(numbered.withColumns({"name": name_of("items"), "weight": total(F.col("items"))}))

    wanted, others = distinct_sets(asked, "asked"), distinct_sets(owned, "other")
    owners = owned.select(name_of("items").alias("name"), "id", "vote_count").groupBy("name", "id").agg(F.max("vote_count").alias("vote_count"))
    owners = materialize(first(owners, "name", count, *popular).join(others.select("name", "other"), "name").drop("name"))
    leaders = owners.where("rank = 1").select("other", F.col("id").alias("leader"), F.col("vote_count").alias("votes"))
    owners = owners.drop("rank")
    candidates = scored_pairs(wanted, others.join(leaders, "other"), owners, count, common_from)
    # All matches of a set meet once.  Those after `count` sets with different first owners are out.
    found = candidates.repartition("asked").groupBy("asked", "other", "leader", "votes").agg(F.max("score").alias("score"))
    found = found.withColumn("score_9", F.round("score", 9))
    order = [F.col("score_9").desc(), F.desc_nulls_last("votes"), F.asc("leader"), F.asc("other")]
    fresh = F.row_number().over(Window.partitionBy("asked", "leader").orderBy(*order)) == 1
    ahead = F.sum(F.col("fresh").cast("int")).over(Window.partitionBy("asked").orderBy(*order))
    found = found.withColumn("fresh", fresh).withColumn("ahead", ahead).where(F.col("ahead") <= count)
    matched = found.select("asked", "other", "score").join(owners, "other")
    matched = matched.groupBy("asked", "id").agg(F.max("score").alias("score"), F.max("vote_count").alias("vote_count"))
    best = first(matched, "asked", count, F.round("score", 9).desc(), *popular)
    return best.join(wanted.select("asked", "name"), "asked").select(F.col("name").alias("asked"), "rank", "id", "score")
