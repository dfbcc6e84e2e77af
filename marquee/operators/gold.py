"""Gold model checks: column rules, primary key, foreign key and the genre bridge.

Parquet tables enforce no key or NOT NULL constraint, so each rule is a job
step that splits a batch into accepted and rejected rows.  Every step works on
distinct row versions with a multiplicity rather than on raw occurrences: a
popular movie repeated in a third of all rows becomes a handful of versions
before anything is shuffled by movie id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas

GOLD = schemas.GOLD_MOVIE_COLUMNS
#: Winner order after vote count and popularity: the remaining gold columns.
TIE_BREAK = [c for c in GOLD if c not in ("id", "vote_count", "popularity")]


def language_ok(col: str = "original_language") -> Column:
    """Gold column rule: ``original_language`` is NULL or at most 10 characters."""
    return F.col(col).isNull() | (F.char_length(col) <= schemas.MAX_LANGUAGE_LENGTH)


def column_violation() -> Column:
    """The first gold column rule a row breaks, or NULL."""
    return (
        F.when(F.col("title").isNull(), F.lit("title_null"))
        .when(~language_ok(), F.lit("language_too_long"))
    )


def versions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct row versions over ``columns`` with their multiplicity ``n``."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def preference(extra: Sequence[str] = ()) -> Column:
    """What winners are chosen by: the smallest value wins."""
    return F.struct(
        (-F.col("vote_count")).alias("neg_votes"),
        (-F.col("popularity")).alias("neg_popularity"),
        *[F.col(c) for c in TIE_BREAK],
        *[F.col(c) for c in extra],
    )


def winners(rows: DataFrame, extra: Sequence[str] = (), per: Sequence[str] = ()) -> DataFrame:
    """One row per id (and value of the ``per`` columns): highest vote count, then highest popularity, then smallest remaining columns.

    NULL sorts lowest among the remaining columns and text compares by code
    point.  ``extra`` columns (such as ``genre_ids``) break any tie left after
    the gold columns.  The choice is a ``min`` over a struct, combined per
    partition before the shuffle, so a hot id cannot overload one task.
    """
    key = preference(extra)
    carried = F.struct(F.col("vote_count"), F.col("popularity"))
    best = rows.groupBy("id", *per).agg(F.min(F.struct(key.alias("k"), carried.alias("c"))).alias("w"))
    return best.select(
        "id",
        *per,
        *[F.col(f"w.k.{c}").alias(c) for c in TIE_BREAK],
        *[F.col(f"w.k.{c}").alias(c) for c in extra],
        F.col("w.c.vote_count").alias("vote_count"),
        F.col("w.c.popularity").alias("popularity"),
    ).select(*GOLD, *extra, *per)


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL, keeping the left column names."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{c}" for c in on])


def bridge_movie_genres(movies: DataFrame, id_col: str = "id", genres: str = "genre_ids") -> DataFrame:
    """Distinct ``(movie_id, genre_id)`` pairs from each movie's non-NULL genre ids."""
    pairs = movies.select(F.col(id_col).alias("movie_id"), F.explode(genres).alias("genre_id"))
    return pairs.where(F.col("genre_id").isNotNull()).distinct()


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into rows whose key exists in ``parent`` and orphans."""
    keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.join(keys, child_key, "left_semi"), child.join(keys, child_key, "left_anti")


def expand(df: DataFrame, count: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count`` times (rows with a count below 1 vanish).

    Counts are cut into pieces of up to ``chunk``, which are spread over tasks
    before they expand, so one hot key never builds a huge array or fills one task.
    """
    last = ((F.col(count) - 1) / F.lit(chunk)).cast("long")
    pieces = df.where(F.col(count) >= 1).select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_piece"))
    key = next(c for c in df.columns if c != count)
    size = F.least(F.lit(chunk).cast("long"), F.col(count) - F.col("_piece") * F.lit(chunk))
    spread = pieces.repartition("_piece", key)
    return spread.select("*", F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("_rep")).drop("_piece", "_rep", count)
