"""Gold: the serving tables ``movies`` and ``movie_genres``.

Gold starts from the tables already loaded and only ever grows by appends:
loaded rows win over the batch, one row per movie id, and a rerun of the same
batch appends nothing and refuses the same rows.  Movies are appended before genre pairs, and genre pairs
are derived from the batch's winners before the movie anti-join, so a run that
stopped between the two appends is repaired by running it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.gold import (
    GOLD,
    bridge_movie_genres,
    check_foreign_key,
    column_violation,
    expand,
    language_ok,
    null_safe_join,
    versions,
    winners,
)
from marquee.plans.silver import read_bronze, silver_from_bronze
from marquee.sinks.bucketed import BucketedTable
from marquee.sinks.files import append_collection, newest_version, read_newest, read_or_empty, write_version
from marquee.sinks.jdbc import run_statement
from marquee.sources.files import read_table, table_path
from marquee.workspace import fresh_folder, materialize

GENRES = "genre_ids"
#: Name of the batch when all of bronze is loaded at once.
WHOLE_BRONZE = "all"


@dataclass(frozen=True)
class GoldTables:
    """The gold tables: an initial loaded snapshot plus the rows appended since.

    ``base_movies`` and ``base_genres`` are the tables as first loaded (never
    modified); ``folder`` holds everything appended afterwards, marked with the
    name of its batch, and one set of rejected rows for each batch.
    """

    folder: str
    base_movies: str | None = None
    base_genres: str | None = None

    @classmethod
    def starting_from(cls, spark: SparkSession, root: str, folder: str | None = None) -> "GoldTables":
        return cls(
            folder or fresh_folder(spark, "gold"),
            table_path(root, "loaded_movies"),
            table_path(root, "loaded_movie_genres"),
        )

    def _read(self, spark: SparkSession, base: str | None, appended: str, schema) -> DataFrame:
        marked = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
        parts = read_or_empty(spark, f"{self.folder}/{appended}", marked)
        if base is None:
            return parts
        return spark.read.schema(marked).parquet(base).unionByName(parts)

    def movies(self, spark: SparkSession, *extra: str) -> DataFrame:
        """Gold movies; ``extra`` may ask for ``batch``, which is NULL for rows of the initial snapshot."""
        return self._read(spark, self.base_movies, "movies", schemas.GOLD_MOVIES).select(*GOLD, *extra)

    def genres(self, spark: SparkSession, *extra: str) -> DataFrame:
        """Gold genre pairs, with ``extra`` as for movies."""
        rows = self._read(spark, self.base_genres, "movie_genres", schemas.GOLD_MOVIE_GENRES)
        return rows.select(*schemas.GOLD_MOVIE_GENRES.fieldNames(), *extra)

    def unloaded(self, rows: DataFrame) -> DataFrame:
        """Rows whose ``id`` gold does not hold."""
        return rows.join(self.movies(rows.sparkSession).select("id").distinct(), "id", "left_anti")

    def append_movies(self, rows: DataFrame, batch: str | Column, pinned: bool = False) -> int:
        return append_collection(rows.select(*GOLD, F.lit(batch).alias("batch")), f"{self.folder}/movies", pinned)

    def append_genres(self, rows: DataFrame, batch: str | Column, pinned: bool = False) -> int:
        pairs = rows.select("movie_id", "genre_id", F.lit(batch).alias("batch"))
        return append_collection(pairs, f"{self.folder}/movie_genres", pinned)

    def write_rejects(self, rows: DataFrame, name: str, batch: str) -> None:
        """Set the rejected rows of a batch, in place of those an earlier run of it left."""
        write_version(rows, f"{self.folder}/{name}_rejects/batch={batch}")

    def rejects(self, spark: SparkSession, name: str, batch: str) -> DataFrame:
        """What the newest load of a batch refused; ``name`` is ``movie`` or ``genre``."""
        return spark.read.parquet(newest_version(spark, f"{self.folder}/{name}_rejects/batch={batch}"))


@dataclass(frozen=True)
class BucketedGoldTables(GoldTables):
    """Gold whose movies lie in buckets by id, so that a batch is checked without moving them.

    The movies as first loaded are copied into the buckets before their first use.
    """

    buckets: int = 16

    def _table(self, spark: SparkSession) -> BucketedTable:
        schema = T.StructType([*schemas.GOLD_MOVIES.fields, T.StructField("batch", T.StringType())])
        table = BucketedTable(spark, f"{self.folder}/movies", schema, "id", self.buckets)
        if self.base_movies is not None and not table.started():
            table.append(spark.read.schema(schema).parquet(self.base_movies))
        return table

    def movies(self, spark: SparkSession, *extra: str) -> DataFrame:
        return self._table(spark).read().select(*GOLD, *extra)

    def append_movies(self, rows: DataFrame, batch: str | Column, pinned: bool = False) -> int:
        rows = rows if pinned else materialize(rows)
        added = rows.count()
        if added:
            self._table(rows.sparkSession).append(rows.select(*GOLD, F.lit(batch).alias("batch")))
        return added


def gold_versions(silver: DataFrame) -> DataFrame:
    """Distinct silver versions over the gold columns plus genre ids, with multiplicity ``n``."""
    return versions(silver, [*GOLD, GENRES])


def batch_winners(vers: DataFrame) -> DataFrame:
    """Per id, the winning version among rows that pass the language rule (genre ids kept)."""
    return winners(vers.where(language_ok()), extra=[GENRES])


def silver_batch(spark: SparkSession, root: str) -> DataFrame:
    return silver_from_bronze(read_bronze(spark, root))


def _gold_out(df: DataFrame, votes: str, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(c).cast(votes).alias(c) if c == "vote_count" else F.col(c) for c in GOLD]
    return df.select(*cols, *extra)


def primary_key_winners(spark: SparkSession, root: str) -> DataFrame:
    """One silver row per movie id by the winner rule, without looking at gold."""
    return _gold_out(batch_winners(gold_versions(silver_batch(spark, root))), "bigint")


def column_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """Every silver row with the first gold column rule it breaks (NULL when none)."""
    silver = silver_batch(spark, root)
    return _gold_out(silver, "bigint").withColumn("violation", column_violation())


def plan_movie_load(
    silver: DataFrame, target: DataFrame, vers: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a silver batch against the gold movies ``target``.

    Returns ``(accepted, rejected, winners)``: accepted winners (unique ids not
    in ``target``), every other silver occurrence with a reason, and the batch
    winners before the target check.  Accepted plus rejected rows are exactly
    the silver rows.  ``vers`` may pass the batch's versions already computed.
    """
    vers = gold_versions(silver) if vers is None else vers
    best = batch_winners(vers)
    loaded = target.select("id").distinct().withColumn("_loaded", F.lit(True))
    accepted = best.join(loaded, "id", "left_anti")

    # One winner per id: only ids meet, and the other columns are compared afterwards.
    whole = F.struct(*GOLD, GENRES)
    marked = null_safe_join(vers, best.select("id", whole.alias("_winner")), ["id"])
    marked = marked.join(loaded, "id", "left")
    is_loaded = F.coalesce(F.col("_loaded"), F.lit(False))
    takes_one = F.col("_winner").isNotNull() & whole.eqNullSafe(F.col("_winner")) & ~is_loaded
    reason = (
        F.when(~language_ok(), F.lit("language_too_long"))
        .when(is_loaded, F.lit("already_loaded"))
        .otherwise(F.lit("duplicate_in_batch"))
    )
    rejected = marked.select(
        *GOLD, reason.alias("reason"), (F.col("n") - F.when(takes_one, 1).otherwise(0)).alias("_left")
    )
    return accepted, expand(rejected, "_left"), best


def gold_movie_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every silver occurrence the gold movies load refuses, with the reason."""
    silver = silver_batch(spark, root)
    # Winners and rejected rows both derive from the versions; pinned, bronze is read once.
    vers = materialize(gold_versions(silver))
    _, rejected, _ = plan_movie_load(silver, read_table(spark, root, "loaded_movies"), vers)
    return _rejected_out(rejected)


def _rejected_out(rejected: DataFrame) -> DataFrame:
    return _gold_out(rejected, "bigint", ("reason",))


def load_movies(silver: DataFrame, gold: GoldTables, batch: str = WHOLE_BRONZE) -> tuple[DataFrame, DataFrame]:
    """Append the batch's accepted movies to gold and record the rejected rows.

    Returns ``(accepted, winners)``.  Both keep describing this load after
    the append: the winners derive from the pinned batch versions only, and
    the accepted rows (which depend on gold) are pinned before the append.

    A rerun under the same ``batch`` name refuses the same rows as the first run:
    winners that the batch itself appended before count as accepted, not as loaded.
    """
    spark = silver.sparkSession
    # Silver is reduced once to its distinct versions; winners, accepted and
    # rejected rows all derive from that pinned, much smaller table.
    vers = materialize(gold_versions(silver))
    accepted, _, best = plan_movie_load(silver, gold.movies(spark), vers)
    accepted = materialize(_gold_out(accepted, "int"))
    own = gold.movies(spark, "batch").where(F.col("batch") == batch).select(*GOLD)
    standing = null_safe_join(own, best.select(*GOLD), GOLD, "left_semi").select("id")
    _, rejected, _ = plan_movie_load(silver, gold.movies(spark).join(standing, "id", "left_anti"), vers)
    gold.write_rejects(_rejected_out(rejected), "movie", batch)
    gold.append_movies(accepted, batch, pinned=True)
    return accepted, best


def load_genres(best: DataFrame, gold: GoldTables, batch: str = WHOLE_BRONZE) -> DataFrame:
    """Append the new genre pairs of the batch winners, after the movie key check.

    Pairs whose movie is not in gold movies are rejected as orphans; pairs
    already in gold are skipped (and recorded as such, unless this batch itself
    appended them), so a rerun after a partial load adds only what is missing.
    Returns the appended pairs.
    """
    spark = best.sparkSession
    pairs = bridge_movie_genres(best).withColumn("genre_id", F.col("genre_id").cast("int"))
    valid, _ = check_foreign_key(pairs, gold.movies(spark), "movie_id", "id")
    others = gold.genres(spark, "batch").where(~F.col("batch").eqNullSafe(batch))
    gold.write_rejects(genre_rejects(best, gold.movies(spark), others), "genre", batch)
    new_pairs = valid.join(gold.genres(spark), ["movie_id", "genre_id"], "left_anti")
    new_pairs = materialize(new_pairs)
    gold.append_genres(new_pairs, batch, pinned=True)
    return new_pairs


def gold_movies_load(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Load silver (built from all of bronze) into gold movies; returns the accepted rows."""
    tables = GoldTables.starting_from(spark, root, gold)
    accepted, _ = load_movies(silver_batch(spark, root), tables)
    return accepted


def gold_genres_load(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Load movies, then the genre pairs of the batch winners; returns the appended pairs."""
    tables = GoldTables.starting_from(spark, root, gold)
    _, best = load_movies(silver_batch(spark, root), tables)
    return load_genres(best, tables)


def genre_rejects(best: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Winner genre pairs the bridge load refuses, with the reason.

    ``orphan_movie``: the movie is in neither gold movies nor the batch's
    accepted winners; ``already_loaded``: gold already holds the pair.
    """
    pairs = bridge_movie_genres(best).withColumn("genre_id", F.col("genre_id").cast("int"))
    known = movies.select(F.col("id").alias("movie_id")).distinct().withColumn("_movie", F.lit(True))
    loaded = genres.select("movie_id", "genre_id").distinct().withColumn("_pair", F.lit(True))
    marked = pairs.join(known, "movie_id", "left").join(loaded, ["movie_id", "genre_id"], "left")
    reason = F.when(F.col("_movie").isNull(), F.lit("orphan_movie")).when(
        F.col("_pair").isNotNull(), F.lit("already_loaded")
    )
    return marked.select("movie_id", "genre_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def gold_genre_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Genre pairs of the batch winners that the gold bridge load would refuse, with the reason."""
    silver = silver_batch(spark, root)
    target = read_table(spark, root, "loaded_movies")
    vers = materialize(gold_versions(silver))
    accepted, _, best = plan_movie_load(silver, target, vers)
    movies = target.select("id").unionByName(accepted.select("id"))
    return genre_rejects(best, movies, read_table(spark, root, "loaded_movie_genres"))


def genre_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Distinct movie-genre pairs from every silver row, not only winners."""
    return bridge_movie_genres(silver_batch(spark, root))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Silver genre pairs whose movie is not in the gold movies table."""
    pairs = bridge_movie_genres(silver_batch(spark, root))
    _, orphans = check_foreign_key(pairs, read_table(spark, root, "loaded_movies"), "movie_id", "id")
    return orphans


def genre_movie_counts(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Gold movies per genre after the day's genre load."""
    tables = GoldTables.starting_from(spark, root, gold)
    _, best = load_movies(silver_batch(spark, root), tables)
    load_genres(best, tables)
    return tables.genres(spark).groupBy("genre_id").agg(F.countDistinct("movie_id").alias("movies"))


def merge_movies(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: a target row with a batch row of the same id takes the batch values; new ids are added."""
    batch = _gold_out(batch, "int")
    kept = target.select(*GOLD).join(batch.select("id"), "id", "left_anti")
    return kept.unionByName(batch)


def gold_movies_merge(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Merge the batch winners into gold movies and write the merged table."""
    folder = gold or fresh_folder(spark, "gold-merge")
    best = batch_winners(gold_versions(silver_batch(spark, root)))
    merged = merge_movies(read_table(spark, root, "loaded_movies"), best)
    write_version(merged, f"{folder}/movies")
    return read_newest(spark, f"{folder}/movies", schemas.GOLD_MOVIES).select(*GOLD)


#: Copy well-voted movies into a target table; ``:min_votes`` is bound, never pasted.
INSERT_WELL_VOTED = """
INSERT INTO {target} ({columns})
SELECT {columns} FROM {source} WHERE vote_count >= :min_votes
"""


def gold_insert_select(
    spark: SparkSession, root: str, min_votes: int = 1000, target: str | None = None
) -> DataFrame:
    """Run a parameterised table-to-table insert of well-voted gold movies and read the target."""
    location = target or fresh_folder(spark, "well-voted")
    name = f"well_voted_{abs(hash(location)) % 10**9}"
    source = f"loaded_movies_{abs(hash(location)) % 10**9}"
    read_table(spark, root, "loaded_movies").createOrReplaceTempView(source)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.GOLD_MOVIES.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")
    columns = ", ".join(GOLD)
    run_statement(
        spark, INSERT_WELL_VOTED.format(target=name, columns=columns, source=source), {"min_votes": min_votes}
    )
    return spark.read.schema(schemas.GOLD_MOVIES).parquet(location).select(*GOLD)
