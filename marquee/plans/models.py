"""Learned fills for missing catalogue values, trained and scored with Spark ML.

Both models train on movies whose value is known and predict it for movies
that lack it.  Training data is split by a hash of the movie id (a fixed
fifth is held out), so a retried job sees the same split, and the held-out
metrics are written beside the predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans.details import clean_details, latest_good_bodies
from marquee.sinks.files import write_version
from marquee.sources.files import read_table
from marquee.workspace import fresh_folder, materialize

HOLDOUT_BUCKETS = 5
#: Share of a movie from which a genre is predicted for it beside the likeliest one.
MIN_GENRE_SHARE = 0.2


def held_out(id_col: str = "id") -> F.Column:
    """A fixed fifth of the ids, chosen by hash, kept out of training."""
    return F.pmod(F.xxhash64(id_col), F.lit(HOLDOUT_BUCKETS)) == 0


def overview_features(features: int = 1 << 15) -> Pipeline:
    """Overview text -> TF-IDF over all its terms."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="overview", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            StopWordsRemover(inputCol="words", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
        ]
    )


def predicted_genres(scored: DataFrame, classes: list[int], min_share: float = MIN_GENRE_SHARE) -> DataFrame:
    """``(id, genre_id, share)``: the likeliest genre of each movie and all others of at least ``min_share``."""
    shares = F.arrays_zip(F.lit(classes).alias("genre_id"), vector_to_array("probability").alias("share"))
    best = F.array_max(vector_to_array("probability"))
    listed = scored.select("id", F.filter(shares, lambda g: g["share"] >= F.least(best, F.lit(min_share))).alias("genres"))
    return listed.select("id", F.inline("genres"))


def train_genre_model(movies: DataFrame, folder: str) -> tuple[PipelineModel, list[int], DataFrame]:
    """Fit on movies with genres and an overview.

    A movie counts once for all its genres together, so the model predicts how a
    movie divides among genres: two equally likely genres have half each.  Returns
    the fitted model, the genre id of each class, and the held-out metrics: how many
    of the predicted genres are right, and how many of a movie's genres are found.
    """
    known = movies.where(F.length(F.coalesce("overview", F.lit(""))) > 0).select(
        "id", "overview", F.array_distinct(F.filter("genres.id", lambda g: g.isNotNull())).alias("genre_ids")
    ).where(F.size("genre_ids") > 0)
    train, test = known.where(~held_out()), known.where(held_out())
    text_model = overview_features().fit(train)
    parts = text_model.transform(train).select(
        "features", F.explode(F.col("genre_ids").cast("array<string>")).alias("genre"), (1 / F.size("genre_ids")).alias("weight")
    )
    indexer = StringIndexer(inputCol="genre", outputCol="label").fit(parts)
    classifier = LogisticRegression(family="multinomial", weightCol="weight", maxIter=25, regParam=0.01)
    model = PipelineModel([text_model, classifier.fit(indexer.transform(parts))])
    classes = [int(label) for label in indexer.labels]

    right = F.count_if(F.array_contains("genre_ids", F.col("genre_id")))
    listed = predicted_genres(model.transform(test), classes).join(test.select("id", "genre_ids"), "id")
    wanted = test.agg(F.sum(F.size("genre_ids")).alias("wanted"))
    metrics = listed.agg(right.alias("right"), F.count("*").alias("listed")).select(
        F.try_divide("right", "listed").alias("heldout_precision"),
        F.try_divide("right", wanted.scalar()).alias("heldout_recall"),
        F.lit(len(classes)).alias("classes"),
    )
    write_version(metrics, f"{folder}/metrics")
    return model, classes, metrics


def genre_from_overview_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Predict the genres of movies whose latest details list none, from their overview.

    One row per movie and predicted genre, with the genre's share of the movie.
    """
    folder = folder or fresh_folder(spark, "genre-model")
    movies = latest_good_bodies(spark, root, ["overview", "genres"]).select("id", "overview", "genres")
    movies = movies.withColumn("genres", F.coalesce("genres", F.array().cast(schemas.DETAIL["genres"].dataType)))
    # Training passes over the data many times; parse the answers once.
    movies = materialize(movies)
    model, classes, _ = train_genre_model(movies, folder)
    lacking = movies.where(F.size("genres") == 0).withColumn("overview", F.coalesce("overview", F.lit("")))
    names = movies.select(F.explode("genres").alias("g")).groupBy(F.col("g.id").alias("genre_id")).agg(
        F.min("g.name").alias("genre")
    )
    return predicted_genres(model.transform(lacking), classes).join(names, "genre_id", "left").select(
        "id", "genre_id", "genre", "share"
    )


def rating_features(details: DataFrame) -> DataFrame:
    """Numeric features of a movie's details for the rating model."""
    year = F.year(F.try_to_date(F.col("release_date"), "yyyy-MM-dd"))
    popularity = F.when(F.isnan("popularity"), F.lit(0.0)).otherwise(F.col("popularity"))
    return details.select(
        "id",
        "vote_count",
        "vote_average",
        F.log1p(F.greatest(popularity, F.lit(0.0))).alias("log_popularity"),
        F.log1p(F.greatest(F.col("budget").cast("double"), F.lit(0.0))).alias("log_budget"),
        F.log1p(F.greatest(F.coalesce(F.col("revenue"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_revenue"),
        F.col("runtime").cast("double").alias("runtime"),
        F.coalesce(year, F.lit(0)).cast("double").alias("release_year"),
        F.size("genres").cast("double").alias("genre_count"),
        F.col("adult").cast("double").alias("adult"),
        F.log1p(F.greatest(F.col("vote_count").cast("double"), F.lit(0.0))).alias("log_votes"),
        F.when(F.coalesce(F.col("original_language"), F.lit("")) == "", F.lit("unknown"))
        .otherwise(F.col("original_language"))
        .alias("language"),
    )


RATING_NUMERIC = [
    "log_popularity", "log_budget", "log_revenue", "runtime", "release_year", "genre_count", "adult", "log_votes",
]


def rating_estimator() -> CrossValidator:
    """Ridge regression on standardised features, its strength chosen by 3-fold cross-validation.

    A strong penalty shrinks the fit towards the mean rating, so where the
    details carry little signal the chosen model predicts close to the mean
    instead of fitting noise.
    """
    ridge = LinearRegression(labelCol="vote_average", elasticNetParam=0.0, standardization=True)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="language", outputCol="language_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["language_ix"], outputCols=["language_vec"]),
            VectorAssembler(inputCols=[*RATING_NUMERIC, "language_vec"], outputCol="features"),
            ridge,
        ]
    )
    grid = ParamGridBuilder().addGrid(ridge.regParam, [0.01, 0.1, 1.0, 10.0, 100.0]).build()
    evaluator = RegressionEvaluator(labelCol="vote_average", metricName="rmse")
    return CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=3, seed=11)


def train_rating_model(features: DataFrame, folder: str) -> tuple[object, DataFrame]:
    """Fit on the non-held-out rows; write and return held-out RMSE next to the mean predictor's."""
    train, test = features.where(~held_out()), features.where(held_out())
    model = rating_estimator().fit(train).bestModel
    scored = model.transform(test)
    rmse = RegressionEvaluator(labelCol="vote_average", metricName="rmse").evaluate(scored) if scored.take(1) else None
    mean = train.agg(F.avg("vote_average")).first()[0]
    baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("vote_average") - F.lit(mean), 2)))).first()[0]
    metrics = features.sparkSession.createDataFrame(
        [(rmse, baseline)], "heldout_rmse double, mean_baseline_rmse double"
    )
    write_version(metrics, f"{folder}/metrics")
    return model, metrics


def vote_average_model(
    spark: SparkSession, root: str, min_votes: int = 50, folder: str | None = None
) -> DataFrame:
    """Predict the average rating of movies with fewer than ``min_votes`` votes from their details.

    Trained on movies with at least ``min_votes`` votes in their latest details;
    scored for movies with fewer votes in their details or in gold.
    """
    folder = folder or fresh_folder(spark, "rating-model")
    bodies = materialize(latest_good_bodies(spark, root))
    # Training passes over the data many times; parse the answers once.
    features = materialize(rating_features(clean_details(bodies)))
    # Cleaning fills missing ratings with 0; only ratings that were there are learned from.
    rated = bodies.where(F.col("vote_average").isNotNull()).select("id")
    voted = features.where(F.col("vote_count") >= min_votes).join(rated, "id", "left_semi")
    model, _ = train_rating_model(voted, folder)

    gold_few = read_table(spark, root, "loaded_movies").where(F.col("vote_count") < min_votes).select("id")
    detail_few = features.where(F.col("vote_count") < min_votes).select("id")
    wanted = detail_few.unionByName(gold_few).distinct()
    predicted = model.transform(features.join(wanted, "id", "left_semi"))
    return predicted.select(
        "id", "vote_count", "vote_average", F.col("prediction").alias("predicted_vote_average")
    )
