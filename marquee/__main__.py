"""Run one catalogue job from the command line.

    python -m marquee JOB TABLES_FOLDER [--output PATH] [--show N] [--param NAME=VALUE ...]

The job reads the landed tables in TABLES_FOLDER.  Its result is written as
Parquet to PATH when given, otherwise its row count and first rows are shown.
Jobs that write layers put them under the session's ``spark.checkpoint.dir``
unless their own folder parameter is passed with ``--param``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import (
    backfill,
    catalog,
    daily,
    detail_stats,
    details,
    details_gold,
    feed,
    gold,
    history,
    incremental,
    listing,
    lookup,
    models,
    recommend,
    registry,
    schema_log,
    search,
    silver,
    similar,
    trends,
    waiting,
)
from marquee.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    fn.__name__: fn
    for fn in [
        listing.listing_links_extract,
        listing.listing_names,
        listing.listing_link_counts,
        listing.name_registry_refresh,
        listing.unseen_names,
        registry.batch_name_keys,
        registry.registry_find,
        registry.new_names_per_date,
        registry.registry_duplicates,
        registry.search_request_urls,
        similar.title_near_duplicates,
        search.search_lenient,
        search.search_error_report,
        search.search_hit_rate,
        search.name_match_quality,
        search.search_refetch_names,
        search.silver_from_search_responses,
        search.movie_latest_version,
        search.gold_stale_movies,
        silver.search_result_rows,
        silver.silver_movies_build,
        silver.silver_partition_counts,
        silver.silver_month_read,
        gold.primary_key_winners,
        gold.column_rule_check,
        gold.gold_movies_load,
        gold.gold_movie_rejects,
        gold.gold_genres_load,
        gold.gold_genre_rejects,
        gold.genre_bridge,
        gold.foreign_key_orphans,
        gold.genre_movie_counts,
        gold.gold_movies_merge,
        gold.gold_insert_select,
        feed.feed_results_scan,
        feed.feed_id_registry_load,
        feed.feed_row_counts,
        details.detail_bronze_land,
        details.details_silver_clean,
        details.detail_records_typed,
        details.detail_records_inferred,
        details.incomplete_detail_drop,
        details.collection_entries,
        details.detail_refetch_ids,
        details.detail_request_urls,
        details.details_current,
        detail_stats.collection_summary,
        detail_stats.company_movie_counts,
        detail_stats.company_components,
        detail_stats.genre_dictionary,
        detail_stats.gold_genre_names,
        detail_stats.hot_id_share,
        catalog.language_year_stats,
        catalog.top_popular_per_year,
        catalog.popularity_quantiles_approx,
        catalog.distinct_movies_approx,
        catalog.new_movies_per_crawl,
        catalog.movie_change_log,
        trends.weekly_vote_gains,
        lookup.catalogue_search,
        models.genre_from_overview_model,
        models.vote_average_model,
        recommend.similar_movies,
        history.movie_layer_trace,
        history.movie_history,
        history.movie_master_build,
        history.response_field_profile,
        history.chart_movie_links,
        incremental.silver_incremental_build,
        listing.chart_stays,
        daily.medallion_daily_run,
        backfill.medallion_backfill,
        waiting.gold_genres_waiting,
        details_gold.details_gold_load,
        schema_log.detail_schema_versions,
        daily.search_bronze_land,
        daily.daily_run_resume,
        daily.details_daily_run,
        streaming.detail_stream_latest,
        streaming.detail_stream_status_counts,
        streaming.name_registry_stream_dedup,
        streaming.search_stream_silver,
    ]
}


def parse_params(pairs: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` pairs; integer-looking values become integers."""
    params: dict[str, object] = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m marquee",
        description=__doc__.splitlines()[0],
        epilog="jobs: " + ", ".join(sorted(JOBS)),
    )
    parser.add_argument("job", metavar="JOB", choices=sorted(JOBS), help="the job to run (listed below)")
    parser.add_argument("tables", help="folder holding the landed tables, one <name>.parquet each")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--param", action="append", default=[], help="job parameter NAME=VALUE")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables, **parse_params(args.param))
    if args.output:
        result.write.parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
