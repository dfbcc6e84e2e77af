"""Expected-result SQL for the queries whose result SQL can state.

Each ``.sql`` file in this folder computes one named part of a query over the
raw tables (registered as views under their table names) in DuckDB's dialect.
``expected_queries()`` composes them into one statement per query, used by the
tests as an independent statement of what the Spark jobs must return.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).parent


def _sql(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def _over_silver(name: str, winners: bool = False) -> str:
    ctes = [f"silver AS ({_sql('clean_silver_rows')})"]
    if winners:
        ctes.append(f"winners AS ({_sql('batch_winners')})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + _sql(name) + "\n)"


def _over_lookups(name: str) -> str:
    return f"WITH lookups AS ({_sql('latest_search_lookups')})\nSELECT * FROM (\n{_sql(name)}\n)"


def _raw_bronze_ctes() -> str:
    return (
        f"WITH lookups AS ({_sql('latest_search_lookups')}),\n"
        f"raw_bronze AS ({_sql('answered_lookups_as_bronze')})"
    )


def _compose(body: str, *ctes: tuple[str, str]) -> str:
    """``WITH name AS (file), ... SELECT * FROM (body file)``."""
    defs = ",\n".join(f"{name} AS ({_sql(file) if not file.lstrip().upper().startswith('SELECT') else file})"
                      for name, file in ctes)
    return f"WITH {defs}\nSELECT * FROM (\n{_sql(body)}\n)"


_LATEST_DETAIL = ("latest", "latest_detail_per_id")
_LANDED = ("candidates", "landed_detail_records")
_TYPED = ("typed", "typed_detail_bodies")
_CLEANED = ("cleaned", "cleaned_detail_rows")
_OK_200 = ("candidates", "SELECT * FROM detail_responses WHERE status = 200")
_LATEST_OVERALL = ("candidates", "SELECT * FROM latest")


def expected_queries() -> dict[str, str]:
    """DuckDB SQL per query name, over the raw tables registered as views."""
    return {
        "silver_movies_build": _sql("clean_silver_rows"),
        "silver_partition_counts": _over_silver("silver_rows_per_partition"),
        "silver_month_read": _over_silver("silver_june_2023"),
        "search_result_rows": _sql("landed_result_rows"),
        "primary_key_winners": _over_silver("winning_movie_rows", winners=True),
        "column_rule_check": _over_silver("silver_rule_violations"),
        "gold_movies_load": _over_silver("accepted_gold_movies", winners=True),
        "gold_movie_rejects": _over_silver("refused_gold_movies", winners=True),
        "gold_genres_load": _over_silver("new_winner_genre_pairs", winners=True),
        "gold_genre_rejects": _over_silver("refused_genre_pairs", winners=True),
        "genre_bridge": _over_silver("silver_genre_pairs"),
        "foreign_key_orphans": _over_silver("orphan_genre_pairs"),
        "genre_movie_counts": _over_silver("genre_counts_after_load", winners=True),
        "gold_movies_merge": _over_silver("merged_gold_movies", winners=True),
        "gold_insert_select": _sql("well_voted_movies"),
        "silver_from_search_responses": (
            f"WITH lookups AS ({_sql('latest_search_lookups')}),\n"
            f"search_bronze AS ({_sql('answered_lookups_as_bronze')})\n"
            f"SELECT * FROM (\n{_sql('clean_silver_rows')}\n)"
        ),
        "search_lenient": _over_lookups("lenient_search_answers"),
        "search_error_report": _sql("failed_search_requests"),
        "search_hit_rate": _over_lookups("search_lookup_outcomes"),
        "search_refetch_names": _over_lookups("names_to_search_again"),
        "movie_latest_version": _raw_bronze_ctes() + f"\nSELECT * FROM (\n{_sql('latest_movie_versions')}\n)",
        "gold_stale_movies": (
            _raw_bronze_ctes()
            + f",\nlatest_versions AS ({_sql('latest_movie_versions')})\n"
            + f"SELECT * FROM (\n{_sql('stale_loaded_movies')}\n)"
        ),
        "detail_bronze_land": _compose("landed_detail_records", _LATEST_DETAIL),
        "details_silver_clean": _compose("cleaned_detail_rows", _LATEST_DETAIL, _LANDED, _TYPED),
        "incomplete_detail_drop": _compose("complete_detail_rows", _LATEST_DETAIL, _LANDED, _TYPED, _CLEANED),
        "collection_entries": _compose("collection_map_entries", _LATEST_DETAIL, _LANDED, _TYPED, _CLEANED),
        "detail_records_typed": _compose("typed_detail_records", _OK_200, _TYPED),
        "gold_genres_waiting": _raw_bronze_ctes() + f"\nSELECT * FROM (\n{_sql('genre_pairs_by_load_day')}\n)",
        "detail_refetch_ids": _compose("details_to_fetch_again", _LATEST_DETAIL),
        "detail_request_urls": _sql("detail_urls"),
        "details_current": _compose(
            "current_detail_rows", ("candidates", "latest_good_detail_per_id"), _TYPED, _CLEANED
        ),
        "details_gold_load": _compose(
            "accepted_detail_movies", ("candidates", "latest_good_detail_per_id"), _TYPED, _CLEANED, ("complete", "complete_detail_rows")
        ),
        "similar_movies": _compose(
            "most_similar_movies", ("candidates", "latest_good_detail_per_id"), _TYPED, _CLEANED
        ),
        "batch_name_keys": _sql("names_of_latest_date"),
        "registry_find": _sql("registry_year_2024"),
        "new_names_per_date": _sql("registrations_per_date"),
        "registry_duplicates": _sql("repeated_registrations"),
        "language_year_stats": _sql("language_year_summary"),
        "top_popular_per_year": _sql("ten_most_popular_per_year"),
        "new_movies_per_crawl": _sql("first_sightings_per_crawl"),
        "movie_change_log": _sql("vote_count_changes"),
        "detail_stream_latest": _sql("latest_good_detail_votes"),
        "detail_stream_status_counts": _sql("hourly_status_counts"),
        "name_registry_stream_dedup": _sql("first_registrations"),
        "search_stream_silver": (
            f"WITH lookups AS ({_sql('latest_search_lookups')}),\n"
            f"search_bronze AS ({_sql('answered_lookups_as_bronze')})\n"
            f"SELECT * FROM (\n{_sql('clean_silver_rows')}\n)"
        ),
    }
