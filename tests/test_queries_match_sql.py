"""Test every query expressible in SQL against DuckDB results on the same datasets."""

import pytest

from skyloom.plans.galaxies import queries as galaxies
from skyloom.plans.galaxies import sql as galaxy_sql
from skyloom.plans.roster import queries as roster
from skyloom.plans.roster import sql as roster_sql
from skyloom.plans.search import queries as search
from skyloom.plans.search import sql as search_sql
from skyloom.sources.datasets import read_dataset
from skyloom.streaming import queries as streams
from skyloom.streaming import sql as stream_sql
from tests.awkward_rows import generate_edge_case_rows
from tests.comparison import assert_matches_sql
from tests.helpers import make_df, get_physical_plan

QUERY_SQL_PAIRS = [
    (galaxies.galaxy_etl, galaxy_sql.LOADED_REPORT),
    (galaxies.galaxy_etl_sampled, galaxy_sql.SAMPLED_LOAD),
    (galaxies.galaxy_daily_runs, galaxy_sql.TABLE_AFTER_RUNS),
    (galaxies.galaxy_upsert_latest, galaxy_sql.MERGED_TABLE),
    (galaxies.galaxy_two_source_load, galaxy_sql.TWO_SOURCE_LOAD),
    (galaxies.galaxy_quarantine_summary, galaxy_sql.QUARANTINE_SUMMARY),
    (galaxies.galaxy_feed_parse, galaxy_sql.PARSED_FEED),
    (galaxies.galaxy_feed_schema_drift, galaxy_sql.FEED_DRIFT),
    (galaxies.galaxy_near_records, galaxy_sql.NEAR_RECORDS),
    (galaxies.galaxy_run_audit, galaxy_sql.RUN_AUDIT),
    (galaxies.galaxy_threshold_sweep, galaxy_sql.THRESHOLD_SWEEP),
    (galaxies.galaxy_exact_sample, galaxy_sql.SAMPLED_TENTH),
    (galaxies.galaxy_key_violations, galaxy_sql.KEY_VIOLATIONS),
    (galaxies.galaxy_record_outcomes, galaxy_sql.RECORD_OUTCOMES),
    (galaxies.galaxy_ignored_changes, galaxy_sql.IGNORED_CHANGES),
    (galaxies.galaxy_reconcile, galaxy_sql.RECONCILIATION),
    (galaxies.galaxy_version_history, galaxy_sql.VERSION_HISTORY),
    (galaxies.galaxy_name_variants, galaxy_sql.NAME_VARIANTS),
    (galaxies.galaxy_sorted_export, galaxy_sql.SORTED_CATALOG),
    (galaxies.galaxy_nearest_per_type, galaxy_sql.NEAREST_PER_TYPE),
    (galaxies.galaxy_type_summary, galaxy_sql.TYPE_SUMMARY),
    (galaxies.galaxy_name_lookup, galaxy_sql.CLOSEST_NAMES),
    (galaxies.galaxy_description_search, galaxy_sql.CLOSEST_DESCRIPTIONS),
    (search.word_search, search_sql.CLOSEST_TEXTS),
    (search.word_search_requests, search_sql.REQUEST_MATCHES),
    (search.word_list_rows, search_sql.LIST_ROWS),
    (search.search_request_validation, search_sql.REQUEST_VERDICTS),
    (search.search_frequent_words_approx, search_sql.FREQUENT_WORDS),
    (search.corpus_embed, search_sql.CORPUS_VECTORS),
    (search.corpus_add_words, search_sql.ADDED_WORDS),
    (search.vector_validation, search_sql.VECTOR_VERDICTS),
    (search.vector_text_conflicts, search_sql.CONFLICTING_VECTORS),
    (search.vector_table_append, search_sql.APPENDED_VECTORS),
    (search.vector_table_replace, search_sql.REENCODED_VECTORS),
    (search.vector_entry_exchange, search_sql.EXCHANGED_ENTRIES),
    (search.nearest_vectors_single, search_sql.NEAREST_TO_LATEST_QUERY),
    (search.nearest_vectors_batch, search_sql.NEAREST_VECTORS),
    (search.nearest_vectors_as_of, search_sql.NEAREST_AS_OF),
    (search.nearest_distinct_texts, search_sql.NEAREST_TEXTS),
    (search.vector_radius_search, search_sql.VECTORS_IN_RADIUS),
    (search.related_words_expansion, search_sql.RELATED_WORDS),
    (search.encoder_swap_comparison, search_sql.ENCODER_COMPARISON),
    (roster.roster_report, roster_sql.REPORT_LINES),
    (roster.roster_payloads, roster_sql.PAYLOAD_OUTCOMES),
    (roster.roster_people, roster_sql.LISTED_PEOPLE),
    (roster.roster_map_records, roster_sql.GREETED_PEOPLE),
    (roster.roster_current, roster_sql.CURRENT_PEOPLE),
    (roster.roster_changes, roster_sql.ARRIVALS_AND_DEPARTURES),
    (roster.roster_stays, roster_sql.STAYS),
    (roster.craft_daily_occupancy, roster_sql.DAILY_OCCUPANCY),
    (roster.crew_networks, roster_sql.CREW_NETWORKS),
    (roster.endpoint_health, roster_sql.ENDPOINT_HEALTH),
    (roster.endpoint_failure_streaks, roster_sql.FAILURE_STREAKS),
    (roster.endpoint_poll_list, roster_sql.UNPAUSED_ENDPOINTS),
    (streams.galaxy_table_updates, stream_sql.DELIVERED_ROWS),
    (streams.galaxy_feed_stream, stream_sql.FEED_LINE_COUNTS),
    (streams.galaxy_stream_daily_counts, stream_sql.DAILY_COUNTS),
    (streams.corpus_stream_embed, stream_sql.DISTINCT_TEXT_VECTORS),
    (streams.vector_stream_nearest, search_sql.NEAREST_VECTORS),
    (streams.search_request_stream, stream_sql.REQUEST_REPLIES),
    (streams.roster_table_updates, stream_sql.DELIVERED_ROSTERS),
    (streams.roster_stream_sightings, stream_sql.SIGHTINGS),
    (streams.roster_stream_head_count, stream_sql.HEAD_COUNTS),
    (streams.roster_stream_outages, stream_sql.INCIDENTS),
]


@pytest.fixture(scope="module")
def data_dir(spark, small_data, tmp_path_factory) -> str:
    """Write the small datasets with edge-case rows appended and return their directory."""
    output_dir = tmp_path_factory.mktemp("datasets")
    for name, edge_case_rows in generate_edge_case_rows().items():
        combined_df = read_dataset(spark, small_data, name).union(
            make_df(spark, name, edge_case_rows)
        )
        output_df = (
            combined_df.dropDuplicates(["name"])
            if name == "galaxy_catalog"
            else combined_df
        )
        output_df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql_without_cross_join(
    spark, data_dir, query, statement
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, statement, data_dir)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
