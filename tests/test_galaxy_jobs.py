import math

import pytest

from skyloom.operators.encoders import trigram_encoder
from skyloom.operators.keys import get_quarantine_table
from skyloom.plans.galaxies import (
    audit,
    classification,
    feed,
    load,
    matching,
    queries,
    reports,
    runs,
)
from skyloom.plans.galaxies.rules import (
    DEFAULT_TABLE,
    DISTANCE_COL,
    filter_qualifying_records,
)
from skyloom.sources.datasets import read_dataset
from skyloom.sources.tables import Table
from tests.comparison import run_sql
from tests.helpers import (
    assert_rows,
    make_extract_row,
    make_df,
    timestamp_at_hour,
    get_physical_plan,
    rows,
    stop_before_publishing,
    write_datasets,
)

RECORDS = [
    make_extract_row(2, "twice", 20),
    make_extract_row(1, "twice", 30),
    make_extract_row(1, "twice", 30),
    make_extract_row(3, "edge", 500_000),
    make_extract_row(4, None, 5),
    make_extract_row(5, "huge", 5, second=2**31),
    make_extract_row(6, "unmeasured", None),
    make_extract_row(7, "", -1),
    make_extract_row(8, "deep", -(2**31) - 1),
]


def extracts(spark, records=RECORDS):
    return make_df(spark, "galaxy_extracts", records)


def make_catalog_df(spark, *names):
    return make_df(
        spark, "galaxy_catalog", [(name, 1, 1, None, None) for name in names]
    )


def test_interrupted_load_completes_on_retry_without_duplicates(spark, tmp_path):
    with stop_before_publishing(DEFAULT_TABLE):
        load.load_galaxies(extracts(spark), tmp_path)
    table = Table(spark, tmp_path, DEFAULT_TABLE)
    assert table.read().isEmpty() and table.signals().isEmpty()

    for _ in range(2):
        load.load_galaxies(extracts(spark), tmp_path)
    assert rows(
        load.build_galaxy_report(table), "report_row", "name", DISTANCE_COL
    ) == [(1, "", -1), (2, "twice", 30)]
    rejected = [("4", "null_name"), ("5", "overflow"), ("8", "overflow")]
    assert_rows(get_quarantine_table(table).read(), rejected, "source_id", "reason")
    assert table.signals().count() == 2


def test_lower_threshold_preserves_existing_rows(spark, tmp_path):
    load.load_galaxies(extracts(spark), tmp_path, threshold=500_000.5)
    table = load.load_galaxies(extracts(spark), tmp_path, threshold=0)
    assert_rows(table.read(), [("",), ("twice",), ("edge",)], "name")


@pytest.mark.parametrize(
    "arguments", [{"threshold": "near"}, {"threshold": math.nan}, {"sample_size": -1}]
)
def test_rejects_invalid_parameters_before_writing(spark, tmp_path, arguments):
    with pytest.raises(ValueError):
        load.load_galaxies(extracts(spark), tmp_path, **arguments)
    assert not list(tmp_path.iterdir())


def test_threshold_filter_is_pushed_down_and_columns_are_pruned(spark, small_data):
    plan = get_physical_plan(
        filter_qualifying_records(
            read_dataset(spark, small_data, "galaxy_extracts"), 1000.5
        ).select("name")
    )
    assert f"LessThan({DISTANCE_COL},1001)" in plan
    assert "characteristics" not in plan


def test_dry_run_reports_first_matching_outcome(spark):
    outcomes_df = audit.classify_record_outcomes(
        extracts(spark), make_catalog_df(spark, "")
    )
    expected = [
        "insert",
        "duplicate",
        "too_far",
        "null_name",
        "overflow",
        "no_distance",
        "already_stored",
        "overflow",
    ]
    assert_rows(outcomes_df, enumerate(expected, start=1), "record_id", "outcome")


def test_upsert_ignores_arrival_order_and_recovers_from_interruption(spark, tmp_path):
    def upsert(*records):
        return load.upsert_latest_records(extracts(spark, records), tmp_path).select(
            "name", DISTANCE_COL, "action"
        )

    table = load.load_galaxies(
        extracts(spark, [make_extract_row(1, "a", 1), make_extract_row(2, "b", 2)]),
        tmp_path,
    )
    newer_records = [
        make_extract_row(3, "a", 3, at=9),
        make_extract_row(4, "b", 2, at=9),
        make_extract_row(5, "c", 5, at=9),
    ]
    with stop_before_publishing(DEFAULT_TABLE):
        upsert(*newer_records)
    assert table.read().count() == 2
    assert_rows(
        upsert(*newer_records),
        [("a", 3, "updated"), ("b", 2, "unchanged"), ("c", 5, "inserted")],
    )
    late_upsert_df = upsert(
        make_extract_row(6, "a", 6, at=5),
        make_extract_row(7, "b", 7, at=5),
        *newer_records,
    )
    assert_rows(
        late_upsert_df,
        [("a", 3, "unchanged"), ("b", 2, "unchanged"), ("c", 5, "unchanged")],
    )


def test_feed_files_are_loaded_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        '{"name": "a", "distance_from_milkyway": 7}',
        "",
        '{"name": "a", "distance_from_milkyway": "3"}\r',
    ]
    (tmp_path / "in" / "drop.jsonl").write_text("\n".join(lines) + "\n")
    for _ in range(2):
        table = feed.load_feed_files(spark, tmp_path / "in", tmp_path)
    assert rows(table.read(), "name", DISTANCE_COL) == [("a", 3)]
    assert rows(get_quarantine_table(table).read(), "source", "reason", "raw_text") == [
        ("feed", "malformed", "")
    ]


def test_extracts_take_precedence_over_feed_lines(spark, tmp_path):
    raw_lines = [
        '{"name": "twice", "distance_from_milkyway": 1}',
        '{"name": "edge", "distance_from_milkyway": 2}',
        "{}",
    ]
    lines_df = make_df(spark, "line_id bigint, raw_line string", enumerate(raw_lines))
    for _ in range(2):
        table = feed.load_extracts_and_feed(extracts(spark), lines_df, tmp_path)
    expected = [("twice", 30, "extract"), ("", -1, "extract"), ("edge", 2, "feed")]
    assert_rows(table.read(), expected, "name", DISTANCE_COL, "source")
    assert_rows(
        get_quarantine_table(table).read().groupBy("source").count(),
        [("extract", 3), ("feed", 1)],
    )


RUNS = [
    (9, timestamp_at_hour(1), "manual", 50.0),
    (2, timestamp_at_hour(2), "manual", math.nan),
    (3, timestamp_at_hour(2), "manual", None),
]
RUN_RECORDS = [
    make_extract_row(1, "a", 60, run=9),
    make_extract_row(2, None, 60, run=9),
    make_extract_row(9, "b", 10, run=9),
    make_extract_row(3, "a", 70, run=2),
    make_extract_row(4, None, 70, run=2),
    make_extract_row(5, "a", 80, run=3),
    make_extract_row(5, "a", 80, run=3),
    make_extract_row(6, "b", 80, run=3),
    make_extract_row(7, "unlisted", 1, run=77),
]


def test_runs_apply_atomically_and_in_order_across_restarts(spark, tmp_path):
    records_df = extracts(spark, RUN_RECORDS)
    runs.apply_runs(records_df, make_df(spark, "load_runs", RUNS[:1]), tmp_path)
    with stop_before_publishing(f"{DEFAULT_TABLE}_runs"):
        runs.apply_runs(records_df, make_df(spark, "load_runs", RUNS), tmp_path)
    table = runs.apply_runs(records_df, make_df(spark, "load_runs", RUNS), tmp_path)
    assert_rows(
        table.read(),
        [("a", 80, 3), ("b", 10, 9)],
        "name",
        DISTANCE_COL,
        "loaded_by_run",
    )
    assert_rows(
        runs.get_run_log(table).read(),
        [(9, False), (2, True), (3, False)],
        "run_id",
        "failed",
    )


def test_audit_includes_runs_without_records(spark):
    runs_df = make_df(
        spark, "load_runs", [*RUNS, (1, timestamp_at_hour(5), "manual", 1.0)]
    )
    audit_df = runs.audit_runs(
        extracts(spark, RUN_RECORDS), runs_df, make_catalog_df(spark, "old")
    )
    expected = [
        (9, 3, 1, 0, False, 1, 2),
        (2, 2, 2, 1, True, 0, 2),
        (3, 2, 2, 0, False, 1, 3),
    ]
    assert_rows(audit_df, [*expected, (1, 0, 0, 0, False, 0, 3)])


def test_threshold_sweep_uses_exclusive_upper_bounds(spark):
    thresholds = [-math.inf, 60.0, 60.0, 60.5, math.inf]
    runs_df = make_df(
        spark,
        "load_runs",
        [
            (run_id, timestamp_at_hour(0), "manual", threshold)
            for run_id, threshold in enumerate(thresholds)
        ],
    )
    sweep_df = runs.sweep_thresholds(
        extracts(spark, RUN_RECORDS), runs_df, make_catalog_df(spark, "b")
    )
    assert_rows(
        sweep_df,
        [(-math.inf, 0, 0, 0), (60.0, 2, 2, 1), (60.5, 4, 3, 2), (math.inf, 8, 3, 2)],
    )


def test_restaging_run_without_qualifying_records_clears_its_rows(spark, tmp_path):
    records_df = extracts(spark, RUN_RECORDS)
    runs.stage_near_records(records_df, make_df(spark, "load_runs", RUNS), tmp_path)
    stricter_run_df = make_df(
        spark, "load_runs", [(3, timestamp_at_hour(2), "manual", 0.0)]
    )
    staging_table = runs.stage_near_records(
        records_df.filter("run_id = 3"), stricter_run_df, tmp_path
    )
    assert_rows(
        staging_table.read(),
        [(9, 50.0), (3, 5e5), (4, 5e5), (7, 5e5)],
        "record_id",
        "threshold",
    )


def test_variants_differ_only_in_case_spacing_or_unicode_form(spark):
    names = [
        "Cafe\u0301  X",
        "café\tx\n",
        "Cafe X",
        "Café\u00a0X",
        "ΟΔΟΣ",
        "οδος",
        " ",
        "",
    ]
    variants_df = audit.find_name_variants(
        extracts(spark, [make_extract_row(*pair) for pair in enumerate(names)]),
        make_catalog_df(spark),
    )
    assert_rows(
        variants_df.groupBy("folded_name").count(),
        [("café x", 2), ("οδος", 2), ("", 2)],
    )


def test_distinct_name_estimates_are_within_five_percent(spark, medium_data):
    exact_counts = run_sql(
        """SELECT day, count(*) FILTER (extracted_at::DATE = day) AS row_count,
                  count(DISTINCT name) FILTER (extracted_at::DATE = day) AS day_names, count(DISTINCT name) AS so_far
           FROM (SELECT DISTINCT extracted_at::DATE AS day FROM galaxy_extracts)
           JOIN galaxy_extracts ON extracted_at::DATE <= day GROUP BY day ORDER BY day""",
        medium_data,
    ).to_pylist()
    estimates = sorted(rows(queries.galaxy_distinct_names_approx(spark, medium_data)))
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:2] == (expected["day"], expected["row_count"])
        assert estimate[2:] == pytest.approx(
            (expected["day_names"], expected["so_far"]), rel=0.05, abs=2
        )


def test_distinct_name_estimates_count_empty_strings_and_handle_all_null_days(spark):
    records = [
        make_extract_row(1, None),
        make_extract_row(2, "", at=24),
        make_extract_row(3, "a", at=24),
        make_extract_row(4, None, at=48),
    ]
    assert_rows(
        reports.estimate_distinct_name_growth(extracts(spark, records)).drop(
            "extract_date"
        ),
        [(1, 0, 0), (2, 2, 2), (1, 0, 2)],
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, medium_data
):
    records_sql = f"SELECT DISTINCT record_id, type_of_galaxy, {DISTANCE_COL} AS d FROM galaxy_extracts WHERE d IS NOT NULL"
    grouped = run_sql(
        f"SELECT type_of_galaxy, list(d) AS all_d FROM ({records_sql}) GROUP BY 1",
        medium_data,
    ).to_pylist()
    distances_by_type = {group["type_of_galaxy"]: group["all_d"] for group in grouped}
    quantiles = rows(queries.galaxy_distance_quantiles_approx(spark, medium_data))
    assert len(quantiles) == 6 * len(distances_by_type)
    for galaxy_type, percentile, count, distance in quantiles:
        values = distances_by_type[galaxy_type]
        assert count == len(values) and distance in values
        assert (
            100 * sum(value < distance for value in values)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(value <= distance for value in values)
            >= (percentile - 0.5) * count
        )


def test_saved_type_model_beats_majority_class_baseline_on_held_out_rows(
    spark, medium_data, tmp_path
):
    galaxies_df = read_dataset(spark, medium_data, "galaxy_catalog")
    predictions_df, accuracy = classification.train_type_model(galaxies_df, tmp_path)
    test_rows = rows(
        predictions_df.filter("role = 'test'"), "type_of_galaxy", "predicted_type"
    )
    labels = [label for label, _ in test_rows]
    assert accuracy == pytest.approx(
        sum(label == predicted for label, predicted in test_rows) / len(test_rows)
    )
    assert accuracy > max(map(labels.count, labels)) / len(labels) + 0.2
    reloaded_predictions_df = classification.predict_types(
        galaxies_df, classification.load_type_model(spark, tmp_path)
    )
    assert_rows(
        reloaded_predictions_df,
        rows(predictions_df, "name", "predicted_type"),
        "name",
        "predicted_type",
    )


@pytest.mark.parametrize("kind", [None, "", "Wisp"])
def test_type_prediction_with_single_class_or_no_labels(spark, tmp_path, kind):
    galaxies_df = make_df(
        spark, "galaxy_catalog", [(f"g{i}", None, None, kind, None) for i in range(9)]
    )
    assert set(
        rows(
            classification.train_type_model(galaxies_df, tmp_path).predictions,
            "predicted_type",
        )
    ) == {(kind,)}


def test_type_model_learns_all_two_thousand_classes(spark, tmp_path):
    type_ids = [i % 2000 for i in range(24_000)]
    data = [
        (f"g{i}", i, None, f"type {type_id}", f"a dim{type_id} glow{type_id}")
        for i, type_id in enumerate(type_ids)
    ]
    predictions_df = queries.galaxy_type_prediction(
        spark, write_datasets(spark, tmp_path, galaxy_catalog=data)
    )
    assert rows(
        predictions_df, "count(predicted_type)", "count(DISTINCT predicted_type)"
    ) == [(24_000, 2000)]
    assert predictions_df.filter(
        "role = 'test' AND predicted_type <> type_of_galaxy"
    ).isEmpty()


def test_quantiles_preserve_bigint_precision(spark):
    records = [
        make_extract_row(1, "far", 2**53 + 1),
        make_extract_row(2, "odd", -(2**63) + 1, kind=None),
    ]
    quantiles_df = reports.estimate_distance_quantiles(extracts(spark, records))
    assert set(rows(quantiles_df, "type_of_galaxy", "distance")) == {
        ("Wisp", 2**53 + 1),
        (None, -(2**63) + 1),
    }


def test_large_catalog_is_encoded_in_small_batches(spark):
    def encode_with_batch_limit(texts):
        if len(texts) > 2048:
            raise ValueError(f"a batch has {len(texts)} texts")
        return trigram_encoder(texts)

    ids_df = spark.range(2500 * spark.sparkContext.defaultParallelism)
    catalog_df = ids_df.selectExpr(
        "concat('Wisp ', id) AS name", f"int(id) AS {DISTANCE_COL}"
    )
    matches_df = matching.fuzzy_match_names(
        make_df(spark, "galaxy_name_list", [(1, "Wisp 2345")]),
        catalog_df,
        encode_with_batch_limit,
        k=1,
    )
    assert rows(matches_df) == [(1, 1, "Wisp 2345", 2345, 0.0)]
