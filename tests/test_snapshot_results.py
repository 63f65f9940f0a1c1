"""Compare each job that has an exact result with its SQL or row-by-row Python reference implementation."""

import json
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.models import duckdb_sql as model_sql
from quayside.models import identities, room_effects, room_trends, sigma_clipping
from quayside.plans import (
    archiving,
    batches,
    chained_loads,
    cleaning,
    daily_summary,
    delivery,
    documents,
    history,
    incremental_load,
    recovery,
    setup,
    upload_cleaning,
    uploads,
)
from quayside.plans import duckdb_sql as plan_sql
from quayside.reports import clamping, exports, foods, pets, raw_feed, rooms
from quayside.reports import documents as document_reports
from quayside.reports import duckdb_sql as report_sql
from quayside.session import settings
from tests import by_hand, odd_rows
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_rows_equal,
    collect,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
    write_snapshot,
    written_plans,
)

FORBIDDEN_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)

SQL_REFERENCES = {
    setup.create_staging_tables: plan_sql.TABLE_DESCRIPTIONS,
    cleaning.clean_readings: plan_sql.CLEAN_READINGS,
    cleaning.extremes_report_with_bounds: plan_sql.EXTREMES_REPORT,
    cleaning.quarantine_readings: plan_sql.DROPPED_READINGS,
    chained_loads.clean_then_load_full: plan_sql.READINGS_REBUILT_FROM_RAW,
    chained_loads.clean_then_load_incremental: plan_sql.READINGS_WITH_LATEST_RAW_DAYS,
    incremental_load.replay_incremental_loads: plan_sql.REPLAYED_READINGS,
    incremental_load.resume_incremental_loads: plan_sql.EXPORT_LEDGER,
    daily_summary.refresh_daily_summary: plan_sql.DAILY_SUMMARY,
    recovery.recover_dropped_readings: plan_sql.READINGS_WITH_RECOVERED,
    archiving.archive_old_readings: plan_sql.LIVE_AND_ARCHIVED_READINGS,
    delivery.deliver_to_warehouse: plan_sql.DELIVERED_READINGS,
    delivery.sync_warehouse_changes: plan_sql.READINGS_WITH_RELOADED_DAYS,
    batches.upsert_pet_batches: plan_sql.UPSERTED_PETS,
    batches.upsert_food_batches: plan_sql.UPSERTED_FOODS,
    batches.restore_foods_as_of: plan_sql.RESTORED_FOODS,
    batches.assign_food_ids: plan_sql.FOOD_IDS,
    batches.resume_food_upserts: plan_sql.BATCH_LEDGER,
    history.pet_history: plan_sql.PET_VERSIONS,
    history.food_change_feed: plan_sql.FOOD_CHANGES,
    raw_feed.cleaning_funnel: report_sql.CLEANING_FUNNEL,
    raw_feed.profile_raw_columns: report_sql.COLUMN_PROFILE,
    raw_feed.parse_mixed_dates: report_sql.RECOVERED_TIMES,
    raw_feed.rank_date_layouts: report_sql.TIME_FORMAT_COVERAGE,
    raw_feed.deduplicate_readings: report_sql.DEDUPLICATED_READINGS,
    clamping.daily_means: report_sql.DAILY_SERIES,
    clamping.room_temperature_quantiles: report_sql.PROBE_QUANTILES,
    clamping.winsorize_per_room: report_sql.CLAMPED_PER_ROOM,
    clamping.winsorize_trailing_window: report_sql.CLAMPED_TO_TRAILING_DAYS,
    clamping.room_extreme_days: report_sql.EXTREME_DAYS_PER_ROOM,
    rooms.room_trailing_mean: report_sql.ROLLING_MEANS,
    rooms.room_hot_spells: report_sql.HOT_STREAKS,
    rooms.temperature_rollup: report_sql.MONTHLY_ROLLUP,
    rooms.resample_rooms_hourly: report_sql.HOURLY_GRID,
    rooms.sensor_outages: report_sql.OUTAGES,
    rooms.indoor_outdoor_gap: report_sql.INDOOR_OUTDOOR_PAIRS,
    exports.export_constraint_violations: report_sql.CONSTRAINT_VIOLATIONS,
    exports.missed_late_readings: report_sql.MISSED_READINGS,
    exports.lookback_coverage: report_sql.LOOKBACK_COVERAGE,
    exports.ignored_corrections: report_sql.UNAPPLIED_CORRECTIONS,
    exports.reconcile_readings_by_day: report_sql.DAILY_RECONCILIATION,
    exports.diff_exports: report_sql.EXPORT_CHANGES,
    foods.winsorize_food_nutrients: report_sql.CLAMPED_NUTRIENTS,
    foods.food_percent_daily_values: report_sql.PERCENT_OF_DAILY_VALUES,
    foods.food_nutrient_extremes: report_sql.NUTRIENT_EXTREMES,
    foods.maker_label_quality: report_sql.LABEL_QUALITY,
    pets.pet_merge_plan: report_sql.PET_MERGE_PLAN,
    pets.species_favourite_foods: report_sql.FAVOURITE_FOODS,
    room_trends.room_outdoor_response: model_sql.OUTDOOR_RESPONSE_SQL,
}

PYTHON_REFERENCES = {
    uploads.scan_csv_by_name: by_hand.uploads_by_name,
    uploads.scan_csv_strict: by_hand.uploads_by_position,
    uploads.load_uploaded_files: by_hand.readings_after_uploads,
    upload_cleaning.clean_uploaded_files: by_hand.clean_uploads,
    documents.extract_pets: by_hand.pets,
    documents.extract_foods: by_hand.foods,
    documents.ingest_pets: by_hand.pets_table,
    documents.ingest_foods: by_hand.foods_table,
    documents.ingest_daily_values: by_hand.daily_values_table,
    documents.ingest_documents: by_hand.ingest_counts,
    history.daily_values_history: by_hand.header_changes,
    document_reports.audit_documents: by_hand.audit,
    document_reports.pet_field_census: by_hand.field_census,
    document_reports.nutrition_path_census: by_hand.path_census,
    document_reports.unreadable_food_values: by_hand.lost_values,
    identities.link_pet_identities: by_hand.pet_groups,
    identities.group_duplicate_foods: by_hand.food_groups,
    sigma_clipping.sigma_clip_rooms: by_hand.clipped_rooms,
    room_effects.room_adjusted_daily_means: by_hand.adjusted_means,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark):
    """Run the selected jobs on a snapshot and return its path, a future per job, and the plans of all their writes.

    The edge-case ("odd") snapshot forces every operator onto its code path for large and skewed data. Jobs this
    small spend most of their time waiting on Spark's scheduler, so they run concurrently.
    """
    snapshot_kind = request.param
    base_dir = request.getfixturevalue(
        "data_dir" if snapshot_kind == "sample" else f"{snapshot_kind}_snapshot"
    )
    snapshot = str(base_dir / "sf0.001") if snapshot_kind == "sample" else base_dir
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    def run_job(job):
        result_df = job(spark, snapshot)
        return collect(result_df), get_physical_plan(result_df)

    jobs = [
        case["job"]
        for case in selected_cases
        if case["runs"] == snapshot_kind and "job" in case
    ]
    conf_overrides = FORCE_SHUFFLE_CONF if snapshot_kind == "odd" else {}
    with settings(spark, conf_overrides), written_plans() as plans, ThreadPoolExecutor(
        4
    ) as pool:
        return snapshot, {job: pool.submit(run_job, job) for job in jobs}, plans


@pytest.mark.parametrize(
    "job", [*SQL_REFERENCES, *PYTHON_REFERENCES], ids=lambda job: job.__name__
)
def test_result_matches_reference(runs, job):
    snapshot, futures, _ = runs
    rows, plan = futures[job].result()
    expected = (
        run_sql(snapshot, SQL_REFERENCES[job])
        if job in SQL_REFERENCES
        else PYTHON_REFERENCES[job](snapshot)
    )
    assert_rows_equal(rows, expected)
    assert not FORBIDDEN_OPERATOR_PATTERN.search(plan)


def test_write_plans_have_no_forbidden_operators(runs):
    assert list(filter(FORBIDDEN_OPERATOR_PATTERN.search, runs[2])) == []


@pytest.fixture(scope="module")
def mutated_snapshot(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("mutated"),
        **odd_rows.generate_fuzzed_documents(seed=1, count=3000),
    )


@pytest.mark.parametrize(
    "job",
    [
        uploads.scan_csv_by_name,
        uploads.scan_csv_strict,
        documents.extract_pets,
        documents.extract_foods,
        document_reports.audit_documents,
        document_reports.pet_field_census,
    ],
    ids=lambda job: job.__name__,
)
def test_result_matches_reference_on_fuzzed_documents(spark, mutated_snapshot, job):
    assert_rows_equal(
        job(spark, mutated_snapshot), PYTHON_REFERENCES[job](mutated_snapshot)
    )


def test_parses_large_documents(spark, tmp_path):
    record_count = 30_000
    long_text = 'a "long" name, ' * 20_000
    escaped_text = long_text.replace('"', '""')
    snapshot = write_snapshot(
        tmp_path,
        csv_files=[
            {
                "file_id": 1,
                "body": odd_rows.CSV_HEADER
                + '\nr,"a,b",,1,In' * record_count
                + f'\nr,"{escaped_text}",,,',
            }
        ],
        pet_docs=[
            {
                "doc_id": 1,
                "body": json.dumps(
                    {"pets": [{"name": "Rex"}] * record_count + [{"name": long_text}]}
                ),
            }
        ],
        nutrition_docs=[
            {
                "doc_id": 1,
                "body": f"<n>{'<food/>' * record_count}<food><name>{long_text}.</name></food></n>",
            }
        ],
    )
    for job in (
        uploads.scan_csv_by_name,
        uploads.scan_csv_strict,
        documents.extract_pets,
        documents.extract_foods,
    ):
        rows = job(spark, snapshot).collect()
        assert len(rows) == record_count + 1
        assert any(
            str(value).startswith(long_text)
            for value in max(rows, key=lambda row: row[1])
        )


def test_parses_json_exceeding_jvm_parser_limits(spark, tmp_path):
    nested_array = "[" * 30_000 + '"x"' + "]" * 30_000
    long_number = "1" * 5000
    long_key = "k" * 60_000
    members = [
        f'"species": {nested_array}',
        f'"species": {long_number}, "birthYear": {long_number}',
        f'"{long_key}": 1',
        f'"a": {nested_array[1:]}',
    ]
    bodies = [
        f'{{"pets": [{{"name": "Rex", {member}, "favFoods": ["é"]}}]}}'
        for member in members
    ]
    snapshot = write_snapshot(
        tmp_path,
        pet_docs=[{"doc_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    actual = collect_sorted_tuples(
        documents.extract_pets(spark, snapshot),
        "doc_id",
        "name",
        "species",
        "birth_year",
        "fav_foods",
    )
    assert actual == [
        (n, "Rex", species, None, ["é"])
        for n, species in enumerate([nested_array, long_number, None])
    ]
    json_types = collect_sorted_tuples(
        document_reports.pet_field_census(spark, snapshot).where("field = 'species'"),
        "json_type",
    )
    assert json_types == [("array",), ("number",)]


def test_long_json_keys_are_not_truncated_or_merged(spark, tmp_path):
    # Synthetic documents: the JVM parser accepts the first and rejects the second.
    long_key = "k" * 30_000
    oversized_key = "k" * 60_000
    members = [
        f'"{long_key}": 1',
        f'"{oversized_key}a": 1, "{long_key}": 2, "{oversized_key}é": null, "#key": "", "#value": [], "{oversized_key}a": true',
    ]
    bodies = [f'{{"pets": [{{{member}}}]}}' for member in members]
    snapshot = write_snapshot(
        tmp_path,
        pet_docs=[{"doc_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    actual = collect_sorted_tuples(
        document_reports.pet_field_census(spark, snapshot),
        "field",
        "json_type",
        "documents",
    )
    assert {
        (field.replace(oversized_key, "<huge>").replace(long_key, "<long>"), *rest)
        for field, *rest in actual
    } == {
        ("<long>", "number", 2),
        ("<huge>a", "boolean", 1),
        ("<huge>é", "null", 1),
        ("#key", "string", 1),
        ("#value", "array", 1),
    }


def test_xml_paths_preserve_namespace_prefixes(spark, tmp_path):
    body = '<nutrition xmlns:x="http://a.example/b"><x:food x:id="1"/></nutrition>'
    snapshot = write_snapshot(tmp_path, nutrition_docs=[{"doc_id": 1, "body": body}])
    paths = [
        path
        for (path,) in collect_sorted_tuples(
            document_reports.nutrition_path_census(spark, snapshot), "path"
        )
    ]
    assert paths == [
        "/nutrition",
        "/nutrition/@xmlns:x",
        "/nutrition/x:food",
        "/nutrition/x:food/@x:id",
    ]
