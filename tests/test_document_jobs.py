"""Tests for loading pets, foods and daily values from synthetic documents, some deliberately malformed."""

import datetime

import pytest

from quayside.plans import batches
from quayside.plans.backlog import get_pending_rows
from quayside.plans.documents import load_daily_values, get_rejects_spec
from quayside.plans.duckdb_sql import BATCH_LEDGER, UPSERTED_FOODS
from quayside.plans.landing import read_file_ledger, run_ingest
from quayside.plans.sandbox import sandbox
from quayside.schemas import DAILY_VALUES, DOCUMENTS, FOOD_BATCHES, FOODS, PETS, to_ddl
from quayside.session import settings
from quayside.sources.snapshot import read_snapshot
from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    run_sql,
    stop_at_publishing,
    collect_sorted_tuples,
)

PETS_JSON = """{"pets": [
  {"name": "Moss", "species": "Cat", "favFoods": ["<em>fresh</em> fish", null], "birthYear": " 2016 "},
  {"name": "Fern", "birthYear": 2019.0},
  {"name": "Reed", "favFoods": null, "birthYear": true}
]}"""
NUTRITION_XML = """<nutrition>
  <daily-values><total-fat units=" g">70</total-fat></daily-values>
  <food><name> Oat Bar </name><name>Ignored</name><serving units=" ml">2.5</serving></food>
  <shelf><food><name>Crème</name><mfr>A &amp; B</mfr><calories total="95" fat="9.0"/></food></shelf>
</nutrition>"""


@pytest.fixture
def landed(tmp_path):
    files = {
        "pets/good.json": PETS_JSON,
        "pets/nameless.json": '{"pets": [{"name": "Lost"}, {}]}',
        "nutrition/good.xml": NUTRITION_XML,
        "nutrition/cut.xml": NUTRITION_XML[:150],
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body, encoding="utf-8")
    return str(tmp_path / "pets"), str(tmp_path / "nutrition")


def read_document_tables(warehouse):
    return [
        collect_sorted_tuples(warehouse.table(spec).read())
        for spec in (PETS, FOODS, DAILY_VALUES)
    ]


def test_ingest_loads_documents_into_three_tables(warehouse, landed):
    report_df = run_ingest(*landed, warehouse)
    assert collect_sorted_tuples(report_df) == [
        ("daily_values", 0, 1, 1),
        ("nutrition_foods", 0, 2, 2),
        ("pets", 0, 3, 3),
    ]
    assert collect_sorted_tuples(
        warehouse.table(PETS).read(), "pet_id", "name", "birth_year", "fav_foods"
    ) == [
        (1, "Moss", 2016, ["<em>fresh</em> fish", None]),
        (2, "Fern", None, []),
        (3, "Reed", None, None),
    ]
    assert [
        row[:7] for row in collect_sorted_tuples(warehouse.table(FOODS).read())
    ] == [
        (1, "Oat Bar", "", 2.5, "ml", None, None),
        (2, "Crème", "A & B", None, None, 95, None),
    ]
    assert [
        row[:4] for row in collect_sorted_tuples(warehouse.table(DAILY_VALUES).read())
    ] == [(1, 70.0, "g", None)]
    for spec, file_name, status in (
        (PETS, "nameless.json", "invalid"),
        (FOODS, "cut.xml", "malformed"),
    ):
        [reject] = warehouse.table(get_rejects_spec(spec)).read().collect()
        assert (
            reject["path"].endswith(file_name)
            and reject["status"] == status
            and reject["detail"]
        )


def test_failed_load_is_isolated_and_completes_on_restart(warehouse, landed):
    with pytest.raises(ExceptionGroup, match="nutrition_foods"), stop_at_publishing(
        FOODS
    ):
        run_ingest(*landed, warehouse)
    pets, foods, daily_values = read_document_tables(warehouse)
    assert (len(pets), len(foods), len(daily_values)) == (3, 0, 1)
    run_ingest(*landed, warehouse)
    assert read_document_tables(warehouse)[::2] == [pets, daily_values]
    assert warehouse.table(FOODS).read().count() == 2


def test_every_landed_file_is_recorded_in_ledger_and_read_once(warehouse, tmp_path):
    pets_dir = tmp_path / "new pets"
    pets_dir.mkdir()
    (pets_dir / "latin.json").write_bytes(
        '{"pets": [{"name": "Zoé"}, {"name": "Zoè"}]}'.encode("latin-1")
    )
    (pets_dir / "empty.json").touch()
    (pets_dir / "_under 100%.json").write_text('{"pets": [{"name": "Moss"}]}')
    (tmp_path / "latin.xml").write_bytes(NUTRITION_XML.encode("latin-1"))
    run_ingest(str(pets_dir), f"{tmp_path}/*.xml", warehouse)
    (pets_dir / "empty.json").write_text('{"pets": [{"name": "Never read"}]}')
    (pets_dir / "later.json").write_text(
        '{"pets": [{"name": "Fern"}, {"name": "Fern"}]}'
    )
    assert collect_sorted_tuples(
        run_ingest(f"{pets_dir}/*.json", f"{tmp_path}/*.xml", warehouse), "offered"
    ) == [(0,), (0,), (2,)]
    assert collect_sorted_tuples(warehouse.table(PETS).read(), "name") == [
        ("Fern",),
        ("Moss",),
    ]
    assert collect_sorted_tuples(
        read_file_ledger(warehouse), "source", "run", "status", "offered"
    ) == [
        ("nutrition", 1, "bad_encoding", 0),
        ("pets", 1, "bad_encoding", 0),
        ("pets", 1, "loaded", 1),
        ("pets", 1, "malformed", 0),
        ("pets", 2, "loaded", 2),
    ]


def test_missing_documents_leave_tables_unchanged(warehouse, landed, tmp_path):
    run_ingest(*landed, warehouse)
    tables_before = read_document_tables(warehouse)
    report_df = run_ingest(f"{tmp_path}/absent.json", f"{tmp_path}/*.absent", warehouse)
    assert collect_sorted_tuples(report_df, "offered") == [(0,)] * 3
    assert read_document_tables(warehouse) == tables_before


def test_only_top_level_daily_values_replace_snapshot_even_if_empty(spark, warehouse):
    def load_and_collect(body: str) -> list[tuple]:
        load_daily_values(
            spark.createDataFrame(
                [(1, datetime.datetime(2024, 1, 1), body)], to_ddl(DOCUMENTS)
            ),
            warehouse,
        )
        return collect_sorted_tuples(
            warehouse.table(DAILY_VALUES).read(), "daily_value_id", "total_fat_value"
        )

    assert (
        load_and_collect(NUTRITION_XML)
        == load_and_collect("<nutrition><old><daily-values/></old></nutrition>")
        == [(1, 70.0)]
    )
    assert load_and_collect("<nutrition><daily-values/></nutrition>") == [(2, None)]


def test_batches_are_applied_exactly_once_across_crashes(spark, odd_snapshot):
    table = sandbox(spark, odd_snapshot, FOODS).table(FOODS)
    backlog_df = read_snapshot(spark, odd_snapshot, "food_batches")
    for just_after in (False, True):
        with pytest.raises(SimulatedJobFailure), stop_at_publishing(
            FOODS, just_after=just_after
        ):
            batches.apply_pending_batches(backlog_df, table, at_most=7)
    assert [batches.apply_pending_batches(backlog_df, table) for _ in range(2)] == [
        23,
        0,
    ]
    assert_rows_equal(
        table.ledger(batches.BATCH_LEDGER), run_sql(odd_snapshot, BATCH_LEDGER)
    )
    assert_rows_equal(table.read(), run_sql(odd_snapshot, UPSERTED_FOODS))


def test_late_batch_inserts_new_keys_without_overwriting_newer_values(spark, warehouse):
    table, records = warehouse.table(FOODS), []
    for day, names in {10: ["shared"], 5: ["shared", "only late"]}.items():
        common_fields = {
            "batch_time": datetime.datetime(2024, 3, day),
            "mfr": "",
            "calories_total": day,
        }
        records += [
            {"record_id": len(records) + n, "name": name, **common_fields}
            for n, name in enumerate(names)
        ]
        assert (
            batches.apply_pending_batches(
                spark.createDataFrame(records, to_ddl(FOOD_BATCHES)), table
            )
            == 1
        )
    assert collect_sorted_tuples(table.read(), "name", "calories_total") == [
        ("only late", 5),
        ("shared", 10),
    ]


def test_backlog_scan_skips_processed_batches(spark, tmp_path):
    records_df = spark.range(0, 1000, 1, 10).selectExpr(
        "id AS record_id", "id div 100 AS batch"
    )
    records_df.write.parquet(f"{tmp_path}/backlog")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        backlog_df = spark.read.parquet(f"{tmp_path}/backlog")
        pending_df, batch_count = get_pending_rows(
            backlog_df, spark.range(8).toDF("batch"), "batch", "record_id"
        )
        assert (len(pending_df.collect()), batch_count) == (200, 2)
    scan = pending_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 200
