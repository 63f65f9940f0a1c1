"""Tests for cleaning and loading sensor readings from CSV files. Records are synthetic; some are intentionally invalid."""

import gzip
import json
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from quayside.functions.dates import (
    DAY_FIRST_FORMAT,
    ISO_TIMESTAMP_FORMAT,
    MONTH_FIRST_FORMAT,
)
from quayside.operators.constraints import LoadRejected
from quayside.plans import (
    archiving,
    chained_loads,
    daily_summary,
    full_load,
    incremental_load,
    uploads,
)
from quayside.plans.cleaning import Rules, run_cleaning
from quayside.plans.duckdb_sql import EXPORT_LEDGER, REPLAYED_READINGS
from quayside.plans.full_load import run_full_load, run_full_loads
from quayside.plans.incremental_load import load_pending_exports, run_incremental_load
from quayside.plans.recovery import recover_readings
from quayside.plans.sandbox import sandbox
from quayside.plans.upload_cleaning import clean_upload_folder
from quayside.reports.raw_feed import detect_time_format
from quayside.schemas import READING_HEADER, READING_TEXT, READINGS, to_ddl
from quayside.session import settings
from quayside.sinks.files import write_csv
from quayside.sources.csv_folders import NULL_TOKENS, CsvDialect, read_by_name
from quayside.sources.readings import get_valid_readings
from quayside.sources.snapshot import read_snapshot
from tests.odd_rows import BYTE_ORDER_MARK, CSV_HEADER, RAW_CSV, ROOMS
from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    get_physical_plan,
    run_sql,
    stop_at_publishing,
    collect_sorted_tuples,
    written_plans,
)


@pytest.fixture
def csv_file(tmp_path):
    def write(*records: str, name: str = "input.csv", header: str = CSV_HEADER) -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f"{line}\n" for line in (header, *records)), encoding="utf-8"
        )
        return str(path)

    return write


@pytest.fixture
def raw_csv(csv_file):
    return csv_file(*RAW_CSV, name="raw.csv")


@pytest.fixture
def table(spark, warehouse):
    """Return the readings table seeded with one existing row."""
    readings = warehouse.table(READINGS)
    readings.replace(
        spark.createDataFrame(
            [("old", "lab", date(2020, 1, 1), 1, "In")], to_ddl(READINGS.columns)
        )
    )
    return readings


class TestCleaning:
    def test_writes_clean_csv_and_report(self, spark, raw_csv, tmp_path):
        clean_dir = tmp_path / "out" / "clean"
        report_dir = tmp_path / "out" / "report"
        for _ in range(2):
            run_cleaning(spark, raw_csv, str(clean_dir), str(report_dir), Rules(days=2))
        lines = [
            line
            for part in sorted(clean_dir.glob("part-*"))
            for line in part.read_text().splitlines()
        ]
        assert lines[0] == CSV_HEADER
        assert [line for line in lines if line != CSV_HEADER] == [
            "r01,lab,2024-03-01,12.5,In",
            "r02,lab,2024-03-01,20.0,in",
            "r03,lab,2024-03-09,22.0,IN",
            "r04,lab,2024-03-10,24.0,In",
            "r05,lab,2024-03-14,24.0,In",
            "r06,lab,2024-03-15,43.5,In",
        ]
        [report_file] = report_dir.glob("part-*")
        assert json.loads(report_file.read_text()) == {
            "top_hot_2": [
                {"noted_date": "2024-03-15", "temp": 43.5},
                {"noted_date": "2024-03-10", "temp": 24.0},
            ],
            "top_cold_2": [
                {"noted_date": "2024-03-01", "temp": 16.25},
                {"noted_date": "2024-03-09", "temp": 22.0},
            ],
        }

    def test_preserves_extra_columns(self, spark, csv_file, tmp_path):
        dialect = CsvDialect({**READING_HEADER, "battery": "battery %"})
        raw_path = csv_file(
            "r1,lab,1-3-2024 8:00,20,In,87", header=f"{CSV_HEADER},battery %"
        )
        run_cleaning(spark, raw_path, f"{tmp_path}/clean", f"{tmp_path}/report")
        assert collect_sorted_tuples(
            read_by_name(spark, f"{tmp_path}/clean", dialect), "temp", "battery"
        ) == [("20.0", "87")]

    def test_cleans_single_file_in_parallel_and_preserves_order_without_sort(
        self, spark, csv_file, tmp_path
    ):
        raw_path = csv_file(
            *(f'{n},"two\nlines, ""{n}""",1-3-2024 8:00,20,In' for n in range(300))
        )
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": "1000"}
        ), written_plans() as plans:
            run_cleaning(spark, raw_path, f"{tmp_path}/clean", f"{tmp_path}/report")
        assert len(list(tmp_path.glob("clean/part-*"))) > 10
        assert sum(
            "read_ranges" in plan for plan in plans
        ) == 1 and "rangepartitioning" not in "".join(plans)
        cleaned_rows = collect_sorted_tuples(
            read_by_name(spark, f"{tmp_path}/clean"), "line_id", "id", "room_id"
        )
        assert [row[1:] for row in cleaned_rows] == [
            (str(n), f'two\nlines, "{n}"') for n in range(300)
        ]

    def test_upload_cleaning_preserves_all_extra_columns(
        self, warehouse, csv_file, tmp_path
    ):
        csv_file(
            "a,lab,2024-03-01,20,In,87,x,y",
            "b,lab,NA,20,In",
            name="in/1.csv",
            header=f"{CSV_HEADER},volt,tag,tag",
        )
        csv_file(
            "NA,c,lab,2024-03-01,20,in,68",
            name="in/2.csv",
            header=f"volt,{CSV_HEADER},temp",
        )
        csv_file('d,"lab,2024-03-01,20,In', name="in/3.csv")
        clean_upload_folder(f"{tmp_path}/in", f"{tmp_path}/clean", warehouse)
        lines = [
            line
            for part in sorted(tmp_path.glob("clean/part-*"))
            for line in part.read_text().splitlines()
        ]
        expected_records = [
            "a,lab,2024-03-01,20.0,In,x,y,,87",
            "c,lab,2024-03-01,20.0,in,,,68,",
        ]
        assert list(dict.fromkeys(lines)) == [
            f"{CSV_HEADER},tag,tag.1,temp.1,volt",
            *expected_records,
        ]
        assert collect_sorted_tuples(
            warehouse.table(uploads.REJECTED_FILES).read(), "reason"
        ) == [("broken_quoting",)]

    def test_month_first_format_misparses_and_drops_dates(
        self, spark, raw_csv, tmp_path
    ):
        ranked_df = run_cleaning(
            spark,
            raw_csv,
            f"{tmp_path}/clean",
            f"{tmp_path}/report",
            Rules(layouts=(MONTH_FIRST_FORMAT,)),
        )
        assert set(collect_sorted_tuples(ranked_df, "noted_date")) == {
            (date(2024, month, 3),) for month in (1, 9, 10)
        }
        assert detect_time_format(read_by_name(spark, raw_csv)) == DAY_FIRST_FORMAT

    def test_does_not_overwrite_directory_with_unrelated_files(
        self, spark, raw_csv, tmp_path
    ):
        with pytest.raises(FileExistsError, match="raw.csv"):
            run_cleaning(spark, raw_csv, str(tmp_path), f"{tmp_path}/report")
        assert (tmp_path / "raw.csv").exists()

    def test_out_in_filter_is_pushed_down_to_scan(self, spark, odd_snapshot):
        plan = get_physical_plan(
            get_valid_readings(
                read_snapshot(spark, odd_snapshot, "raw_readings")
            ).select("temp")
        )
        assert "PushedFilters: [In(out_in" in plan
        assert "ReadSchema: struct<noted_date:string,temp:string,out_in:string>" in plan


class TestCsv:
    def test_round_trip_preserves_values_and_order(self, spark, tmp_path):
        values = [
            *ROOMS,
            " ",
            "\t",
            '"',
            '\\"',
            "#first",
            "lone\rreturn",
            "null",
            "x" * 50_000,
        ]
        rows = [(value,) * 5 for value in values]
        write_csv(
            spark.createDataFrame(rows, to_ddl(READING_TEXT)), str(tmp_path / "out")
        )
        assert [
            row[1:]
            for row in read_by_name(spark, str(tmp_path / "out"))
            .orderBy("line_id")
            .collect()
        ] == rows

    def test_resolves_columns_by_name(self, spark, csv_file):
        header = f"{BYTE_ORDER_MARK}temp,extra,out/in,noted_date,id,room_id/id\r"
        path = csv_file("NA,9,In,x,r1\r", "21\r", header=header)
        df = read_by_name(spark, path, CsvDialect(null_tokens=NULL_TOKENS)).drop(
            "line_id"
        )
        assert collect_sorted_tuples(df) == [
            (None, None, None, "21", None),
            ("r1", None, "x", None, "In"),
        ]

    def test_reads_compressed_files_in_order(self, spark, tmp_path):
        for name, ids in {
            "1.csv.gz": range(2000),
            "2.csv.gz": range(2000, 2010),
        }.items():
            (tmp_path / name).write_bytes(
                gzip.compress(
                    "\n".join([CSV_HEADER, *(f'{n},"a\nb"' for n in ids)]).encode()
                )
            )
        assert [
            int(key)
            for _, key in collect_sorted_tuples(
                read_by_name(spark, str(tmp_path)), "line_id", "id"
            )
        ] == list(range(2010))

    @pytest.mark.parametrize(
        "record", [b"r1,lab,1-3-2024 8:00,1,Out,more", b"r1,Zo\xe9,1-3-2024 8:00,1,In"]
    )
    def test_extra_fields_or_invalid_utf8_fail_job(self, spark, tmp_path, record):
        (tmp_path / "raw.csv").write_bytes(f"{CSV_HEADER}\n".encode() + record)
        with pytest.raises(Exception, match="too long or no UTF-8"):
            run_cleaning(
                spark, f"{tmp_path}/raw.csv", f"{tmp_path}/clean", f"{tmp_path}/report"
            )
        assert not (tmp_path / "clean").exists()

    @pytest.mark.parametrize("field", range(5))
    def test_unclosed_quote_fails_all_jobs(
        self, spark, warehouse, table, csv_file, tmp_path, field
    ):
        records = [[f"r{n}", "lab", "2024-03-01", "21", "In"] for n in range(1000)]
        records[10][field] = '"' + records[10][field]
        path = csv_file(*map(",".join, records))
        existing_output = csv_file("earlier", name="clean/part-0.csv")
        for job in (run_full_load, run_incremental_load):
            with pytest.raises(LoadRejected):
                job(path, warehouse)
        with pytest.raises(LoadRejected, match="never closed"):
            run_cleaning(spark, path, f"{tmp_path}/clean", f"{tmp_path}/report")
        assert collect_sorted_tuples(table.read(), "id") == [("old",)]
        assert [str(part) for part in (tmp_path / "clean").iterdir()] == [
            existing_output
        ]

    @pytest.mark.parametrize("load", [run_full_load, run_incremental_load])
    def test_load_parses_input_once(self, warehouse, csv_file, load):
        with written_plans() as plans:
            load(csv_file("a,lab,2024-03-01,21,In"), warehouse)
        assert ["read_ranges" in plan for plan in plans] == [True, False]

    def test_missing_column_raises(self, spark, csv_file):
        with pytest.raises(ValueError, match="lacks: out/in"):
            read_by_name(spark, csv_file(header="id,room_id/id,noted_date,temp"))

    def test_mismatched_headers_raise(self, spark, csv_file, tmp_path):
        csv_file("r1,lab,x,1,In", name="a.csv")
        csv_file(
            "lab,r2,x,1,In", name="b.csv", header="room_id/id,id,noted_date,temp,out/in"
        )
        with pytest.raises(Exception, match="header does not conform"):
            read_by_name(spark, str(tmp_path)).collect()

    def test_preserves_order_across_splits_and_six_digit_part_numbers(
        self, spark, csv_file, tmp_path
    ):
        csv_file(*(f"{n},,,," for n in range(300)), name="part-99999-a.csv")
        csv_file("300,,,,", name="part-100000-a.csv")
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
            df = read_by_name(spark, str(tmp_path))
            assert df.rdd.getNumPartitions() > 5
            assert [int(row["id"]) for row in df.orderBy("line_id").collect()] == list(
                range(301)
            )


@pytest.mark.parametrize(
    "load",
    [run_full_load, run_full_loads, run_incremental_load, uploads.load_upload_folder],
)
def test_missing_input_path_raises(load, warehouse, table, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load(str(tmp_path / "absent"), warehouse)
    assert table.read().count() == 1


class TestFullLoad:
    def test_overwrites_table_mapping_columns_by_position(
        self, warehouse, table, csv_file
    ):
        assert (
            run_full_load(
                csv_file('a,"",2024-03-01, +21 ,NA', "A,,,,", header="v,w,x,y,z"),
                warehouse,
            )
            == 2
        )
        assert collect_sorted_tuples(table.read()) == [
            ("A", None, None, None, None),
            ("a", "", date(2024, 3, 1), 21, "NA"),
        ]

    @pytest.mark.parametrize(
        ("record", "fault"),
        [
            ("a,lab,2024-03-01,21,In", "duplicate_id"),
            (",lab,2024-03-01,21,In", "null_id"),
            ("b,lab,2024-02-30,21,In", "bad_date"),
            ("b,lab,2024-03-01,21.0,In", "bad_temp"),
            ('b,lab,2024-03-01,"",In', "bad_temp"),
            ("b,lab,2024-03-01,21", "malformed"),
            ("b,lab,2024-03-01,21,In,more", "malformed"),
            ('b,"lab,2024-03-01,21,In', "malformed"),
            ('b,la"b",2024-03-01,21,In', "malformed"),
            ('b,"x"y,2024-03-01,21,In', "malformed"),
            ("", "malformed"),
        ],
    )
    def test_single_invalid_record_rejects_load(
        self, warehouse, table, csv_file, record, fault
    ):
        with pytest.raises(LoadRejected, match=fault):
            run_full_load(csv_file("a,lab,2024-03-01,21,In", record), warehouse)
        assert collect_sorted_tuples(table.read(), "id") == [("old",)]

    def test_rounds_temperature_when_enabled(self, warehouse, table, csv_file):
        run_full_load(csv_file("a,,,12.5,", "b,,,-12.5,"), warehouse, round_temp=True)
        assert collect_sorted_tuples(table.read(), "temp") == [(-13,), (13,)]

    def test_empty_input_truncates_table(self, warehouse, table, csv_file):
        assert run_full_load(csv_file(), warehouse) == table.read().count() == 0

    def test_loads_latest_valid_export_from_backlog(
        self, warehouse, table, csv_file, tmp_path
    ):
        for export_id, records in {
            9: ["a,,,,"],
            10: ["b,,,,", "c,,,,"],
            11: ["d,,,,", "d,,,,"],
        }.items():
            csv_file(*records, name=f"export_id={export_id}/data.csv")
        assert run_full_loads(str(tmp_path), warehouse) == 2
        assert collect_sorted_tuples(table.read(), "id") == [("b",), ("c",)]
        assert collect_sorted_tuples(
            warehouse.table(full_load.REJECTED_EXPORTS).read(),
            "export_id",
            "duplicate_id",
        ) == [(11, 2)]
        csv_file(name="export_id=12/data.csv")
        assert run_full_loads(str(tmp_path), warehouse) == table.read().count() == 0


class TestIncrementalLoad:
    def test_appends_first_record_per_new_id_in_window(
        self, warehouse, table, csv_file
    ):
        path = csv_file(
            "a,,2024-03-09,1,",
            ",,2024-03-09,warm,",
            "a,,2024-03-10,43.5,",
            "a,,2024-03-15,3,",
            "old,,2024-03-15,4,",
            "b,,2099-02-30,5,",
        )
        assert run_incremental_load(path, warehouse) == (date(2024, 3, 10), 3, 1)
        assert run_incremental_load(path, warehouse) == (date(2024, 3, 10), 3, 0)
        assert collect_sorted_tuples(table.read(), "id", "temp") == [
            ("a", 44),
            ("old", 1),
        ]

    @pytest.mark.parametrize(
        "record", [",,2024-03-15,1,", "old,,2024-03-15,warm,", "b,,2024-03-15,3e9,"]
    )
    def test_invalid_record_in_window_rejects_load(
        self, warehouse, table, csv_file, record
    ):
        with pytest.raises(LoadRejected):
            run_incremental_load(csv_file("a,,2024-03-15,1,", record), warehouse)
        assert table.read().count() == 1

    @pytest.mark.parametrize("records", [[], ["a,,never,1,"]])
    def test_empty_window_leaves_table_unchanged(
        self, warehouse, table, csv_file, records
    ):
        assert run_incremental_load(csv_file(*records), warehouse) == (None, 0, 0)
        assert len(table.loads()) == 1

    def test_logs_dropped_dates_unless_format_is_configured(
        self, warehouse, table, csv_file, caplog
    ):
        path = csv_file("a,,2024-03-15 00:00:00,1,")
        assert (
            run_incremental_load(path, warehouse).inserted == 0
            and "Dropped 1 of 1 records" in caplog.text
        )
        assert (
            run_incremental_load(
                path, warehouse, layouts=[ISO_TIMESTAMP_FORMAT]
            ).inserted
            == 1
        )

    def test_resumes_pending_exports_from_ledger_after_failure(
        self, spark, odd_snapshot
    ):
        table = sandbox(spark, odd_snapshot, READINGS).table(READINGS)
        exports_df = read_snapshot(spark, odd_snapshot, "export_rows")
        assert load_pending_exports(exports_df, table, at_most=2) == 2
        with pytest.raises(SimulatedJobFailure), stop_at_publishing(READINGS):
            load_pending_exports(exports_df, table)
        assert [load_pending_exports(exports_df, table) for _ in range(2)] == [5, 0]
        assert_rows_equal(
            table.ledger(incremental_load.EXPORT_LEDGER),
            run_sql(odd_snapshot, EXPORT_LEDGER),
        )
        assert_rows_equal(
            table.read(),
            run_sql(
                odd_snapshot, f"SELECT * EXCLUDE export_id FROM ({REPLAYED_READINGS})"
            ),
        )
        assert incremental_load.replay_exports(exports_df, table) == 0


def test_chained_load_quarantines_invalid_keys_and_resumes_from_clean_csv(
    spark, warehouse, table, csv_file, tmp_path
):
    raw_df = read_by_name(
        spark,
        csv_file(
            *(f"{prefix},1-3-2024 8:00,5,In" for prefix in ("a,1st", ",none", "a,2nd"))
        ),
    )
    with pytest.raises(SimulatedJobFailure), stop_at_publishing(READINGS):
        chained_loads.clean_and_replace(raw_df, f"{tmp_path}/clean", warehouse)
    assert collect_sorted_tuples(table.read(), "id") == [("old",)]
    with mock.patch.object(
        chained_loads, "clean", side_effect=AssertionError("cleaned again")
    ):
        assert (
            chained_loads.clean_and_replace(raw_df, f"{tmp_path}/clean", warehouse) == 1
        )
    assert collect_sorted_tuples(table.read(), "id", "room_id") == [("a", "1st")]
    quarantined_df = warehouse.table(chained_loads.UNKEYED_READINGS).read()
    assert collect_sorted_tuples(quarantined_df, "reason", "room_id") == [
        ("duplicate_id", "2nd"),
        ("null_id", "none"),
    ]
    assert chained_loads.clean_and_append(raw_df, f"{tmp_path}/clean", warehouse) == (
        date(2024, 2, 25),
        2,
        0,
    )


def test_clean_csv_is_not_reused_when_input_changes(
    spark, warehouse, table, csv_file, tmp_path
):
    def run_chained_load(*ids: str) -> list[tuple]:
        raw_df = read_by_name(
            spark, csv_file(*(f"{key},lab,1-3-2024 8:00,5,In" for key in ids))
        )
        chained_loads.clean_and_replace(raw_df, f"{tmp_path}/clean", warehouse)
        return collect_sorted_tuples(table.read(), "id")

    with pytest.raises(SimulatedJobFailure), stop_at_publishing(READINGS):
        run_chained_load("a")
    assert (run_chained_load("b"), run_chained_load("c", "d")) == (
        [("b",)],
        [("c",), ("d",)],
    )


def test_recovery_loads_repairable_records_idempotently(spark, table, csv_file):
    repairable_records = [
        'a,,2024-03-05,"20,5", In',
        "b,,3-14-2024 8:00,99,in",
        "old,,5-3-2024,1,In",
        "k,,5-3-2024,1,In",
    ]
    other_records = [
        "k,,1-3-2024 8:00,10,In",
        "l,,1-3-2024 8:00,30,In",
        "c,,never,1,In",
        "d,,2024-03-05,1,Out",
    ]
    raw_df = read_by_name(spark, csv_file(*repairable_records, *other_records))
    assert [recover_readings(raw_df, table) for _ in range(2)] == [2, 0]
    recovered_rows = collect_sorted_tuples(table.read().drop("room_id"))[:2]
    assert recovered_rows == [
        ("a", date(2024, 3, 5), 21, "In"),
        ("b", date(2024, 3, 14), 29, "in"),
    ]


def test_archiving_recovers_from_failure_between_writes(spark, warehouse, table):
    def append_readings(*rows: tuple) -> None:
        table.append(
            spark.createDataFrame(
                [(key, None, day, None, None) for key, day in rows],
                to_ddl(READINGS.columns),
            )
        )

    append_readings(
        ("aged", date(2023, 12, 31)),
        ("on the cutoff", date(2024, 1, 1)),
        ("new", date(2024, 3, 1)),
        ("undated", None),
    )
    with pytest.raises(SimulatedJobFailure), stop_at_publishing(READINGS):
        archiving.archive_readings(warehouse)
    assert [archiving.archive_readings(warehouse) for _ in range(2)] == [2, 0]
    append_readings(("aged", date(2023, 11, 5)))
    assert archiving.archive_readings(warehouse) == 1
    assert collect_sorted_tuples(table.read(), "id") == [
        ("new",),
        ("on the cutoff",),
        ("undated",),
    ]
    archived_rows = collect_sorted_tuples(
        warehouse.table(archiving.ARCHIVED_READINGS).read(), "id", "archive_month"
    )
    assert archived_rows == [
        ("aged", date(2023, 11, 1)),
        ("aged", date(2023, 12, 1)),
        ("old", date(2020, 1, 1)),
    ]


def test_daily_summary_counts_each_load_exactly_once(spark, warehouse, table):
    def make_reading_df(key, room, temp):
        return spark.createDataFrame(
            [(key, room, date(2020, 1, 1), temp, "In")], to_ddl(READINGS.columns)
        )

    def collect_summary():
        summary_df = warehouse.table(daily_summary.DAILY_SUMMARY).read()
        return collect_sorted_tuples(
            summary_df, "room_id", "readings", "min_temp", "sum_temp"
        )

    table.append(make_reading_df("a", "hall", 9))
    assert daily_summary.refresh_summary(warehouse) == 2
    table.append(make_reading_df("b", "lab", 5))
    with pytest.raises(SimulatedJobFailure), stop_at_publishing(
        daily_summary.DAILY_SUMMARY
    ):
        daily_summary.refresh_summary(warehouse)
    table.compact()
    assert [daily_summary.refresh_summary(warehouse) for _ in range(2)] == [1, 0]
    assert collect_summary() == [("hall", 1, 9, 9), ("lab", 2, 1, 6)]
    table.merge(make_reading_df("old", "lab", 7))
    daily_summary.refresh_summary(warehouse)
    assert collect_summary() == [("hall", 1, 9, 9), ("lab", 2, 5, 12)]


def test_loads_upload_folder_incrementally_per_file(
    warehouse, table, csv_file, tmp_path
):
    csv_file("a,,,1,", "old,,,2,", name="first.csv")
    csv_file("b,,,1,", "c,,,warm,", name="second.csv")
    assert uploads.load_upload_folder(str(tmp_path), warehouse) == (2, 1, 1)
    csv_file("a,,,3,", "d,,,4,", name="later/third.csv")
    assert [uploads.load_upload_folder(str(tmp_path), warehouse) for _ in range(2)] == [
        (1, 0, 1),
        (0, 0, 0),
    ]
    assert collect_sorted_tuples(table.read(), "id", "temp") == [
        ("a", 1),
        ("d", 4),
        ("old", 1),
    ]
    assert collect_sorted_tuples(
        table.ledger(uploads.FILE_LEDGER), "file_id", "status", "reason", "records"
    ) == [
        (1, "loaded", None, 2),
        (2, "rejected", "bad_temp in record 2", None),
        (3, "loaded", None, 2),
    ]
