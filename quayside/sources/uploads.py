"""Parse many uploaded CSV files, accepting or rejecting each file as a whole.

Spark's CSV source uses one header for all files and silently repairs invalid quoting. Here each file is a row
that is split into records and fields by regular expressions on the JVM, so it can be validated within a single
task, without a shuffle. All repetition in the patterns is possessive, so matching runs in linear time and
constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    get,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from quayside.functions.compare import first_matching_condition
from quayside.functions.dates import parse_iso_date
from quayside.functions.numbers import to_int
from quayside.operators.costly import compute_once
from quayside.schemas import READING_HEADER
from quayside.sources.csv_folders import null_if_token

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_CSV_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_NEXT_RECORD_PATTERN = rf"\G(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_NEXT_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def parse_by_name(files: DataFrame, *, with_extras: bool = False) -> DataFrame:
    """Replace each file's ``body`` with its untyped ``records`` or a rejection ``reason``.

    Columns are matched by header name, in any order. Empty lines are ignored, short records are padded with
    nulls, and null tokens such as ``NA`` become null. A file is rejected if it is missing, is not valid UTF-8, has
    invalid quoting, lacks a column, or has a record with more fields than its header. ``with_extras`` adds the
    file's other columns to each record, as ``extra_names`` and ``extra_values``.
    """
    tokenized_df = compute_once(
        files, _table=transform(array_remove(_split_records(col("body")), ""), _fields)
    )
    header = get("_table", 0)
    indices = array(
        *(
            array_position(header, name).cast("int") - 1
            for name in READING_HEADER.values()
        )
    )
    extra_indices = array_except(transform(header, lambda _, i: i), indices)
    indexed_df = compute_once(
        tokenized_df, _places=indices, _others=extra_indices, _width=size(header)
    )
    reason = first_matching_condition(
        {
            **_unreadable(),
            "missing_column": header.isNull() | array_contains("_places", -1),
            "long_record": exists(
                "_table", lambda fields: size(fields) > col("_width")
            ),
        }
    )

    def build_record(fields: Column) -> Column:
        values = (
            null_if_token(get(fields, col("_places")[i]))
            for i in range(len(READING_HEADER))
        )
        columns = dict(zip(READING_HEADER, values))
        if with_extras:
            columns["extra_names"] = transform(
                "_others", lambda i: coalesce(header[i], lit(""))
            )
            columns["extra_values"] = transform(
                "_others", lambda i: null_if_token(get(fields, i))
            )
        return struct(*(value.alias(name) for name, value in columns.items()))

    return _with_rejection_reason(
        files, indexed_df, reason, transform(_skip_header(col("_table")), build_record)
    )


def parse_by_position(files: DataFrame, *, require_id: bool = False) -> DataFrame:
    """Replace each file's ``body`` with its typed ``records`` or a rejection ``reason``.

    This follows database bulk-copy semantics: the header is skipped without validation, only an unquoted empty
    field is null, and any record with an invalid field count, date or temperature rejects the file. With
    ``require_id``, a null id also rejects it. The reason identifies the first invalid record.
    """

    def build_typed_record(fields: Column) -> Column:
        raw_values = {name: get(fields, i) for i, name in enumerate(READING_HEADER)}
        values = {
            **raw_values,
            "noted_date": parse_iso_date(raw_values["noted_date"]),
            "temp": to_int(raw_values["temp"]),
        }
        return struct(*(value.alias(name) for name, value in values.items()))

    def get_record_error(fields: Column, record_index: Column) -> Column:
        record = col("_typed")[record_index]
        parse_failed = {
            name: record[name].isNull() & fields[i].isNotNull()
            for i, name in enumerate(READING_HEADER)
        }
        rules = {
            "field_count": size(fields) != len(READING_HEADER),
            "null_id": lit(require_id) & record["id"].isNull(),
            "bad_date": parse_failed["noted_date"],
            "bad_temp": parse_failed["temp"],
        }
        return concat(
            first_matching_condition(rules),
            lit(" in record "),
            (record_index + 1).cast("string"),
        )

    tokenized_df = compute_once(
        files, _table=transform(_skip_header(_split_records(col("body"))), _fields)
    )
    typed_df = compute_once(
        tokenized_df, _typed=transform("_table", build_typed_record)
    )
    reason = coalesce(
        first_matching_condition(_unreadable()),
        get(array_compact(transform("_table", get_record_error)), 0),
    )
    return _with_rejection_reason(files, typed_df, reason, col("_typed"))


def explode_file_records(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, with a 1-based ``record_no`` within each file."""
    records = parsed_df.select("file_id", posexplode("records").alias("at", "record"))
    return records.select("file_id", (col("at") + 1).alias("record_no"), "record.*")


def _split_records(body: Column) -> Column:
    """Strip any byte-order mark and split the body into record strings. Return null if the quoting is invalid."""
    text = regexp_replace(body, r"\A\x{FEFF}", "")
    return when(
        text.rlike(_VALID_CSV_PATTERN),
        regexp_extract_all(text, lit(_NEXT_RECORD_PATTERN)),
    )


def _fields(line: Column) -> Column:
    """Split a record into field values. An unquoted empty field becomes null."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN))
    return transform(
        when(line.contains('"'), raw_fields).otherwise(split(line, ",")), _unquote
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _skip_header(records: Column) -> Column:
    return F.slice(records, 2, size(records))


def _unreadable() -> dict[str, Column]:
    return {
        "missing": col("body").isNull(),
        "bad_encoding": ~is_valid_utf8("body"),
        "broken_quoting": col("_table").isNull(),
    }


def _with_rejection_reason(
    files: DataFrame, tokenized_df: DataFrame, reason: Column, records: Column
) -> DataFrame:
    passthrough_cols = [name for name in files.columns if name != "body"]
    validated_df = compute_once(tokenized_df, reason=reason)
    return validated_df.select(
        *passthrough_cols,
        "reason",
        when(col("reason").isNull(), records).alias("records"),
    )
