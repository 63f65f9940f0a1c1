"""Naive row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import datetime
import json
import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations, takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from quayside.schemas import (
    DAILY_VALUES,
    FOODS,
    NUTRIENTS,
    PETS,
    READING_HEADER,
    TableSpec,
)
from quayside.sources.csv_folders import NULL_TOKENS
from quayside.sources.duckdb_sql import WITH_COMPLETE_READINGS, WITH_RAW
from tests.support import run_sql, read_table_rows


def integer(text: str | None) -> int | None:
    if (
        text is not None
        and re.fullmatch("[+-]?[0-9]+", text.strip())
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    return None


def double(text: str | None) -> float | None:
    try:
        return float(text) if text.strip().isascii() and "_" not in text else None
    except (AttributeError, ValueError):
        return None


def parse_iso_date(text: str | None) -> datetime.date | None:
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch("....-..-..", text)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_csv_records(body: str | None) -> list[list[str | None]] | None:
    """Parse CSV records, reading unquoted empty fields as None. Return None for a missing body or malformed quoting."""
    if body is None:
        return None
    remaining, records, fields = body.removeprefix(chr(0xFEFF)), [], []
    while remaining or fields:
        if remaining.startswith('"'):
            end = 1
            while (end := remaining.find('"', end)) >= 0 and remaining[
                end : end + 2
            ] == '""':
                end += 2
            if end < 0:
                return None
            field, remaining = remaining[1:end].replace('""', '"'), remaining[end + 1 :]
        else:
            end = min(
                index
                for delimiter in (",", "\r\n", "\n")
                if (index := (remaining + ",").find(delimiter)) >= 0
            )
            field, remaining = remaining[:end] or None, remaining[end:]
            if '"' in (field or ""):
                return None
        fields.append(field)
        if remaining.startswith(","):
            remaining = remaining[1:]
        elif not remaining or remaining.startswith(("\n", "\r\n")):
            records, fields, remaining = (
                [*records, fields],
                [],
                remaining.partition("\n")[2],
            )
        else:
            return None
    return records


def uploads_by_name(snapshot: str, with_extras: bool = False) -> list[dict]:
    rows = []
    for file in read_table_rows(snapshot, "csv_files"):
        header, *records = [
            fields
            for fields in parse_csv_records(file["body"]) or []
            if fields != [None]
        ] or [[]]
        if set(READING_HEADER.values()) <= set(header) and all(
            len(fields) <= len(header) for fields in records
        ):
            for record_no, fields in enumerate(records, 1):
                padded = [
                    None if field in NULL_TOKENS else field for field in fields
                ] + [None] * len(header)
                record = {
                    column: padded[header.index(name)]
                    for column, name in READING_HEADER.items()
                }
                if with_extras:
                    extra_indices = sorted(
                        set(range(len(header)))
                        - set(map(header.index, READING_HEADER.values()))
                    )
                    record["extra_names"] = [
                        header[index] or "" for index in extra_indices
                    ]
                    record["extra_values"] = [padded[index] for index in extra_indices]
                rows.append(
                    {"file_id": file["file_id"], "record_no": record_no, **record}
                )
    return rows


def clean_uploads(snapshot: str) -> list[dict]:
    valid_rows = []
    for row in uploads_by_name(snapshot, with_extras=True):
        date = parse_iso_date(row["noted_date"])
        temp = double(row["temp"])
        if (
            (row["out_in"] or "").lower() == "in"
            and date
            and temp is not None
            and np.isfinite(temp)
        ):
            valid_rows.append(row | {"noted_date": date, "temp": temp})
    bounds = np.quantile([row["temp"] for row in valid_rows] or [0], [0.05, 0.95])
    return [row | {"temp": float(np.clip(row["temp"], *bounds))} for row in valid_rows]


def uploads_by_position(snapshot: str) -> list[dict]:
    rows = []
    for file in read_table_rows(snapshot, "csv_files"):
        records = (parse_csv_records(file["body"]) or [])[1:]
        if all(len(fields) == 5 for fields in records):
            typed = [
                [*fields[:2], parse_iso_date(fields[2]), integer(fields[3]), fields[4]]
                for fields in records
            ]
            if [fields.count(None) for fields in typed] == [
                fields.count(None) for fields in records
            ]:
                for record_no, fields in enumerate(typed, 1):
                    rows.append(
                        {
                            "file_id": file["file_id"],
                            "record_no": record_no,
                            **dict(zip(READING_HEADER, fields)),
                        }
                    )
    return rows


def readings_after_uploads(snapshot: str) -> list[dict]:
    records = uploads_by_position(snapshot)
    rejected_file_ids = {
        record["file_id"] for record in records if record["id"] is None
    }
    table = {row["id"]: row for row in read_table_rows(snapshot, "stored_readings")}
    for record in records:
        if record["file_id"] not in rejected_file_ids:
            table.setdefault(
                record["id"], {name: record[name] for name in READING_HEADER}
            )
    return list(table.values())


def pet_entries(body: str | None) -> tuple[str, list]:
    """Return a JSON document's status and the entries of its ``pets`` array."""
    if body is None:
        return "missing", []
    try:
        root = json.loads(body)
    except ValueError:
        return "malformed", []
    entries = root.get("pets", []) if isinstance(root, dict) else None
    if not isinstance(entries, list):
        return "invalid", []
    if any(
        not isinstance(entry, dict) or entry.get("name") is None for entry in entries
    ):
        return "invalid", entries
    return "ok" if entries else "empty", entries


def pets(snapshot: str) -> list[dict]:
    def to_text(value) -> str | None:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    rows = []
    for document in read_table_rows(snapshot, "pet_docs"):
        _, entries = pet_entries(document["body"])
        for pos, entry in enumerate(
            entries if all(isinstance(entry, dict) for entry in entries) else [], 1
        ):
            fav_foods = entry["favFoods"] if "favFoods" in entry else []
            rows.append(
                {
                    "doc_id": document["doc_id"],
                    "pos": pos,
                    **{name: to_text(entry.get(name)) for name in ("name", "species")},
                    "birth_year": integer(to_text(entry.get("birthYear"))),
                    "photo": to_text(entry.get("photo")),
                    "fav_foods": (
                        list(map(to_text, fav_foods))
                        if isinstance(fav_foods, list)
                        else None
                    ),
                }
            )
    return rows


def parse_xml_root(body: str | None) -> minidom.Element | None:
    try:
        return minidom.parseString(body).documentElement if body is not None else None
    except ExpatError:
        return None


def extract_food_fields(food: minidom.Element) -> dict[str, str | None]:
    serving = _find_child(food, "serving")
    calories = _find_child(food, "calories")
    return {
        **{tag: _get_text(_find_child(food, tag)) or "" for tag in ("name", "mfr")},
        "serving_value": _get_text(serving),
        "serving_units": _get_attribute(serving, "units"),
        **{
            f"calories_{attribute}": _get_attribute(calories, attribute)
            for attribute in ("total", "fat")
        },
        **{
            name: _get_text(_find_child(food, name.replace("_", "-")))
            for name in NUTRIENTS
        },
        **{
            f"vitamin_{tag}": _get_text(_find_child(_find_child(food, "vitamins"), tag))
            for tag in ("a", "c")
        },
        **{
            f"mineral_{tag}": _get_text(_find_child(_find_child(food, "minerals"), tag))
            for tag in ("ca", "fe")
        },
    }


def parse_food_value(column: str, text: str | None):
    return {"string": lambda value: value, "int": integer, "double": double}[
        FOODS.columns[column]
    ](text)


def foods(snapshot: str) -> list[dict]:
    return [
        {"doc_id": document["doc_id"], "pos": pos}
        | {
            column: parse_food_value(column, text)
            for column, text in extract_food_fields(food).items()
        }
        for document, root in _get_well_formed_documents(snapshot)
        for pos, food in enumerate(root.getElementsByTagName("food"), 1)
    ]


def lost_values(snapshot: str) -> list[dict]:
    occurrences = defaultdict(list)
    for document, root in _get_well_formed_documents(snapshot):
        for food in root.getElementsByTagName("food"):
            for column, text in extract_food_fields(food).items():
                if text and parse_food_value(column, text) is None:
                    occurrences[column, text].append(document)
    return [
        {"column_name": column, "text": text, **_summarize_occurrences(documents)}
        for (column, text), documents in occurrences.items()
    ]


def headers(snapshot: str) -> list[dict]:
    rows = []
    for document, root in _get_well_formed_documents(snapshot):
        if (section := _find_child(root, "daily-values")) is not None:
            row = {"doc_id": document["doc_id"]}
            for name in NUTRIENTS:
                element = _find_child(section, name.replace("_", "-"))
                row |= {
                    f"{name}_value": double(_get_text(element)),
                    f"{name}_units": _get_attribute(element, "units"),
                }
            rows.append({**row, "loaded_at": document["received_at"]})
    return rows


def upsert(
    spec: TableSpec, existing_rows: list[dict], records: Iterable[dict]
) -> list[dict]:
    table = {tuple(row[name] for name in spec.key): row for row in existing_rows}
    last_id = max((row[spec.surrogate] for row in existing_rows), default=0)
    for record in records:
        key = tuple(record[name] for name in spec.key)
        row_id = (
            table[key][spec.surrogate] if key in table else (last_id := last_id + 1)
        )
        table[key] = {
            name: {**record, spec.surrogate: row_id}[name] for name in spec.columns
        }
    return list(table.values())


def offered_pets(snapshot: str) -> list[dict]:
    documents = read_table_rows(snapshot, "pet_docs")
    accepted = {
        row["doc_id"]: row["received_at"]
        for row in documents
        if pet_entries(row["body"])[0] == "ok"
    }
    return [
        {**pet, "loaded_at": accepted[pet["doc_id"]]}
        for pet in pets(snapshot)
        if pet["doc_id"] in accepted
    ]


def pets_table(snapshot: str) -> list[dict]:
    return upsert(
        PETS, read_table_rows(snapshot, "stored_pets"), offered_pets(snapshot)
    )


def foods_table(snapshot: str) -> list[dict]:
    received_at_by_doc = {
        row["doc_id"]: row["received_at"]
        for row in read_table_rows(snapshot, "nutrition_docs")
    }
    records = (
        {**food, "loaded_at": received_at_by_doc[food["doc_id"]]}
        for food in foods(snapshot)
    )
    return upsert(FOODS, read_table_rows(snapshot, "stored_foods"), records)


def daily_values_table(snapshot: str) -> list[dict]:
    existing_rows = read_table_rows(snapshot, "stored_daily_values")
    new_id = max((row["daily_value_id"] for row in existing_rows), default=0) + 1
    latest = [{**row, "daily_value_id": new_id} for row in headers(snapshot)[-1:]]
    return [
        {name: row[name] for name in DAILY_VALUES.columns}
        for row in latest or existing_rows
    ]


def upsert_foods_skipping_stale(snapshot: str) -> list[dict]:
    existing_rows = read_table_rows(snapshot, "stored_foods")
    loaded_at_by_key = {
        (row["name"], row["mfr"]): row["loaded_at"] for row in existing_rows
    }
    updates = []
    for record in read_table_rows(snapshot, "food_batches"):
        key = (record["name"], record["mfr"])
        batch_time = record["batch_time"]
        if batch_time >= loaded_at_by_key.get(key, batch_time):
            loaded_at_by_key[key] = batch_time
            updates.append({**record, "loaded_at": batch_time})
    return upsert(FOODS, existing_rows, updates)


def ingest_counts(snapshot: str) -> list[dict]:
    loads = {
        "pets": ("stored_pets", offered_pets, pets_table),
        "nutrition_foods": ("stored_foods", foods, foods_table),
        "daily_values": ("stored_daily_values", headers, daily_values_table),
    }
    return [
        {
            "target": target,
            "rows_before": len(read_table_rows(snapshot, stored_table)),
            "offered": len(get_incoming_rows(snapshot)),
            "rows_after": len(get_final_rows(snapshot)),
        }
        for target, (stored_table, get_incoming_rows, get_final_rows) in loads.items()
    ]


def header_changes(snapshot: str) -> list[dict]:
    rows, sections = [], headers(snapshot)
    for measure in NUTRIENTS:
        previous = None
        for section in sections:
            current = section[f"{measure}_value"], section[f"{measure}_units"]
            if previous is None or (
                current != previous and repr(current) != repr(previous)
            ):
                columns = ("amount", "units", "previous_amount", "previous_units")
                change = dict(zip(columns, current + (previous or (None, None))))
                rows.append({"doc_id": section["doc_id"], "measure": measure, **change})
            previous = current
    return rows


def audit(snapshot: str) -> list[dict]:
    def parse_food_elements(body: str | None) -> tuple[str, list]:
        if (root := parse_xml_root(body)) is None:
            return "missing" if body is None else "malformed", []
        elements = root.getElementsByTagName("food")
        return "ok" if elements else "empty", elements

    rows = []
    for source, table, parse in (
        ("pets", "pet_docs", pet_entries),
        ("nutrition", "nutrition_docs", parse_food_elements),
    ):
        first_id_by_body = {}
        for document in read_table_rows(snapshot, table):
            status, records = parse(document["body"])
            rows.append(
                {
                    "source": source,
                    "doc_id": document["doc_id"],
                    "status": status,
                    "records": len(records) if status in ("ok", "empty") else None,
                    "duplicate_of": (
                        None
                        if status == "missing"
                        else first_id_by_body.get(document["body"])
                    ),
                }
            )
            first_id_by_body.setdefault(document["body"], document["doc_id"])
    return rows


def field_census(snapshot: str) -> list[dict]:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    occurrences = defaultdict(list)
    for document in read_table_rows(snapshot, "pet_docs"):
        for entry in pet_entries(document["body"])[1]:
            for key, value in entry.items() if isinstance(entry, dict) else ():
                occurrences[key, json_types.get(type(value), "null")].append(document)
    mapped_fields = ("name", "species", "birthYear", "photo", "favFoods")
    return [
        {
            "field": key,
            "json_type": json_type,
            **_summarize_occurrences(documents),
            "mapped": key in mapped_fields,
        }
        for (key, json_type), documents in occurrences.items()
    ]


def path_census(snapshot: str) -> list[dict]:
    def get_path(node: minidom.Node) -> str:
        return (
            f"{get_path(node.parentNode)}/{node.tagName}"
            if isinstance(node, minidom.Element)
            else ""
        )

    occurrences_by_path = defaultdict(list)
    for document, root in _get_well_formed_documents(snapshot):
        for element in root.ownerDocument.getElementsByTagName("*"):
            occurrences_by_path[get_path(element)].append(
                (
                    document,
                    _find_child(element.parentNode, element.tagName) is not element,
                )
            )
            for name in element.attributes.keys():
                occurrences_by_path[f"{get_path(element)}/@{name}"].append(
                    (document, False)
                )
    return [
        {
            "path": path,
            "occurrences": len(occurrences),
            "documents": len({document["doc_id"] for document, _ in occurrences}),
            "repeats": sum(is_repeat for _, is_repeat in occurrences),
            "first_seen": min(document["received_at"] for document, _ in occurrences),
        }
        for path, occurrences in occurrences_by_path.items()
    ]


def find_connected_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pet_groups(snapshot: str) -> list[dict]:
    rows = read_table_rows(snapshot, "pet_batches") + read_table_rows(
        snapshot, "stored_pets"
    )
    names_by_photo = defaultdict(set)
    photos_by_name = {row["name"]: set() for row in rows if row["name"] is not None}
    for row in rows:
        if row["name"] is not None and row["photo"]:
            names_by_photo[row["photo"]].add(row["name"])
    for photo, names in names_by_photo.items():
        for name in names if len(names) <= 10 else ():
            photos_by_name[name].add(photo)
    components = find_connected_components(
        photos_by_name,
        lambda a, b: a.strip().lower() == b.strip().lower()
        or photos_by_name[a] & photos_by_name[b],
    )
    return [
        {"name": name, "group_name": min(group), "group_size": len(group)}
        for name, group in components.items()
    ]


def food_groups(snapshot: str) -> list[dict]:
    rows = {row["food_id"]: row for row in read_table_rows(snapshot, "stored_foods")}
    match_keys = {
        key: [" ".join(row[column].lower().split()) for column in ("mfr", "name")]
        for key, row in rows.items()
    }

    def is_fuzzy_match(a: int, b: int) -> bool:
        (mfr_a, name_a), (mfr_b, name_b) = match_keys[a], match_keys[b]
        if mfr_a != mfr_b or not name_a or not name_b:
            return False
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(name_a, name_b)))
        )
        return (
            name_a[prefix_len + 1 :] in (name_b[prefix_len + 1 :], name_b[prefix_len:])
            or name_a[prefix_len:] == name_b[prefix_len + 1 :]
        )

    return [
        {
            "food_id": food_id,
            "group_id": min(group),
            "group_size": len(group),
            "survivor_id": max(
                sorted(group), key=lambda member: rows[member]["loaded_at"]
            ),
        }
        for food_id, group in find_connected_components(rows, is_fuzzy_match).items()
    ]


def clipped_rooms(snapshot: str) -> list[dict]:
    rows = []
    rooms_sql = f"{WITH_RAW} SELECT room_id, list(temp) AS temps FROM kept WHERE room_id IS NOT NULL GROUP BY 1"
    for room in run_sql(snapshot, rooms_sql):
        remaining, sizes = room["temps"], set()
        while len(remaining) not in sizes:
            sizes.add(len(remaining))
            mean, max_deviation = (
                statistics.fmean(remaining),
                3 * statistics.pstdev(remaining) + 1e-9,
            )
            remaining = [
                temp for temp in remaining if abs(temp - mean) <= max_deviation
            ]
        counts = {
            "readings": max(sizes),
            "removed": max(sizes) - min(sizes),
            "rounds": len(sizes) - 1,
        }
        temp_stats = {
            "mean_temp": mean,
            "min_temp": min(remaining),
            "max_temp": max(remaining),
        }
        rows.append({"room_id": room["room_id"], **counts, **temp_stats})
    return rows


def adjusted_means(snapshot: str) -> list[dict]:
    readings = run_sql(snapshot, f"{WITH_COMPLETE_READINGS} FROM measured")
    daily_means_sql = "SELECT noted_date, count(*) AS readings, avg(temp) AS mean_temp FROM measured GROUP BY 1"
    days = run_sql(snapshot, f"{WITH_COMPLETE_READINGS} {daily_means_sql}")
    unknowns = [day["noted_date"] for day in days] + sorted(
        {row["room_id"] for row in readings}
    )
    positions = {unknown: index for index, unknown in enumerate(unknowns)}
    normal_matrix = np.diag([float(index >= len(days)) for index in positions.values()])
    rhs = np.zeros(len(positions))
    for row in readings:
        indices = [positions[row["noted_date"]], positions[row["room_id"]]]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += row["temp"]
    effects = np.linalg.solve(normal_matrix, rhs) if days else []
    return [
        {**day, "adjusted_temp": float(effect)} for day, effect in zip(days, effects)
    ]


def _summarize_occurrences(documents: list[dict]) -> dict:
    return {
        "records": len(documents),
        "documents": len({document["doc_id"] for document in documents}),
        "first_seen": min(document["received_at"] for document in documents),
    }


def _get_well_formed_documents(snapshot: str) -> list[tuple[dict, minidom.Element]]:
    parsed = (
        (document, parse_xml_root(document["body"]))
        for document in read_table_rows(snapshot, "nutrition_docs")
    )
    return [(document, root) for document, root in parsed if root is not None]


def _find_child(parent: minidom.Node | None, tag: str) -> minidom.Element | None:
    return next(
        (
            node
            for node in (parent.childNodes if parent else ())
            if node.nodeName == tag
        ),
        None,
    )


def _get_text(element: minidom.Element | None) -> str | None:
    if element is None:
        return None
    leading_nodes = takewhile(
        lambda node: not isinstance(node, minidom.Element), element.childNodes
    )
    return "".join(
        node.data for node in leading_nodes if isinstance(node, minidom.Text)
    ).strip()


def _get_attribute(element: minidom.Element | None, name: str) -> str | None:
    return (
        element.getAttribute(name).strip()
        if element is not None and element.hasAttribute(name)
        else None
    )
