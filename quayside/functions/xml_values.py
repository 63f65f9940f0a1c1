"""Extract text values from XML documents.

This load step runs in Python, because ``from_xml`` cannot find an element at arbitrary depth or
distinguish leading from trailing text, and ``xpath`` fails the task on a malformed document. These functions only
traverse the tree; trimming and casting are left to Spark.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from quayside.functions.per_text import map_texts

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordSelector(NamedTuple):
    """Selects one record per element at ``record_path``, with the fields declared in ``field_paths``.

    A field path, such as ``vitamins/a`` or ``serving/@units``, follows the first matching direct child at each
    step, and resolves to that child's leading text or attribute value.
    """

    record_path: str
    field_paths: Mapping[str, str]


def extract_records(document: Column, **selectors: RecordSelector) -> Column:
    """Parse each document once into a struct of ``error`` and, per named selector, its records of untrimmed text.

    A malformed document has an ``error`` and null records. For a null document, both are null.
    """
    path_steps = {
        name: [path.split("/") for path in selector.field_paths.values()]
        for name, selector in selectors.items()
    }

    def select_records(root: ElementTree.Element) -> list[list[tuple]]:
        return [
            [
                tuple(_get_value_at_path(element, path) for path in path_steps[name])
                for element in root.iterfind(selector.record_path)
            ]
            for name, selector in selectors.items()
        ]

    record_schemas = {
        name: dict.fromkeys(selector.field_paths, pa.string())
        for name, selector in selectors.items()
    }
    return _map_xml_documents(
        document,
        lambda xml_text: select_records(ElementTree.fromstring(xml_text)),
        record_schemas,
    )


def count_paths(document: Column) -> Column:
    """Return a struct of ``error`` and ``records``, with one record per element or attribute path in the document.

    ``occurrences`` counts how often the path appears, and ``repeats`` counts its elements that have an earlier
    sibling with the same tag. Names are kept as written, including namespace prefixes.
    """
    fields = {"path": pa.string(), "occurrences": pa.int64(), "repeats": pa.int64()}
    return _map_xml_documents(
        document,
        lambda xml_text: [_count_element_paths(_parse_xml_tree(xml_text))],
        {"records": fields},
    )


def _map_xml_documents(
    document: Column,
    extract_fn: Callable[[str], list],
    record_schemas: Mapping[str, dict],
) -> Column:
    return_type = pa.struct(
        {
            "error": pa.string(),
            **{
                name: pa.list_(pa.struct(fields))
                for name, fields in record_schemas.items()
            },
        }
    )
    null_records = [None] * len(record_schemas)

    def try_extract(xml_text: str | None) -> tuple:
        if xml_text is None:
            return None, *null_records
        try:
            return None, *extract_fn(xml_text)
        except (ElementTree.ParseError, expat.ExpatError) as error:
            return str(error), *null_records

    return map_texts(document, try_extract, return_type)


def _parse_xml_tree(xml_text: str) -> ElementTree.Element:
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.Parse(xml_text, True)
    return builder.close()


def _get_value_at_path(element: ElementTree.Element, steps: list[str]) -> str | None:
    for step in steps:
        if step[0] == "@":
            return element.get(step[1:])
        element = element.find(step)
        if element is None:
            return None
    return element.text


def _count_element_paths(root: ElementTree.Element) -> list[tuple]:
    occurrences, repeats = Counter(), Counter()
    stack = [(f"/{root.tag}", root)]
    while stack:
        path, element = stack.pop()
        occurrences[path] += 1
        for attribute in element.keys():
            occurrences[f"{path}/@{attribute}"] += 1
        seen_tags = set()
        for child in element:
            child_path = f"{path}/{child.tag}"
            repeats[child_path] += child.tag in seen_tags
            seen_tags.add(child.tag)
            stack.append((child_path, child))
    return [(path, count, repeats[path]) for path, count in occurrences.items()]
