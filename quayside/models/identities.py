"""Entity resolution for rows that have different keys but refer to the same pet or food.

Both jobs avoid pairwise comparison. Each derives blocking keys that matching rows share, links all rows with the
same key to one representative, and computes connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from quayside.functions.text import fingerprint, fold, normalize_case_and_whitespace
from quayside.operators.components import with_connected_component
from quayside.operators.lookup import join_lookup, with_group_aggregates
from quayside.operators.ranking import top_k
from quayside.schemas import FOODS, LOADED_AT
from quayside.scratch import materialize
from quayside.sources.snapshot import read_snapshot

_NUM_NAME_SEGMENTS = 3


def group_pet_names(pets: DataFrame, max_names_per_photo: int = 10) -> DataFrame:
    """Return each distinct name with its group's minimum name and size.

    Names are linked if they differ only in case or surrounding whitespace, or if they share a photo. A photo with
    more than ``max_names_per_photo`` names is treated as a placeholder and ignored.
    """
    named_pets = pets.where(col("name").isNotNull())
    photo_names = (
        named_pets.where(col("photo") != "")
        .select(fingerprint("photo").alias("photo"), "name")
        .distinct()
    )
    # One name over the limit is enough to detect a placeholder, so there is no need to collect them all.
    names_by_photo = (
        top_k(photo_names, max_names_per_photo + 1, ["name"], ["photo"])
        .groupBy("photo")
        .agg(collect_list(fold("name")).alias("spellings"))
        .where(size("spellings").between(2, max_names_per_photo))
    )
    edges = names_by_photo.select(
        array_min("spellings").alias("a"), explode("spellings").alias("b")
    )
    names = with_connected_component(
        named_pets.select("name").distinct().withColumn("spelling", fold("name")),
        "spelling",
        edges,
    )
    grouped = with_group_aggregates(
        materialize(names),
        ["component"],
        group_name=F.min("name"),
        group_size=count("*"),
    )
    return grouped.select("name", "group_name", "group_size")


def group_foods(foods: DataFrame) -> DataFrame:
    """Return each food with its group's minimum id, size and most recently loaded member (``survivor_id``).

    Foods from the same manufacturer are linked if their names are within edit distance 1 after normalizing case
    and whitespace. Foods without a name are never linked.
    """
    normalized = foods.select(
        "food_id",
        LOADED_AT,
        *(normalize_case_and_whitespace(column).alias(column) for column in FOODS.key),
    )
    keyed = materialize(
        normalized.withColumn("nameless_id", when(col("name") == "", col("food_id")))
    )
    key_columns = [*FOODS.key, "nameless_id"]
    nodes = materialize(keyed.groupBy(key_columns).agg(F.min("food_id").alias("node")))
    edges = find_single_edit_edges(nodes.where(col("name") != ""))
    members = materialize(
        join_lookup(
            keyed, with_connected_component(nodes, "node", edges), key_columns
        ).drop(*key_columns)
    )
    grouped = with_group_aggregates(
        members,
        ["component"],
        group_id=F.min("food_id"),
        group_size=count("*"),
        survivor_id=max_by("food_id", struct(LOADED_AT, bitwise_not("food_id"))),
    )
    return grouped.select("food_id", "group_id", "group_size", "survivor_id")


def find_single_edit_edges(nodes: DataFrame) -> DataFrame:
    """Return edges that connect each ``node`` to those with the same ``mfr`` and a ``name`` at edit distance 1.

    Two names are one edit apart if and only if they match a common pattern with a single wildcard, which either
    replaces a character or is inserted between two. A pattern matches at most one name per character of the
    alphabet, regardless of how many foods the manufacturer has. Of a name's 2n + 1 patterns, only those in its
    candidate segments are generated.
    """
    # Slot 2i inserts the wildcard after i characters; slot 2i + 1 replaces the next character with it.
    slots = sequence(2 * col("start"), least(2 * col("end") + 1, 2 * length("name")))
    prefix_length = shiftright("slot", 1)
    patterns = _find_candidate_segments(nodes).withColumn("slot", explode(slots))
    keyed = patterns.select(
        "node",
        _blocking_key(prefix_length, prefix_length + col("slot") % 2, hashes=2).alias(
            "pattern"
        ),
    )
    return keyed.select(
        F.min("node").over(Window.partitionBy("pattern")).alias("a"),
        col("node").alias("b"),
    )


def link_pet_identities(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group names that likely refer to the same pet, based on spelling or a shared photo."""
    batches, stored = (
        read_snapshot(spark, snapshot, name) for name in ("pet_batches", "stored_pets")
    )
    return group_pet_names(
        batches.select("name", "photo").unionByName(stored.select("name", "photo"))
    )


def group_duplicate_foods(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group duplicate foods caused by typos in the key, and select the record to keep from each group."""
    return group_foods(read_snapshot(spark, snapshot, "stored_foods"))


def _find_candidate_segments(nodes: DataFrame) -> DataFrame:
    """Return name segments (``start`` to ``end``) outside which another name from the same manufacturer is identical.

    A single edit affects only one segment, so no match is missed. Each name is segmented twice: as the shorter or
    equal-length name of a pair, and as the longer one, whose segment contains one ``extra`` character.
    """
    segment_specs = array(
        *(
            struct(lit(segment_index).alias("part"), lit(extra).alias("extra"))
            for segment_index in range(_NUM_NAME_SEGMENTS)
            for extra in (0, 1)
        )
    )
    base_length = length("name") - col("extra")
    start, end = (
        floor(base_length * (col("part") + step) / _NUM_NAME_SEGMENTS).cast("int")
        for step in (0, 1)
    )
    remainder_hash = xxhash64(
        _blocking_key(start, end + col("extra"), hashes=1), base_length, "part"
    )
    segments = nodes.select("node", *FOODS.key, inline(segment_specs)).select(
        "node",
        *FOODS.key,
        start.alias("start"),
        end.alias("end"),
        "extra",
        remainder_hash.alias("rest"),
    )
    is_candidate = (count("*") > 1) & (F.min("extra") == 0)
    candidate_keys = (
        segments.groupBy("rest")
        .agg(is_candidate.alias("contested"))
        .where("contested")
        .select("rest")
    )
    return join_lookup(segments, candidate_keys, ["rest"])


def _blocking_key(gap_start: Column, gap_end: Column, hashes: int) -> Column:
    """Hash the manufacturer and the name's prefix and suffix around a gap.

    Each hash is 64 bits; using two makes the collision probability negligible.
    """
    prefix = substr("name", lit(1), gap_start)
    suffix = substr("name", gap_end + 1)
    return struct(
        *(xxhash64(lit(seed), "mfr", prefix, suffix) for seed in range(hashes))
    )
