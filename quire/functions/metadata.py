"""The metadata JSON stored with each document.

A stored metadata value is a JSON object with ``root_directory``, an optional
``retry`` flag, ``file_size`` and ``pages_count``, plus any other keys a
caller added.  Stored values may be null, empty, malformed or not an object;
all helpers here treat those as the empty object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def build_provenance(root: str, file_size: Column | str, pages_count: Column | str,
                     retry: bool = False) -> Column:
    """JSON for a newly stored document; null fields are left out."""
    return F.to_json(
        F.struct(
            F.lit(root).alias("root_directory"),
            (F.lit(True) if retry else F.lit(None).cast("boolean")).alias("retry"),
            _col(file_size).cast("bigint").alias("file_size"),
            _col(pages_count).cast("int").alias("pages_count"),
        )
    )


def extract_metadata(metadata: Column | str) -> Column:
    """Struct of integer ``file_size`` and ``pages_count``; null when absent or unreadable."""
    parsed = F.from_json(_col(metadata), "file_size bigint, pages_count int")
    return F.struct(parsed["file_size"].alias("file_size"), parsed["pages_count"].alias("pages_count"))


def merge_metadata(metadata: Column | str, file_size: Column | str, pages_count: Column | str) -> Column:
    """Set ``file_size`` / ``pages_count`` when not null, keeping every other key."""
    fs = _col(file_size).cast("bigint")
    pc = _col(pages_count).cast("int")
    entries = F.map_entries(F.coalesce(
        F.from_json(_col(metadata), "map<string,variant>"),
        F.create_map().cast("map<string,variant>"),
    ))
    # Of a key that is written more than once, the last value holds.
    names = F.transform(entries, lambda e: e["key"])
    single = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names) + 1), e["key"]))
    kept = F.map_from_entries(F.filter(
        single,
        lambda e: ~(((e["key"] == "file_size") & fs.isNotNull()) | ((e["key"] == "pages_count") & pc.isNotNull())),
    ))
    fresh = F.map_from_entries(
        F.filter(
            F.array(
                F.struct(F.lit("file_size").alias("key"), F.parse_json(fs.cast("string")).alias("value")),
                F.struct(F.lit("pages_count").alias("key"), F.parse_json(pc.cast("string")).alias("value")),
            ),
            lambda e: e["value"].isNotNull(),
        )
    )
    return F.to_json(F.map_concat(kept, fresh))


def is_json_object(metadata: Column | str) -> Column:
    """True when the value parses as a JSON object."""
    return F.from_json(_col(metadata), "map<string,variant>").isNotNull()
