"""Named filters for the filtered subscriber count.

A filter has a name and a set of excluded list ids. The configuration text is a
JSON object mapping each name to an array of list-id strings, for example
``{"subscribers": ["allowlist.example.org", "surveys.example.org"]}``. Blank
text means no filters. Anything else is rejected before any table is read.

Inside a job, the exclusions are a long-form DataFrame ``(filter, list_id)``, so
an exclusion set may itself be derived from data (every list of a host, every
list at all) without passing through the driver. Only the names, which come
from configuration, are held on the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FilterConfigError(ValueError):
    """The named-filter configuration is malformed; the message names every fault."""


FilterConfig = Mapping[str, Sequence[str]]


def _faults(config: object) -> Iterator[str]:
    if not isinstance(config, Mapping):
        yield f"expected filter names with their list ids, found {type(config).__name__}"
        return
    for name, ids in config.items():
        if isinstance(ids, str) or not isinstance(ids, Sequence):
            yield f"{name!r} needs an array of list ids, found {type(ids).__name__}"
        elif wrong := [place for place, item in enumerate(ids, 1) if not isinstance(item, str)]:
            yield f"{name!r} has items that are no list ids, at {wrong}"


def parse_filter_config(config: str | FilterConfig | None) -> dict[str, list[str]]:
    """Excluded list ids by filter name, from configuration text or from a mapping.

    Names keep case and white space; a name repeated in the text keeps its
    last value; arrays keep their order and repeats; an empty array is valid.
    """
    if isinstance(config, str):
        try:
            config = json.loads(config.strip() or "{}")
        except ValueError as fault:
            raise FilterConfigError(f"unreadable filter configuration: {fault}") from fault
    elif config is None:
        config = {}
    if faults := [*_faults(config)]:
        raise FilterConfigError("; ".join(faults))
    return {name: [*ids] for name, ids in config.items()}


_EXCLUSION_SCHEMA = T.StructType(
    [T.StructField("filter", T.StringType(), False), T.StructField("list_id", T.StringType(), False)]
)


@dataclass(frozen=True)
class FilterSet:
    """Filter names (configuration) and their exclusions ``(filter, list_id)`` (data)."""

    names: tuple[str, ...]
    exclusions: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, config: str | FilterConfig | None) -> "FilterSet":
        """The filters of a configuration text or mapping; none for None."""
        filters = parse_filter_config(config)
        rows = [(name, lid) for name, excluded in filters.items() for lid in excluded]
        return cls(tuple(filters), spark.createDataFrame(rows, _EXCLUSION_SCHEMA))

    def names_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(n,) for n in self.names], "filter string")

    def __bool__(self) -> bool:
        return bool(self.names)


def as_filter_set(spark: SparkSession, filters: "FilterSet | FilterConfig | str | None") -> FilterSet:
    return filters if isinstance(filters, FilterSet) else FilterSet.of(spark, filters)


def filter_config_report(spark: SparkSession, text: str | None, mailinglist: DataFrame) -> DataFrame:
    """``(filter_name, excluded, unknown_ids)`` for a configuration text.

    The text is parsed and validated first; a malformed text raises before any
    table is read. ``unknown_ids`` lists, in first-seen order and without
    repeats, the excluded ids that name no list (exact, case-sensitive text).
    """
    filters = parse_filter_config(text)
    schema = T.StructType(
        [
            T.StructField("filter_name", T.StringType(), False),
            T.StructField("excluded", T.ArrayType(T.StringType(), False), False),
        ]
    )
    config = spark.createDataFrame([(n, ex) for n, ex in filters.items()], schema)
    ids = config.select("filter_name", F.posexplode("excluded").alias("pos", "list_id"))
    wanted = ids.select("list_id").distinct()
    # The configuration is small, the list table may be large: probe the list
    # table with the configured ids rather than shipping the table.
    known = mailinglist.select("list_id").join(F.broadcast(wanted), "list_id", "left_semi").distinct()
    unknown = (
        ids.join(known, "list_id", "left_anti")
        .groupBy("filter_name")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "list_id"))).alias("hits"))
        .select(
            "filter_name",
            F.array_distinct(F.transform("hits", lambda h: h["list_id"])).alias("unknown_ids"),
        )
    )
    return config.join(unknown, "filter_name", "left").select(
        "filter_name",
        "excluded",
        F.coalesce("unknown_ids", F.array().cast("array<string>")).alias("unknown_ids"),
    )
