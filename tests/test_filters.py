"""Named-filter configuration: parsing, validation and unknown list ids."""

from __future__ import annotations

import pytest

from listpulse.operators.filters import FilterConfigError, filter_config_report, parse_filter_config
from rows import table


def test_blank_means_no_filters():
    assert parse_filter_config(None) == {} and parse_filter_config("  \n ") == {}


@pytest.mark.parametrize("text", ["{", "[]", '{"a": "x"}', '{"a": [1]}', '{"a": [null]}', "3"])
def test_malformed_configuration_is_rejected(text):
    with pytest.raises(FilterConfigError):
        parse_filter_config(text)


def test_repeated_name_keeps_last_value_and_names_keep_spacing():
    got = parse_filter_config('{"a": ["x"], " B ": [], "a": ["y", "y"]}')
    assert got == {"a": ["y", "y"], " B ": []}


def test_report_flags_unknown_ids_in_first_seen_order(spark):
    lists = table(spark, "mailinglist", [{"id": 1, "list_id": "news"}, {"id": 2, "list_id": "dev"}])
    text = '{"f": ["zeta", "news", "alpha", "zeta", "News"], "g": [], "h": ["dev"]}'
    got = {r["filter_name"]: (r["excluded"], r["unknown_ids"]) for r in filter_config_report(spark, text, lists).collect()}
    assert got == {
        "f": (["zeta", "news", "alpha", "zeta", "News"], ["zeta", "alpha", "News"]),
        "g": ([], []),
        "h": (["dev"], []),
    }


def test_malformed_text_fails_before_reading_tables(spark):
    class Untouchable:
        def select(self, *a, **k):
            raise AssertionError("table read")

    with pytest.raises(FilterConfigError):
        filter_config_report(spark, '{"f": "news"}', Untouchable())


def test_mappings_follow_the_same_rules_and_every_fault_is_named():
    assert parse_filter_config({"a": ("x", "y"), "b": []}) == {"a": ["x", "y"], "b": []}
    with pytest.raises(FilterConfigError) as found:
        parse_filter_config({"a": "x", "b": ["ok", 3], "c": ["fine"]})
    assert "'a'" in str(found.value) and "'b'" in str(found.value) and "'c'" not in str(found.value)
