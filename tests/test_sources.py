"""Table loading with declared schemas fails clearly and reads nothing it need not."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from listpulse.plans.snapshot import run_scrape
from listpulse.sources.jdbc import RangeSplit, jdbc_options
from listpulse.sources.schemas import SCRAPE_COLUMNS, TABLE_SCHEMAS
from listpulse.sources.tables import TableLoadError, Tables, frame_tables, parquet_tables, table_row_counts


def test_missing_table_names_it(spark, scratch):
    with pytest.raises(TableLoadError, match="'pended'"):
        parquet_tables(spark, scratch)["pended"]


def test_missing_column_names_it(spark, scratch):
    spark.createDataFrame([(1, "t")], "id bigint, token string").write.parquet(f"{scratch}/pended.parquet")
    with pytest.raises(TableLoadError, match="is missing"):
        parquet_tables(spark, scratch)["pended"]


def test_unreadable_type_names_it(spark, scratch):
    spark.createDataFrame([("x", "t", "p", dt.datetime(2026, 1, 1))],
                          "id string, token string, pend_type string, expiration_date timestamp_ntz"
                          ).write.parquet(f"{scratch}/pended.parquet")
    with pytest.raises(TableLoadError, match="'id'"):
        parquet_tables(spark, scratch)["pended"]


def test_narrower_integers_widen_and_extra_columns_are_dropped(spark, scratch):
    spark.createDataFrame([(1, "t", "p", dt.datetime(2026, 1, 1), "extra")],
                          "id int, token string, pend_type string, expiration_date timestamp_ntz, junk string"
                          ).write.parquet(f"{scratch}/pended.parquet")
    df = parquet_tables(spark, scratch)["pended"]
    assert df.columns == ["id", "token", "pend_type", "expiration_date"]
    assert dict(df.dtypes)["id"] == "bigint"


def test_zoned_timestamps_read_as_utc_wall_clock(spark, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.createDataFrame([(1, "t", "p", dt.datetime(2026, 1, 1, 12))],
                              "id bigint, token string, pend_type string, expiration_date timestamp"
                              ).write.parquet(f"{scratch}/pended.parquet")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = parquet_tables(spark, scratch)["pended"].first()["expiration_date"]
        assert got == dt.datetime(2026, 1, 1, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_row_counts_count_every_stored_row(spark, data_root):
    tables = parquet_tables(spark, str(data_root / "sf0.001"))
    got = {r["table_name"]: r["n_rows"] for r in table_row_counts(tables, ["membership", "ban"]).collect()}
    raw = spark.read.parquet(str(data_root / "sf0.001" / "membership.parquet")).count()
    assert got["membership"] == raw and got["ban"] > 0


def _scrape_frames(spark):
    """Empty tables with just the columns of a scrape; those only counted have one of another name."""
    fields = {name: [TABLE_SCHEMAS[name][c] for c in columns] for name, columns in SCRAPE_COLUMNS.items()}
    return {
        name: spark.createDataFrame([], T.StructType(own or [T.StructField("other", T.StringType())]))
        for name, own in fields.items()
    }


def test_a_scrape_needs_only_its_own_columns(spark, scratch):
    run = run_scrape(spark, frame_tables(_scrape_frames(spark), SCRAPE_COLUMNS), "2026-12-01", {"all": []}, scratch)
    assert run.up and run.error is None


def test_an_unreadable_optional_table_reports_the_server_down(spark, scratch):
    frames = _scrape_frames(spark)

    def read(name):
        if name == "message":
            raise PermissionError("permission denied")
        return frames[name]

    names = {name: name for name in (*frames, "message")}
    run = run_scrape(spark, Tables(read, names, SCRAPE_COLUMNS), "2026-12-01", None, scratch)
    rows = {r["metric"]: r["value"] for r in run.samples.collect()}
    assert not run.up and run.failed_family == "messages_total" and rows["exporter_up"] == 0
    assert "pending_tokens_expired_total" in rows and "workflow_states_total" not in rows


def test_columns_stored_under_other_names(spark):
    frame = spark.createDataFrame([(3,)], "list int").selectExpr("cast(list as string) AS mailing_list")
    tables = Tables(lambda name: frame, {"ban": "bans"}, SCRAPE_COLUMNS, {"ban": {"list_id": "mailing_list"}})
    assert tables["ban"].columns == ["list_id"]


def test_database_reads_have_time_limits_and_ranges():
    name, split = RangeSplit.parse("membership=id:1:900:4")
    options = jdbc_options("jdbc:postgresql://db/lists", "member", {"user": "reader", "queryTimeout": "5"}, split)
    assert name == "membership" and options["partitionColumn"] == "id" and options["numPartitions"] == "4"
    assert options["queryTimeout"] == "5" and int(options["connectTimeout"]) > 0 and int(options["socketTimeout"]) > 0
