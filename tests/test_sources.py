"""Tests for readers, writers, incremental tables and the shared folder."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyfold import session
from tallyfold.sources import incremental
from tallyfold.sources.csv_files import write_csv
from tallyfold.sources.incremental import (
    AppendTable,
    UpsertTable,
    IndexedAppendTable,
    OverwriteTable,
)
from tallyfold.sources.outputs import OutputFolder
from tallyfold.sources.schemas import CARD_COMPONENTS, SCHEMAS
from tallyfold.sources.tables import (
    ID_TYPE_SETTING,
    OTHER_TABLES,
    load_table,
    load_tables,
    create_local_table,
)
from tests.support import assert_same_rows, make_table

# Synthetic review comments that incorrect CSV options would corrupt.
EDGE_CASE_STRINGS = [
    " padded ",
    'say "hi", twice',
    'back\\slash\\"',
    "ends with a backslash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#not a comment",
    "\ttabs\t",
    '""',
    "ação 😀",
    "x" * 50_000,
]


def test_csv_round_trip_preserves_text_and_microseconds(spark, tmp_path):
    rows = [
        {"review_id": i, "review_comment_message": text}
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    reviews_df = make_table(
        spark,
        "order_reviews",
        [*rows, rows[0], {"review_id": 2**63 - 1, "review_creation_date": None}],
        order_id=1,
        review_creation_date="2024-02-29 23:59:59.000001",
    )
    write_csv(reviews_df, f"{tmp_path}/order_reviews.csv")
    assert_same_rows(
        load_table(spark, str(tmp_path), "order_reviews").collect(),
        reviews_df.collect(),
    )


def test_csv_from_another_tool_is_parsed(spark, tmp_path):
    lines = [
        ",".join(SCHEMAS["retail_lines"]),
        '1,A,"",2,2024-01-02 03:04:05,NaN,7,UK',
        "2,B,cup,,2024-01-03,1.5,,",
    ]
    (tmp_path / "lines.csv").write_bytes("\r\n".join(lines).encode())
    assert_same_rows(
        load_table(spark, f"{tmp_path}/lines.csv", "retail_lines").collect(),
        [
            ("1", "A", None, 2, datetime(2024, 1, 2, 3, 4, 5), None, 7, "UK"),
            ("2", "B", "cup", None, datetime(2024, 1, 3), 1.5, None, None),
        ],
    )


def test_quoted_newlines_are_preserved_for_lf_and_crlf_files(spark, tmp_path):
    """Read a folder with one file per line terminator and one file with no quoted newlines."""
    columns = [
        "review_id",
        "order_id",
        "review_score",
        "review_creation_date",
        "review_comment_message",
    ]
    files = {
        "a b": ("\r\n", EDGE_CASE_STRINGS),
        "c": ("\n", EDGE_CASE_STRINGS),
        "d": ("\r\n", ['"plain"']),
    }
    (folder := tmp_path / "order_reviews.csv").mkdir()
    for name, (line_terminator, texts) in files.items():
        with (folder / name).open("w", newline="", encoding="utf-8") as file:
            records = [columns, *([1, 2, 3, None, text] for text in texts)]
            csv.writer(file, lineterminator=line_terminator).writerows(records)
    actual = load_table(spark, str(tmp_path), "order_reviews").collect()
    assert_same_rows(
        actual, [(1, 2, 3, text, None) for _, texts in files.values() for text in texts]
    )


@pytest.mark.parametrize(
    "last_city, is_split", [("Rio", True), ("Rio\n9,9,x,y,z", False)]
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, last_city, is_split
):
    rows = [(i, i, 'São "P", X', "SP", "ads") for i in range(5000)]
    rows.append((-1, -1, last_city, "RJ", "ads"))
    with (tmp_path / "shop_customers.csv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows([SCHEMAS["shop_customers"], *rows])
    with session.temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "16k"}
    ):
        actual_df = load_table(spark, str(tmp_path), "shop_customers")
        assert (
            actual_df.selectExpr("spark_partition_id()").distinct().count() > 5
        ) == is_split
        assert_same_rows(actual_df.collect(), rows)


def test_missing_parquet_column_raises_with_column_name(spark, medium_source, tmp_path):
    transactions_df = load_table(spark, medium_source, "account_transactions").limit(1)
    transactions_df.drop("is_fraud").write.parquet(
        f"{tmp_path}/account_transactions.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns is_fraud"):
        load_table(spark, str(tmp_path), "account_transactions")


def test_loading_multiple_tables_from_single_file_raises(spark, medium_source):
    with pytest.raises(ValueError, match="is one table"):
        load_tables(
            spark, f"{medium_source}/chargebacks.parquet", "chargebacks", "fraud_alerts"
        )


def test_source_mapping_supports_arbitrary_path_per_table(
    spark, medium_source, tmp_path
):
    expected_df = make_table(spark, "chargebacks", [{"chargeback_id": 1}])
    expected_df.write.parquet(f"{tmp_path}/first export")
    write_csv(expected_df, f"{tmp_path}/second")
    for name in ("first export", "second"):
        source = {"chargebacks": f"{tmp_path}/{name}", OTHER_TABLES: medium_source}
        chargebacks_df, alerts_df = load_tables(
            spark, source, "chargebacks", "fraud_alerts"
        )
        assert chargebacks_df.collect() == expected_df.collect()
        assert not alerts_df.isEmpty()
    with pytest.raises(FileNotFoundError, match="third, given for chargebacks"):
        load_table(spark, {"chargebacks": f"{tmp_path}/third"}, "chargebacks")
    with pytest.raises(ValueError, match="no path is given for fraud_alerts"):
        load_table(spark, {}, "fraud_alerts")


def test_csv_headers_are_matched_by_name_and_ids_can_be_strings(spark, tmp_path):
    header = "Customer State,zip.code,customerID,CustomerUniqueId,customer_city"
    (tmp_path / "shop_customers.csv").write_text(
        f"\ufeff{header}\nSP,123,0a-f1,9e,Springfield\n"
    )
    with session.temporary_settings(spark, {ID_TYPE_SETTING: "string"}):
        actual_df = load_table(spark, str(tmp_path), "shop_customers")
    assert actual_df.columns == list(SCHEMAS["shop_customers"])
    assert actual_df.collect() == [("0a-f1", "9e", "Springfield", "SP", None)]


def test_payment_id_is_optional_in_card_csv(spark, tmp_path):
    headers = ["Time", *map(str.upper, CARD_COMPONENTS), "Amount", "Class"]
    lines = [
        ",".join(f'"{name}"' for name in headers),
        ",".join(["7", *["0.5"] * 29, '"1"']),
    ]
    (tmp_path / "cards.csv").write_text("\n".join(lines))
    actual_df = load_table(spark, f"{tmp_path}/cards.csv", "card_payments")
    assert actual_df.collect() == [(None, 7, *[0.5] * 29, 1)]


def test_missing_csv_column_raises_with_column_name(spark, tmp_path):
    (tmp_path / "ab_test_assignments.csv").write_text("user_id,test_name,assigned_at\n")
    with pytest.raises(ValueError, match="lacks the columns test_variant"):
        load_table(spark, str(tmp_path), "ab_test_assignments")


def test_malformed_value_raises_on_read(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "chargebacks.csv").write_text(
        ",".join(SCHEMAS["chargebacks"]) + "\n1,two,3,0,\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        load_table(spark, str(tmp_path), "chargebacks").collect()


def test_missing_table_raises_with_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_orders.parquet"):
        load_table(spark, str(tmp_path), "shop_orders")


def test_catalog_tables_use_declared_schema(spark, medium_source):
    spark.read.parquet(f"{medium_source}/chargebacks.parquet").createGlobalTempView(
        "chargebacks"
    )
    catalog_df = load_table(spark, "catalog:global_temp", "chargebacks")
    parquet_df = load_table(spark, medium_source, "chargebacks")
    assert catalog_df.dtypes == parquet_df.dtypes
    assert_same_rows(catalog_df.collect(), parquet_df.collect())


def test_rerun_overwrites_only_its_own_outputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    output = OutputFolder(spark, str(tmp_path))
    for row_count in (9, 3):
        df = spark.range(row_count)
        written = output.write_all(
            tables={"a": df}, exports={"b": df}, summaries={"c": df}
        )
    assert [written_df.count() for written_df in written.values()] == [3, 3, 3]
    assert (tmp_path / "notes.txt").read_text() == "kept"
    with pytest.raises(ValueError, match="plain name"):
        output.write_table("..", df)


def test_summary_is_written_as_single_ordered_file(spark, tmp_path, many_partitions):
    sorted_df = spark.range(40).orderBy("id", ascending=False)
    OutputFolder(spark, str(tmp_path)).write_summary("countdown", sorted_df)
    (file,) = (tmp_path / "countdown").glob("*.csv")
    assert file.read_text().split() == ["id", *map(str, range(39, -1, -1))]


def make_key_value_table(spark, entries):
    return create_local_table(spark, entries.items(), "key string, value int")


def test_upsert_table_merges_batches_across_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MERGED_AT_ONCE", 3)
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, None: 2}, {}, {"a": None, "b": 3}, {None: 4}]
    ):
        table.write(make_key_value_table(spark, updates), batch_id)
        assert dict(table.read(before=batch_id).collect()) == expected
        expected |= updates
        assert_same_rows(table.read().collect(), list(expected.items()))
    assert dict(
        table.lookup(make_key_value_table(spark, {"a": 0, "z": 0}), before=2).collect()
    ) == {"a": 1}
    assert table.next_batch_id() == 4
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("table_type", [IndexedAppendTable, UpsertTable])
def test_lookup_with_late_key_prunes_unmatched_files(
    spark, tmp_path, monkeypatch, table_type
):
    monkeypatch.setattr(incremental, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(incremental, "ROWS_PER_FILE", 20)
    table = table_type(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    for batch_id in range(4):
        table.write(
            spark.range(batch_id, 400, 4, 1).selectExpr("id AS key", "-id AS value"),
            batch_id,
        )
    actual_df = table.lookup(
        create_local_table(spark, [(3,), (390,), (399,), (500,)], "key bigint"),
        before=4,
    )
    assert sorted(actual_df.collect()) == [(3, -3), (390, -390), (399, -399)]
    assert (len(actual_df.inputFiles()), len(table.read().inputFiles())) == (2, 20)


def test_table_does_not_depend_on_folders_superseded_by_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MERGED_AT_ONCE", 2)
    table = OverwriteTable(spark, str(tmp_path), "key string, value int")
    for batch_id in range(4):
        table.write(make_key_value_table(spark, {"a": batch_id}), batch_id)
    for marker in tmp_path.glob("*/_SUCCESS"):
        if marker.parent.name not in table.read().inputFiles()[0]:
            marker.unlink()
    table.write(make_key_value_table(spark, {"b": 4}), 4)
    assert (table.read(before=4).collect(), table.read().collect()) == (
        [("a", 3)],
        [("b", 4)],
    )


def test_uncommitted_batch_is_ignored_and_replay_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "key string, value int")
    table.write(make_key_value_table(spark, {"a": 1}), 0)
    table.write(make_key_value_table(spark, {"b": 2}), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_same_rows(table.read().collect(), [("a", 1)])
    for _ in range(2):
        table.write(make_key_value_table(spark, {"b": 2}), 1)
    assert_same_rows(table.read().collect(), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="ahead of batch 0"):
        table.write(make_key_value_table(spark, {"c": 3}), 0)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    shared_path = spark.conf.get("spark.checkpoint.dir", None) or session.shared_folder(
        spark
    )
    first_path, second_path = (session.scratch_folder(spark, "test") for _ in range(2))
    assert first_path != second_path
    assert shared_path.rstrip("/") in first_path


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
