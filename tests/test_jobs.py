"""End-to-end tests that run jobs through the CLI and verify their output files."""

from __future__ import annotations

import math
import shutil
from pathlib import Path

import pandas as pd
import pytest

from tallyfold import cli
from tallyfold.commerce.orders import (
    DELIVERY_DATE,
    EXPORT_COLUMNS,
    PERSON_ID,
    PURCHASE_TIME,
)
from tallyfold.fraud.daily import DailyKpiTable
from tallyfold.operators.tiers import RISK_TIERS
from tallyfold.plans import ingest
from tallyfold.segmentation.segments import RECOMMENDATIONS
from tallyfold.sources.csv_files import write_csv
from tallyfold.sources.tables import load_table
from tallyfold.sqltext import load_reference_sql
from tests.support import make_table, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def run(command, source, output_dir, *options):
    cli.main([command, "--source", str(source), "--out", str(output_dir), *options])


def read(directory: Path) -> pd.DataFrame:
    if csv_files := sorted(directory.glob("*.csv")):
        return pd.concat(map(pd.read_csv, csv_files), ignore_index=True)
    return pd.read_parquet(directory)


def sizes(output_dir: Path) -> dict[str, int]:
    report_dirs = [
        path for path in output_dir.iterdir() if not path.name.startswith("model_")
    ]
    return {path.name: len(read(path)) for path in report_dirs}


def export_csv(source, table_name, output_dir: Path) -> Path:
    pdf = pd.read_parquet(f"{source}/{table_name}.parquet", dtype_backend="pyarrow")
    pdf.to_csv(output_dir / f"{table_name}.csv", index=False)
    return output_dir / f"{table_name}.csv"


def test_fraud_detection_from_csv(medium_source, tmp_path):
    output_dir = tmp_path / "out"
    run(
        "fraud-detection",
        export_csv(medium_source, "card_payments", tmp_path),
        output_dir,
    )
    assert sizes(output_dir) == {
        "quality_report": 3,
        "class_balance": 2,
        "amount_histogram": 100,
        "classification_reports": 10,
        "threshold_sweep": 80,
        "threshold_tradeoff": 2,
        "kpi_summary": 8,
        "feature_importance": 15,
    }
    recall, _, _, f1, auc, *confusion_counts = read(output_dir / "kpi_summary")[
        "kpi_value"
    ]
    tp, fp, fn = map(int, confusion_counts)
    fraud_count = (
        read(output_dir / "amount_histogram")
        .groupby("class_label")["payments"]
        .sum()[1]
    )
    assert tp + fn == math.ceil(fraud_count / 5)
    assert recall == f"{tp / (tp + fn):.2%}"
    assert f1 == f"{2 * tp / (2 * tp + fp + fn):.4f}"
    assert float(auc) >= 0.75
    assert float(f1) >= 0.4


def test_churn_prediction_and_retention_targeting_with_saved_model(
    large_source, tmp_path
):
    model_dir = tmp_path / "model"
    targets_dir = tmp_path / "targets"
    run("churn-prediction", large_source, model_dir)
    expected = {"threshold_sweep": 80, "feature_importance": 12, "risk_tiers": 5}
    assert (
        sizes(model_dir).items()
        >= {**expected, "cleaning_summary": 1, "metrics_summary": 9}.items()
    )
    metrics = read(model_dir / "metrics_summary").set_index("metric")["metric_value"]
    tiers = read(model_dir / "risk_tiers")
    sweep = read(model_dir / "threshold_sweep")
    assert float(metrics["ROC-AUC"]) >= 0.8
    assert (
        float(metrics["F1-opt threshold"])
        == sweep["threshold"][sweep["f1_score"].idxmax()]
    )
    assert metrics["High-tier churn"] == f"{tiers['churn_rate_pct'][4]:.1f}%"
    assert tiers["churn_rate_pct"].is_monotonic_increasing
    valid_count = read(model_dir / "cleaning_summary")["customers_kept"][0]
    assert tiers["customers"].sum() == pytest.approx(valid_count / 5, abs=2)
    importances = read(model_dir / "feature_importance")
    assert "contract_Two year" in importances["feature_name"].tolist()
    assert not importances["feature_name"][:5].str.endswith("_charges").any()
    assert (
        metrics["Contract importance share"]
        == f"{importances['contract_share'][0]:.1%}"
    )
    assert sweep["f1_score"].max() >= 0.54

    run("retention-targets", large_source, targets_dir, "--model-dir", str(model_dir))
    targets = read(targets_dir / "retention_targets")
    churn_counts = read(model_dir / "churn_counts").set_index("column_value")[
        "customers"
    ]
    assert (
        len(targets)
        == targets["customer_id"].nunique()
        == valid_count - churn_counts["Yes"]
    )
    quintiles = pd.qcut(targets["churn_probability"], 5, labels=RISK_TIERS)
    assert (quintiles == targets["risk_tier"]).all()
    risk_by_contract = targets.groupby("contract")["churn_probability"].mean()
    assert risk_by_contract["Month-to-month"] > risk_by_contract["Two year"]


def test_churn_exploration(medium_source, tmp_path):
    run("churn-exploration", medium_source, tmp_path)
    expected = {
        "preview": 5,
        "column_profile": 21,
        "numeric_summary": 4,
        "churn_by_tenure": 4,
    }
    assert sizes(tmp_path).items() >= expected.items()
    null_counts = (
        pd.read_parquet(f"{medium_source}/telco_customers.parquet").isna().sum()
    )
    assert (
        dict(read(tmp_path / "missing_values").to_numpy())
        == null_counts[null_counts > 0].to_dict()
    )


def test_customer_segmentation(medium_source, tmp_path):
    run("customer-segmentation", medium_source, tmp_path)
    customers = read(tmp_path / "customers_with_segments")
    assert sizes(tmp_path) == {
        "cleaning_summary": 1,
        "cluster_sweep": 9,
        "principal_components": 2,
        "segment_profiles": 5,
        "projection": len(customers),
        "customers_with_segments": read(tmp_path / "cleaning_summary")["customers"][0],
    }
    assert customers.groupby("segment")["segment_label"].nunique().tolist() == [1] * 5
    profiles = read(tmp_path / "segment_profiles")
    assert profiles["segment_label"].tolist() == list(RECOMMENDATIONS)
    assert profiles["customers"].sum() == len(customers)
    assert profiles["total_revenue"].sum() == pytest.approx(
        customers["monetary"].sum(), abs=0.05
    )


def test_dashboard_exports_are_overwritten_on_rerun(medium_source, tmp_path):
    for _ in range(2):
        run("dashboard-export", medium_source, tmp_path)
    orders = read(tmp_path / "orders")
    counts = dict(read(tmp_path / "load_summary").to_numpy())
    assert tuple(orders.columns) == EXPORT_COLUMNS
    assert len(orders) == read(tmp_path / "monthly_kpis")["orders"].sum()
    assert counts["delivered_orders"] == orders["order_id"].nunique() == len(orders)
    assert counts["persons"] == orders["customer_unique_id"].nunique()
    assert read(tmp_path / "cohort_heatmap").shape == (18, 13)
    reference_sql = load_reference_sql("commerce", "cohort_retention_grid")
    expected = run_sql(medium_source, f"{reference_sql} ORDER BY ALL")
    pd.testing.assert_frame_equal(
        read(tmp_path / "cohort_retention"), expected.df(), check_dtype=False
    )


def test_dashboard_matches_for_text_and_numeric_ids(medium_source, tmp_path):
    for name in ingest.SHOP_TABLES:
        pdf = pd.read_parquet(
            f"{medium_source}/{name}.parquet", dtype_backend="pyarrow"
        )
        ids = pdf.filter(regex="_id$").astype("string")
        pdf.assign(**("id-" + ids)).to_csv(tmp_path / f"{name}.csv", index=False)
    run("dashboard-export", tmp_path, tmp_path / "text", "--text-ids")
    run("dashboard-export", medium_source, tmp_path / "numbers")
    for name in ("monthly_kpis", "cohort_retention"):
        assert read(tmp_path / "text" / name).equals(read(tmp_path / "numbers" / name))


def test_monitoring_respects_as_of_time_and_overwrites_reports(medium_source, tmp_path):
    run("fraud-monitoring", medium_source, tmp_path, "--as-of", "2024-05-31")
    assert [row_count > 0 for row_count in sizes(tmp_path).values()] == [True] * 5
    run("fraud-monitoring", medium_source, tmp_path, "--as-of", "2030-01-01")
    assert list(sizes(tmp_path).values()) == [0] * 5


def test_srm_check_runs_before_ab_results_and_warns_on_mismatch(
    medium_source, tmp_path, caplog
):
    options = ["--as-of", "2024-05-31", "--test-name", "free_shipping_banner"]
    run("commerce-reports", medium_source, tmp_path, *options)
    mtimes = {
        marker.parent.name: marker.stat().st_mtime
        for marker in tmp_path.glob("*/_SUCCESS")
    }
    assert len(mtimes) == 9
    assert mtimes["ab_srm_check"] < min(
        mtimes["ab_variant_metrics"], mtimes["ab_z_test"]
    )
    assert "free_shipping_banner has a sample ratio mismatch" in caplog.text


def test_load_shop_registers_tables_from_csv(spark, medium_source, tmp_path):
    for name in ingest.SHOP_TABLES:
        export_csv(medium_source, name, tmp_path)
    run("load-shop", tmp_path, tmp_path / "from_csv")
    assert all(
        "from_csv" in spark.table(name).inputFiles()[0] for name in ingest.SHOP_TABLES
    )
    run("load-shop", medium_source, tmp_path / "from_tables")
    key_columns = ["table_name", "column_name"]
    actual, expected = (
        read(tmp_path / subdir / "control_totals").set_index(key_columns).sort_index()
        for subdir in ("from_csv", "from_tables")
    )
    metric_columns = ["row_count", "text_length", "earliest", "latest"]
    pd.testing.assert_frame_equal(actual[metric_columns], expected[metric_columns])


def test_shop_intake_flags_invalid_rows_and_keeps_all_rows_for_dashboard(
    spark, tmp_path
):
    order = {"customer_id": 1, "order_status": "delivered", PURCHASE_TIME: "2024-01-02"}
    review = {"review_id": 1, "order_id": 9}
    rows_by_table = {
        "shop_customers": [{"customer_id": 1, PERSON_ID: 5}, {"customer_id": 2}],
        "shop_orders": [
            {**order, "order_id": 1, DELIVERY_DATE: "2024-01-01"},
            {**order, "order_id": 2, "customer_id": 3},
        ],
        "order_items": [
            {"order_id": 1, "price": 0, "freight_value": 1},
            {"order_id": 9, "price": 1},
        ],
        "order_reviews": [review, review, {**review, "review_comment_message": ""}],
    }
    options = []
    for index, (name, rows) in enumerate(rows_by_table.items()):
        write_csv(make_table(spark, name, rows), f"{tmp_path}/export-{index}")
        options += ["--table", f"{name}={tmp_path}/export-{index}"]
    cli.main(["shop-intake", "--out", f"{tmp_path}/out", *options])
    summary = read(tmp_path / "out" / "intake_summary")
    assert summary["stored_rows"].tolist() == [2] * 7 + [3, 3]
    assert summary["flagged_rows"].tolist() == [1] * 7 + [3, 2]
    flagged = read(tmp_path / "out" / "flagged_shop_orders").set_index("check_name")[
        "order_id"
    ]
    assert flagged.pop("delivered_before_purchase") == 1
    assert flagged.to_dict() == dict.fromkeys(
        ["unknown_customer", "no_items", "no_delivery_date"], 2
    )
    run("dashboard-export", tmp_path / "out", tmp_path / "dashboard")
    assert len(read(tmp_path / "dashboard" / "orders")) == 2


def test_monitoring_single_file_source_fails_before_writing_output(
    medium_source, tmp_path
):
    with pytest.raises(ValueError, match="lacks the columns alert_date"):
        run(
            "fraud-monitoring",
            f"{medium_source}/account_transactions.parquet",
            tmp_path,
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "options, has_merged", [([], False), (["--history-until", "2024-04-01"], True)]
)
def test_daily_kpi_initial_load_respects_history_cutoff(
    spark, medium_source, tmp_path, options, has_merged
):
    run("refresh-daily-kpis", medium_source, tmp_path, *options)
    daily_kpis = DailyKpiTable(spark, f"{tmp_path}/daily_kpis").read().collect()
    assert any(row["refreshed"] for row in daily_kpis) == has_merged


def test_ingest_refuses_to_overwrite_source(tmp_path):
    (tmp_path / "card_payments").mkdir()
    with pytest.raises(ValueError, match="must differ"):
        run("ingest-cards", tmp_path, f"file:{tmp_path}/")


def test_card_ingest_deduplicates_and_warns_without_failing(
    spark, medium_source, tmp_path, caplog
):
    for _ in range(2):
        run(
            "ingest-cards",
            export_csv(medium_source, "card_payments", tmp_path),
            tmp_path / "out",
        )
    expected = pd.read_parquet(
        f"{medium_source}/card_payments.parquet"
    ).drop_duplicates()
    actual = load_table(spark, str(tmp_path / "out"), "card_payments").toPandas()
    assert len(actual) == len(expected) == len(actual.merge(expected))
    assert "check duplicate_rows failed" in caplog.text


def test_daily_kpi_refresh_is_idempotent(medium_source, tmp_path):
    run("refresh-daily-kpis", medium_source, tmp_path)
    initial_files = sorted(tmp_path.rglob("*.parquet"))
    run("refresh-daily-kpis", medium_source, tmp_path)
    assert sorted(tmp_path.rglob("*.parquet")) == initial_files != []


@pytest.mark.parametrize(
    "name", [name for name in cli.COMMANDS if name.startswith("stream-")]
)
def test_streaming_job_runs_from_cli(spark, data_root, tmp_path, name):
    command = cli.COMMANDS[name]
    source_dir = Path(data_root, "sf0.001")
    for table in command.streamed:
        if table == "case_events":
            opened_event = {
                "alert_id": 1,
                "event_type": "opened",
                "event_time": "2024-05-01",
            }
            make_table(spark, table, [opened_event], priority_tier="P1").write.parquet(
                f"{tmp_path}/{table}"
            )
        else:
            (tmp_path / table).mkdir()
            shutil.copy(source_dir / f"{table}.parquet", tmp_path / table)
    for table in command.fixed:
        shutil.copy(source_dir / f"{table}.parquet", tmp_path)
    options = []
    if "forest" in command.options:
        run("train-scoring-forest", source_dir, tmp_path)
        options = ["--forest", str(tmp_path / "scoring_forest")]
    run(name, tmp_path, tmp_path / "out", *options)
    assert not command.job(spark, str(tmp_path / "out")).read().isEmpty()
