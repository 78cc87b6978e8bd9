"""End-to-end tests for the batch jobs, covering raw CSV input, the CLI and written outputs."""

import math
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from riskloom.cli import main
from riskloom.jobs.prepare import prepare_purchases
from riskloom.operators.coercion import RejectedRecordError
from riskloom.plans import training
from riskloom.plans.datasets_sql import CARD_CLEAN, DISTINCT_PURCHASES
from riskloom.plans.deployed_sql import SAVED_MODEL_SCORE
from riskloom.plans.ingest_sql import CLEAN_FEED
from riskloom.plans.sampling import stratified_split
from riskloom.sources.landing import LAYOUTS
from riskloom.sources.tables import table_path
from tests import brute_force


def written(output_dir: Path) -> pd.DataFrame:
    csv_files = list(output_dir.glob("*.csv"))
    return (
        pd.concat(map(pd.read_csv, csv_files), ignore_index=True)
        if csv_files
        else pd.read_parquet(output_dir)
    )


@pytest.fixture(scope="module")
def raw(tmp_path_factory, tiny_dir) -> Path:
    raw_dir = tmp_path_factory.mktemp("raw")
    for dataset, source_table in {
        "purchases": "purchase_feed",
        "cards": "card_payments",
        "ranges": "ip_ranges",
    }.items():
        layout = LAYOUTS[dataset]
        (raw_dir / dataset).mkdir()
        source_pdf = pd.read_parquet(table_path(tiny_dir, source_table))[
            list(layout.types)
        ]
        source_pdf.to_csv(
            raw_dir / dataset / "delivery.csv",
            header=list(layout.header_names),
            index=False,
        )
    return raw_dir


@pytest.mark.usefixtures("spark")
def test_cli_commands_run_end_to_end(raw, tiny_dir, tmp_path, capsys):
    main(["check", f"--raw={raw}"])
    assert "malformed_lines" in capsys.readouterr().out
    main(["ingest", f"--raw={raw}", f"--work={tmp_path / 'typed'}"])
    line_numbers = pd.concat(
        written(tmp_path / "typed" / name).line_no
        for name in ("purchases", "quarantine/purchases")
    )
    assert sorted(line_numbers) == list(
        range(2, len(pd.read_parquet(table_path(tiny_dir, "purchase_feed"))) + 2)
    )
    for dataset in ("purchase", "card"):
        main(["profile", dataset, f"--raw={raw}", f"--reports={tmp_path}"])
    expected_row_counts = {
        "purchase_histograms": 70,
        "purchase_density_curves": 400,
        "purchase_boxes": 4,
    }
    expected_row_counts |= {"card_amount_boxes": 2, "card_time_density": 100}
    assert {
        name: len(written(tmp_path / name)) for name in expected_row_counts
    } == expected_row_counts

    landing_dir = tmp_path / "purchase_drop_missing"
    main(["query", landing_dir.name, f"--data={tiny_dir}", f"--reports={tmp_path}"])
    main(
        [
            "stream",
            "country-daily-rates",
            f"--arrivals={landing_dir}",
            f"--work={tmp_path / 'rates'}",
            f"--raw={raw}",
        ]
    )
    assert written(next((tmp_path / "rates" / "totals").iterdir())).n.sum() == len(
        written(landing_dir)
    )
    main(["merge", f"--raw={raw}", f"--work={tmp_path / 'store'}", str(landing_dir)])
    merged_pdf = written(next((tmp_path / "store" / "purchases").iterdir()))
    assert len(merged_pdf) == len(
        brute_force.query_to_pandas(tiny_dir, DISTINCT_PURCHASES)
    )


def test_prepare_purchases_reports_counts_quarantines_invalid_rows_and_overwrites_output(
    spark, raw, tiny_dir, tmp_path
):
    with pytest.raises(RejectedRecordError, match="bad_label"):
        prepare_purchases(spark, str(raw), str(tmp_path), strict=True)
    assert not (tmp_path / "purchase_features").exists()

    dotted_ip_report = prepare_purchases(
        spark, str(raw), str(tmp_path), dotted_addresses=True
    )
    report = prepare_purchases(spark, str(raw), str(tmp_path))
    expected_pdf = brute_force.query_to_pandas(tiny_dir, CLEAN_FEED)
    assert (
        dotted_ip_report.rows_kept
        > report.rows_kept
        == len(expected_pdf)
        == len(written(tmp_path / "purchase_features"))
    )
    assert report.rows_read == len(
        pd.read_parquet(table_path(tiny_dir, "purchase_feed"))
    )
    assert (
        report.rows_quarantined
        == len(written(tmp_path / "quarantine" / "purchases"))
        > 0
    )
    assert report.class_shares == pytest.approx(
        expected_pdf["class"].value_counts(normalize=True).to_dict()
    )
    assert len(report.feature_names) == 12


def test_report_evaluates_deployed_trees_on_default_test_split(spark, tiny_dir):
    metrics = {
        (row.dataset, row.model_name): row
        for row in training.report_tables_job(spark, tiny_dir).collect()
    }
    assert sorted(metrics) == [
        ("card", "linear"),
        ("card", "trees"),
        ("purchase", "linear"),
        ("purchase", "trees"),
    ]
    test_pdf = stratified_split(spark, tiny_dir).where("side = 'test'").toPandas()
    scores = (
        brute_force.query_to_pandas(tiny_dir, SAVED_MODEL_SCORE)
        .query("model_name == 'purchase'")
        .score[test_pdf.row_id]
    )
    assert metrics["purchase", "trees"].auc_pr == pytest.approx(
        brute_force.average_precision(test_pdf["class"], scores)
    )
    assert metrics["purchase", "linear"].test_frauds == test_pdf["class"].sum()
