"""End-to-end model quality checks on test splits with enough fraud cases. Random scores give an AUC-PR near the fraud rate."""

import os
from dataclasses import replace

import pytest
from riskloom.plans import training
from tests.brute_force import average_precision


def test_linear_baselines_meet_minimum_auc_pr(spark, small_dir):
    linear_metrics = {
        row.dataset: row
        for row in training.report_tables_job(spark, small_dir).collect()
        if row[1] == "linear"
    }
    assert (
        linear_metrics["purchase"].auc_pr
        >= 1.5
        * linear_metrics["purchase"].test_frauds
        / linear_metrics["purchase"].test_rows
    )
    assert linear_metrics["card"].auc_pr >= 0.4
