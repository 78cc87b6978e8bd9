"""Batches that are too large to broadcast must not be shuffled and written repeatedly."""

import pytest
from pyspark.sql import functions as F

from riskloom.jobs.incremental import FeatureStore
from riskloom.models.folder import ModelFolder
from riskloom.operators import skew
from riskloom.plans.datasets import country_index
from riskloom.sources.tables import read_table
from riskloom.streaming.scoring import PurchaseScoring
from riskloom.workspace import scratch_scope
from tests.helpers import counted_rows, settings

DELIVERY_ROWS = 10_000


@pytest.fixture
def deliveries(spark, awkward_dir, tmp_path, monkeypatch):
    """Yield two same-day batches that share accounts and devices. The second duplicates ten rows of the first."""
    template_df = read_table(spark, awkward_dir, "purchases").dropna().limit(1)
    purchases_df = template_df.withColumn(
        "row_id", F.expr(f"explode(sequence(1L, {2 * DELIVERY_ROWS}L))")
    ).withColumns(
        {
            "user_id": F.col("row_id") % DELIVERY_ROWS,
            "device_id": (F.col("row_id") % DELIVERY_ROWS).cast("string"),
            "purchase_time": F.expr(
                "TIMESTAMP_NTZ '2025-01-01' + make_interval(0, 0, 0, 0, 0, 0, row_id)"
            ),
        }
    )
    purchases_df.write.parquet(str(tmp_path / "purchases"))
    stored_df = spark.read.parquet(str(tmp_path / "purchases"))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 20 * DELIVERY_ROWS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield stored_df.filter(f"row_id <= {DELIVERY_ROWS}"), stored_df.filter(
            f"row_id > {DELIVERY_ROWS - 10}"
        )


def test_merge_limits_rows_written_and_shuffled(
    spark, awkward_dir, tmp_path, deliveries
):
    store = FeatureStore(
        spark, str(tmp_path / "store"), country_index(spark, awkward_dir)
    )
    store.merge(deliveries[0])
    with counted_rows(spark) as io_metrics:
        store.merge(deliveries[1])
    assert store.read().groupBy(
        "user_tx_count", "device_tx_count"
    ).count().collect() == [(2, 2, 2 * DELIVERY_ROWS)]
    assert (
        io_metrics["written"] < 3.5 * DELIVERY_ROWS
        and io_metrics["shuffled"] < 7.5 * DELIVERY_ROWS
    )


def test_batch_scoring_materializes_one_intermediate_copy(
    spark, awkward_dir, tmp_path, deliveries
):
    model = ModelFolder(spark, awkward_dir).deployed("purchase")
    job = PurchaseScoring(
        spark, str(tmp_path / "job"), country_index(spark, awkward_dir), model
    )
    for batch_id, batch_df in enumerate(deliveries):
        with counted_rows(spark) as io_metrics, scratch_scope(spark):
            job.absorb(batch_df, batch_id)
    counts_df = job.result().groupBy("user_tx_count", "device_tx_count").count()
    assert sorted(counts_df.collect()) == [(1, 1, DELIVERY_ROWS), (2, 2, DELIVERY_ROWS)]
    assert (
        io_metrics["written"] < 4.5 * DELIVERY_ROWS
        and io_metrics["shuffled"] < 11.5 * DELIVERY_ROWS
    )
