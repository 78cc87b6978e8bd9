"""Streaming and incremental jobs must match the batch result despite out-of-order data and mid-batch failures."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.jobs.incremental import EntityTotals, FeatureStore
from riskloom.models.folder import ModelFolder
from riskloom.plans import streams_sql
from riskloom.plans.datasets import country_index
from riskloom.plans.datasets_sql import PURCHASE_FEATURES
from riskloom.plans.ingest_sql import TYPED_FEED
from riskloom.schemas import PURCHASE_MODEL_SCHEMA
from riskloom.sources import batch_table
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.tables import read_table
from riskloom.streaming import monitor
from riskloom.streaming.bursts import DeviceBursts
from riskloom.streaming.monitor import ModelMonitor
from riskloom.streaming.purchases import CleanPurchases
from riskloom.streaming.scoring import CardScoring, PurchaseScoring
from riskloom.streaming.totals import CountryDailyRates, EntityVelocity
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    counted_rows,
    run_sql,
    table,
)


def card_model(spark, data_dir):
    return ModelFolder(spark, data_dir).deployed("card")


def purchase_model(spark, data_dir):
    return ModelFolder(spark, data_dir).deployed("purchase")


# Job class -> (static input loaders, source table, reference SQL, tables that commit before the injected failure).
JOBS = {
    CleanPurchases: (
        [country_index],
        "purchase_feed",
        streams_sql.STREAM_CLEAN_PURCHASES,
        "purchases",
    ),
    EntityVelocity: ([], "purchases", streams_sql.STREAM_ENTITY_VELOCITY, "totals"),
    CountryDailyRates: (
        [country_index],
        "purchases",
        streams_sql.STREAM_COUNTRY_DAILY_RATES,
        "none",
    ),
    DeviceBursts: (
        [],
        "purchases",
        streams_sql.STREAM_DEVICE_BURSTS,
        ("sightings", "runs"),
    ),
    CardScoring: (
        [card_model],
        "card_payments",
        streams_sql.STREAM_CARD_SCORING,
        "scores",
    ),
    PurchaseScoring: (
        [country_index, purchase_model],
        "purchases",
        streams_sql.STREAM_PURCHASE_SCORING,
        "users",
    ),
    ModelMonitor: ([], "score_log", streams_sql.STREAM_MODEL_MONITOR, "entries"),
}


@pytest.mark.parametrize("job_class", JOBS)
def test_job_recovers_from_partially_committed_batch(
    spark, awkward_dir, tmp_path, monkeypatch, job_class
):
    static_loaders, source, reference_sql, committed_tables = JOBS[job_class]
    df = read_table(spark, awkward_dir, source)
    input_dir = str(tmp_path / "arrivals")
    commit = BatchTable.commit
    monkeypatch.setattr(batch_table, "BATCHES_PER_COMPACTION_CHECK", 2)
    monkeypatch.setattr(monitor, "ID_RANGE_BITS", 8)

    def write_input_batch(*buckets: int) -> None:
        in_order = job_class is PurchaseScoring
        bucket_expr = (
            "ntile(10) OVER (ORDER BY row_id) - 1"
            if in_order
            else f"pmod(hash({df.columns[0]}), 10)"
        )
        batch_df = (
            df.withColumn("tenth", F.expr(bucket_expr))
            .filter(F.col("tenth").isin(*buckets))
            .drop("tenth")
        )
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)

    def create_job():
        return job_class(
            spark,
            str(tmp_path / "job"),
            *[load(spark, awkward_dir) for load in static_loaders],
        )

    def commit_selected_tables(target_table, batch_no, *changes):
        if batch_no == 0 or target_table.root.endswith(committed_tables):
            commit(target_table, batch_no, *changes)

    def process_batch_then_fail(
        job, batch_df, batch_no, process_batch=job_class.absorb
    ):
        process_batch(job, batch_df, batch_no)
        if batch_no == 1:
            raise OSError("stopped for the test")

    write_input_batch(0, 1)
    write_input_batch(2, 3, 4, 5, 6)
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "commit", commit_selected_tables)
        patch.setattr(job_class, "absorb", process_batch_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            create_job().catch_up(input_dir, files_per_batch=1)

    write_input_batch(7, 8, 9)
    job = create_job()
    assert_matches_sql(
        job.catch_up(input_dir, files_per_batch=1), awkward_dir, reference_sql
    )
    if job_class is CleanPurchases:
        _, invalid_label_rows = run_sql(
            awkward_dir, f"SELECT row_id FROM ({TYPED_FEED}) WHERE class IS NULL"
        )
        assert_same_rows(
            job.quarantine.read().select("row_id").collect(), invalid_label_rows
        )
    if job_class is CardScoring:
        assert job.quarantine.read().count() + job.result().count() == df.count()


def test_late_arriving_purchase_merges_two_alerts(spark, tmp_path):
    start = datetime(2025, 1, 1, 23)
    input_dir = str(tmp_path / "arrivals")
    job = DeviceBursts(spark, str(tmp_path / "job"))

    def ingest_and_get_alerts(*minutes: int) -> list:
        records = [
            (minute, "d", minute % 3 or None, start + timedelta(minutes=minute))
            for minute in minutes
        ]
        schema = "row_id bigint, device_id string, user_id bigint, purchase_time timestamp_ntz"
        table(spark, schema, records).write.mode("append").parquet(input_dir)
        return sorted(
            ((row.first_time - start).seconds // 60, row.n, row.accounts)
            for row in job.catch_up(input_dir).collect()
        )

    assert ingest_and_get_alerts(0, 3, 6, 9, 12, 72, 73, 74, 75, 76) == [
        (0, 5, 0),
        (72, 5, 2),
    ]
    assert ingest_and_get_alerts(42) == [(0, 11, 2)]


def test_feature_store_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    purchases_df = read_table(spark, awkward_dir, "purchases")
    first_batch_df = purchases_df.filter("row_id < 9000")
    second_batch_df = purchases_df.filter("row_id >= 9000")
    store = FeatureStore(spark, str(tmp_path), country_index(spark, awkward_dir))
    store.merge(first_batch_df)
    rows_before_failure = store.read().collect()

    # Simulate the partial output of an interrupted merge.
    (tmp_path / "purchases" / "0000000001-changes").mkdir()
    (tmp_path / "purchases" / "0000000001-changes" / "part-00000.parquet").write_text(
        "cut off"
    )
    assert_same_rows(store.read().collect(), rows_before_failure)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(EntityTotals, "commit", lambda *_: 1 / 0)
        store.merge(second_batch_df)
    assert_same_rows(store.read().collect(), rows_before_failure)

    store.merge(second_batch_df)
    store.merge(first_batch_df)
    assert_matches_sql(
        store.read().select(*PURCHASE_MODEL_SCHEMA), awkward_dir, PURCHASE_FEATURES
    )
    assert store.purchases.next_batch_no() == 2


@pytest.mark.parametrize("kind", ["feature store", "device bursts"])
def test_batch_cost_does_not_grow_for_continuously_active_device(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    template_df = read_table(spark, awkward_dir, "purchases").dropna().limit(1)
    store = FeatureStore(
        spark, str(tmp_path / "store"), country_index(spark, awkward_dir)
    )
    bursts_job = DeviceBursts(spark, str(tmp_path / "job"))
    batch_metrics = []
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "scratch"))
    for batch_no in range(3):
        path = str(tmp_path / "arrivals" / str(batch_no))
        df = template_df.withColumn(
            "row_id",
            F.expr(f"explode(sequence({500 * batch_no}L, {500 * batch_no + 499}L))"),
        )
        purchase_time = F.expr(
            "TIMESTAMP_NTZ '2025-01-01' + make_interval(0, 0, 0, 0, 0, 0, row_id)"
        )
        df.withColumns(
            {"user_id": F.col("row_id"), "purchase_time": purchase_time}
        ).write.parquet(path)
        with counted_rows(spark) as metrics:
            if kind == "feature store":
                store.merge(spark.read.parquet(path))
            else:
                bursts_job.catch_up(str(tmp_path / "arrivals"))
        batch_metrics.append(metrics)
    assert all(
        0 < batch_metrics[2][metric] <= 1.05 * batch_metrics[1][metric]
        for metric in ("shuffled", "written")
    )
    total = (
        store.read().first().device_tx_count
        if kind == "feature store"
        else bursts_job.result().first().accounts
    )
    assert total == 1_500
    assert not list((tmp_path / "scratch").iterdir())


def test_monitor_partition_count_is_bounded_for_sparse_ids(spark, tmp_path):
    job = ModelMonitor(spark, str(tmp_path))
    schema = (
        "model_name string, row_id bigint, score_id bigint, label int, prediction int"
    )
    for batch_no, label in enumerate([None, 1]):
        entries = [
            ("m", n * 1_000_000_007, 100 * batch_no + n, label, 1)
            for n in range(-30, 30)
        ]
        job.absorb(table(spark, schema, entries), batch_no)
    assert job.result().select("unsettled", "tp").collect() == [(0, 60)]
    assert (
        len(
            {
                partition_dir.name
                for partition_dir in tmp_path.glob("entries/*/id_range=*")
            }
        )
        <= 16
    )
