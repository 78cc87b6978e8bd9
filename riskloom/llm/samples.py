"""Bounded stratified sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.draws import uniform_random
from riskloom.sources.tables import collect_bounded, create_local_dataframe

MAX_LABELS = 1_000

# Sampling happens before deduplication, so oversample to leave enough rows for ranking.
_OVERSAMPLING_FACTOR = 3


def sample_per_label(
    df: DataFrame, key_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per non-null ``label``, with a random 1-based rank in ``place``.

    The sample depends only on ``seed`` and ``key_column``. Rows are downsampled before the shuffle, so no task
    processes more than a small multiple of ``sample_size`` rows.
    """
    label_counts = df.filter("label IS NOT NULL").groupBy("label").count()
    local_counts = create_local_dataframe(
        df.sparkSession,
        collect_bounded(label_counts, MAX_LABELS, "labels"),
        dict(label_counts.dtypes),
    )
    random_value = uniform_random(key_column, "training sample", seed)
    return (
        df.join(F.broadcast(local_counts), "label")
        .filter(random_value * F.col("count") < _OVERSAMPLING_FACTOR * sample_size)
        .drop("count")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("label").orderBy(random_value)),
        )
        .filter(F.col("place") <= sample_size)
    )
