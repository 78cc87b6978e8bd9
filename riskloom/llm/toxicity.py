"""Toxicity scoring with subword embeddings, so a misspelt insult shares most of its vectors with the original word."""

from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.llm.columns import map_texts, sanitize_text
from riskloom.llm.kernels.arrays import from_binary
from riskloom.llm.kernels.shared import WorkerCachedBroadcast
from riskloom.llm.kernels.subwords import BAG_DTYPE, SubwordClassifier, to_bags
from riskloom.llm.kernels.texts import iter_text_slices
from riskloom.llm.samples import sample_per_label
from riskloom.llm.weights import load_weights, save_weights

SAMPLE_DOCUMENTS = 2_000
SAMPLE_BYTES = 5 * 2**20
TRAINING_STEPS = 800


@dataclass(frozen=True)
class ToxicityModel:
    """Linear softmax classifier over the mean embedding of a text's character n-grams."""

    classifier: SubwordClassifier

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
        steps: int = TRAINING_STEPS,
        seed: int = SEED,
    ) -> "ToxicityModel":
        """Train on the ``text`` of documents that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        Training uses a random sample of untruncated texts, capped per class at ``sample_documents`` ids and
        ``sample_bytes`` bytes. Null ids and labels are ignored, conflicting labels for a document resolve to toxic, and
        texts are deduplicated within each class. If either class has no examples, the model scores every text as 0.
        """
        valid_labels = (
            labels.filter(F.col("toxic").cast("int").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("int")).alias("label"))
            .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        )
        sampled_labels = sample_per_label(
            valid_labels, "doc_id", sample_documents, seed
        )
        cum_bytes = F.sum(F.octet_length("text")).over(
            Window.partitionBy("label").orderBy("place", F.xxhash64("text"))
        )
        sample = (
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("label", sanitize_text().alias("text"))
            .agg(F.min("place").alias("place"))
            .filter(F.octet_length("text") <= sample_bytes)
            .withColumn("filled", cum_bytes)
            .filter(F.col("filled") <= sample_bytes)
            .toArrow()
            .sort_by([("label", "ascending"), ("text", "ascending")])
        )
        texts = sample["text"].combine_chunks()
        bags = pa.chunked_array(
            [to_bags(texts[span]) for span in iter_text_slices(texts)], pa.binary()
        ).combine_chunks()
        return cls(
            SubwordClassifier.train(
                *from_binary(bags, BAG_DTYPE), sample["label"].to_numpy(), steps, seed
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`. It reproduces the original scores exactly."""
        return cls(SubwordClassifier(*load_weights(spark, "toxicity", path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table for reuse on unlabelled corpora."""
        save_weights(spark, "toxicity", astuple(self.classifier), path)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``score`` in [0, 1] for each full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

        Texts that are null, empty or contain no words are scored as the zero vector. No shuffle is required.
        """
        classifier = WorkerCachedBroadcast(documents.sparkSession, self.classifier)
        score = map_texts(
            lambda texts: pa.array(classifier.value.score(texts)),
            "double",
            sanitize_text(),
        )
        return documents.withColumn("score", score).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )
