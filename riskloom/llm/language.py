"""Language identification with a small byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.llm.columns import (
    map_texts,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from riskloom.llm.kernels.byte_network import ByteNetwork
from riskloom.llm.kernels.shared import WorkerCachedBroadcast
from riskloom.llm.kernels.spellings import Spellings
from riskloom.llm.samples import sample_per_label
from riskloom.llm.weights import load_weights, save_weights

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1_000
EXCERPT_CHARACTERS = 1_000
FILTERS_PER_WIDTH = 16
STEPS_PER_LANGUAGE = 100
MIN_SCORE = 0.4

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over the trained languages, with spelling statistics for rejecting unknown languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    spellings: Spellings | None = None

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        samples_per_language: int = SAMPLE_DOCUMENTS,
        num_filters: int = FILTERS_PER_WIDTH,
        steps_per_language: int = STEPS_PER_LANGUAGE,
        seed: int = SEED,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of labelled documents that contain at least one letter.

        Randomly samples up to ``samples_per_language`` distinct texts per language, taking an excerpt of
        ``EXCERPT_CHARACTERS`` from each at a random offset. Increase ``num_filters`` for dozens of languages.
        """
        text = F.col("text").cast("string")
        start = (
            F.pmod(
                F.xxhash64(text),
                F.greatest(F.length(text) - EXCERPT_CHARACTERS + 1, F.lit(1)),
            )
            + 1
        )
        excerpts_df = documents_df.select(
            F.col("lang").cast("string").alias("label"),
            F.xxhash64(text).alias("text_hash"),
            F.make_valid_utf8(
                F.substr(text, start.cast("int"), F.lit(EXCERPT_CHARACTERS))
            ).alias("excerpt"),
        )
        sample = (
            sample_per_label(
                excerpts_df.filter(F.col("label") != UNDETERMINED),
                "text_hash",
                samples_per_language,
                seed,
            )
            .filter(F.col("excerpt").rlike(_LETTER_PATTERN))
            .toArrow()
            .sort_by([("label", "ascending"), ("place", "ascending")])
        )
        if not len(sample):
            return cls((), None)
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        steps = steps_per_language * len(languages)
        texts = sample["excerpt"].combine_chunks()
        network = ByteNetwork.train(texts, labels, num_filters, steps, seed)
        return cls(tuple(languages), network, Spellings.learn(texts, labels))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`. Its predictions are identical to the original's."""
        languages, *parameters = load_weights(spark, "language", path)
        spellings = None
        # Spellings are optional in a saved model. Detect them by their table, which is the only uint8 array.
        if parameters and parameters[-1].dtype == np.uint8:
            parameters, spellings = parameters[:-2], Spellings(*parameters[-2:])
        network = ByteNetwork.from_parameters(parameters) if parameters else None
        return cls(tuple(languages.tolist()), network, spellings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table for reuse on unlabelled corpora."""
        parameters = self.network.parameters if self.network else []
        spellings = (
            [self.spellings.usual, self.spellings.common] if self.spellings else []
        )
        save_weights(
            spark,
            "language",
            [np.array(self.languages, str), *parameters, *spellings],
            path,
        )

    def identify(self, documents_df: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language across all windows of ``text``, and its ``score`` from 0 to 1.

        Ties resolve to the language that sorts first. Null texts and texts without letters get ``und`` with score 0,
        as do all texts if the model has no trained languages. Does not trigger a shuffle.
        """
        return with_struct_fields(documents_df, self._prediction(documents_df))

    def keep_identified(
        self,
        documents_df: DataFrame,
        least_score: float = MIN_SCORE,
        wanted: tuple[str, ...] | None = None,
    ) -> DataFrame:
        """Filter to documents scoring at least ``least_score`` in a ``wanted`` language (default: any trained one).

        The score is only relative to the trained languages, so a spelling filter also drops texts in which clearly
        more than half of the content is unrecognised. The filter is inconclusive for texts of only a few words, and
        a language closely related to a trained one may pass.

        If the model has no trained languages, only texts without letters are dropped.
        """
        if not self.languages:
            return documents_df.filter(sanitize_text().rlike(_LETTER_PATTERN))
        pred_col = unique_column_name(documents_df, "prediction")
        accepted = F.col(pred_col).lang_pred.isin(*(wanted or self.languages)) & (
            F.col(pred_col).score >= least_score
        )
        return (
            documents_df.withColumn(
                pred_col, self._prediction(documents_df, self.spellings)
            )
            .filter(accepted)
            .drop(pred_col)
        )

    def _prediction(
        self, documents_df: DataFrame, spellings: Spellings | None = None
    ) -> Column:
        network_bc = WorkerCachedBroadcast(documents_df.sparkSession, self.network)
        labels = pa.array([UNDETERMINED, *self.languages])
        spellings_bc = WorkerCachedBroadcast(documents_df.sparkSession, spellings)

        def predict(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(labels)))
            if network_bc.value:
                has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                    zero_copy_only=False
                )
                scores[:, 1:] = (
                    network_bc.value.classify_texts(texts) * has_letter[:, None]
                )
            if spellings_bc.value:
                scores *= spellings_bc.value.are_familiar(
                    texts, scores[:, 1:].argmax(axis=1)
                )[:, None]
            fields = [labels.take(scores.argmax(axis=1)), scores.max(axis=1)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return map_texts(predict, "lang_pred string, score double", sanitize_text())
