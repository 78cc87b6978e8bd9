"""Resumable pipeline for purchase feature engineering, model training and explanation.

Stages exchange data only through persisted outputs. A stage is complete once its checkpoint, which is written after its
outputs, is committed. A checkpoint records the stage's settings and its input: a digest of the raw file listing, or the
upstream stage's run ID. New files, changed settings and rerun stages therefore invalidate all downstream stages.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.jobs.prepare import prepare_purchases
from riskloom.jobs.train import held_out_scores_path, train_models
from riskloom.models.experiment import TREES, ExperimentSettings
from riskloom.models.folder import ModelFolder
from riskloom.operators.sampling import train_test_split
from riskloom.schemas import LABEL, ROW_ID
from riskloom.sources import files
from riskloom.sources.processed import ProcessedFolder
from riskloom.sources.raw_folder import RawFolder
from riskloom.sources.tables import (
    create_local_dataframe,
    read_single_row,
    invalidate_table,
    write_table,
)
from riskloom.workspace import materialize

STAGES = ("features", "model", "explain")

_DATASET = "purchase"
# Sentinel for raw data that has been removed entirely; features already built from it remain valid.
_ARCHIVED = "archived"
_CHECKPOINT_SCHEMA = {
    "run_id": "string",
    "inputs": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
}
_STAGE_RESULT_SCHEMA = {
    "stage": "string",
    "reused": "boolean",
    "rows_in": "bigint",
    "rows_out": "bigint",
}


@dataclass(frozen=True)
class StagedRun:
    """A pipeline that reads ``raw_dir`` and writes ``processed``, ``models`` and ``reports`` under ``work_dir``."""

    spark: SparkSession
    raw_dir: str
    work_dir: str
    settings: ExperimentSettings = ExperimentSettings()
    multiline: bool = False

    @property
    def processed(self) -> ProcessedFolder:
        return ProcessedFolder(self.spark, f"{self.work_dir}/processed")

    @property
    def models(self) -> ModelFolder:
        return ModelFolder(self.spark, f"{self.work_dir}/models")

    @property
    def report_dir(self) -> str:
        return f"{self.work_dir}/reports"

    @property
    def scores_path(self) -> str:
        return held_out_scores_path(self.report_dir, _DATASET)

    @property
    def attributions_path(self) -> str:
        return f"{self.report_dir}/{_DATASET}_attributions"

    def run(self, stages: Sequence[str] = STAGES, force: bool = False) -> DataFrame:
        """Run the given stages in pipeline order, reusing completed ones unless ``force`` is set.

        Returns one row per stage with a ``reused`` flag and its input and output row counts.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; expected some of {', '.join(STAGES)}."
            )
        results, input_run_id = [], self._raw_listing()
        for stage_idx, stage in enumerate(STAGES):
            checkpoint = self._valid_receipt(stage, input_run_id)
            if stage in stages:
                if input_run_id is None:
                    upstream = STAGES[stage_idx - 1]
                    raise FileNotFoundError(
                        f"Stage {stage!r} needs a finished {upstream!r} in {self.work_dir}."
                    )
                reused = checkpoint is not None and not force
                checkpoint = (
                    checkpoint if reused else self._run_stage(stage, input_run_id)
                )
                results.append((stage, reused, checkpoint.rows_in, checkpoint.rows_out))
            input_run_id = checkpoint.run_id if checkpoint else None
        return create_local_dataframe(self.spark, results, _STAGE_RESULT_SCHEMA)

    def _run_stage(self, stage: str, input_run_id: str) -> Row:
        runners = {
            "features": self._build_features,
            "model": self._train,
            "explain": self._explain,
        }
        invalidate_table(self.spark, self._receipt_path(stage), _CHECKPOINT_SCHEMA)
        rows_in, rows_out = runners[stage]()
        inputs = self._inputs(stage, input_run_id)
        checkpoint = Row(
            run_id=uuid.uuid4().hex, inputs=inputs, rows_in=rows_in, rows_out=rows_out
        )
        write_table(
            create_local_dataframe(self.spark, [checkpoint], _CHECKPOINT_SCHEMA),
            self._receipt_path(stage),
        )
        return checkpoint

    def _build_features(self) -> tuple[int, int]:
        report = prepare_purchases(
            self.spark, self.raw_dir, self.processed.root, multiline=self.multiline
        )
        return report.rows_read, report.rows_kept

    def _train(self) -> tuple[int, int]:
        counts = train_models(
            _DATASET, self.processed, self.models, self.report_dir, self.settings
        ).comparison.first()
        scores_df = self.spark.read.parquet(self.scores_path).filter(
            f"model_name = '{TREES}'"
        )
        return counts.train_rows + counts.test_rows, scores_df.count()

    def _explain(self) -> tuple[int, int]:
        _, test_df = train_test_split(
            materialize(self.processed.read(_DATASET)), seed=self.settings.seed
        )
        explained_df = self.models.deployed(_DATASET).explain(test_df)
        attributions_df = explained_df.select(
            ROW_ID, LABEL, "score", "margin", "base_value", "attributions"
        )
        return (
            test_df.count(),
            write_table(attributions_df, self.attributions_path).count(),
        )

    def _valid_receipt(self, stage: str, input_run_id: str | None) -> Row | None:
        output_paths = {
            "features": [self.processed.path(_DATASET)],
            "model": [self.scores_path, *self.models.deployed_paths(_DATASET)],
            "explain": [self.attributions_path],
        }
        if not all(
            files.is_write_complete(self.spark, path) for path in output_paths[stage]
        ):
            return None
        checkpoint = read_single_row(
            self.spark, self._receipt_path(stage), _CHECKPOINT_SCHEMA
        )
        is_valid = checkpoint and (
            input_run_id == _ARCHIVED
            or checkpoint.inputs == self._inputs(stage, input_run_id)
        )
        return checkpoint if is_valid else None

    def _inputs(self, stage: str, input_run_id: str | None) -> str:
        return repr(
            (input_run_id, self.multiline if stage == "features" else self.settings)
        )

    def _raw_listing(self) -> str:
        paths = [
            RawFolder(self.spark, self.raw_dir).path(dataset)
            for dataset in ("purchases", "ranges")
        ]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return (
            files.listing_digest(self.spark, existing_paths)
            if existing_paths
            else _ARCHIVED
        )

    def _receipt_path(self, stage: str) -> str:
        return f"{self.work_dir}/receipts/{stage}"
