"""Model storage, written by training and read by scoring, explanation and reporting."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskloom.models.risk_model import RiskModel
from riskloom.models.trees import TreeModel
from riskloom.schemas import TREE_SCHEMA
from riskloom.sources import files
from riskloom.sources.tables import (
    create_local_dataframe,
    read_single_row,
    read_table,
    table_path,
    invalidate_table,
    write_table,
)
from riskloom.workspace import run_in_parallel

DEPLOYED_TABLES = ("model_inputs", "model_nodes")

_SELECTED_MODEL_SCHEMA = {"model_name": "string"}


@dataclass(frozen=True)
class ModelFolder:
    """Stores each dataset's candidate models, and its deployed tree model in ``DEPLOYED_TABLES``."""

    spark: SparkSession
    root: str

    def save(
        self, dataset: str, models: Mapping[str, RiskModel], selected: str
    ) -> None:
        """Save all candidate models. The selection is invalidated first and written last, as a commit marker."""
        invalidate_table(self.spark, self._choice_path(dataset), _SELECTED_MODEL_SCHEMA)
        save_tasks = [
            partial(model.save, self.spark, f"{self.root}/{dataset}/{name}")
            for name, model in models.items()
        ]
        run_in_parallel(self.spark, save_tasks)
        write_table(
            create_local_dataframe(self.spark, [(selected,)], _SELECTED_MODEL_SCHEMA),
            self._choice_path(dataset),
        )

    def selected(self, dataset: str) -> str:
        """Return the name of the model selected in the dataset's experiment."""
        selection = read_single_row(
            self.spark, self._choice_path(dataset), _SELECTED_MODEL_SCHEMA
        )
        if selection is None:
            raise FileNotFoundError(
                f"There is no complete save of {dataset} models in {self.root}."
            )
        return selection.model_name

    def load(self, dataset: str, name: str | None = None) -> RiskModel:
        """Load a candidate from a completed save, defaulting to the selected model."""
        selected = self.selected(dataset)
        return RiskModel.load(self.spark, f"{self.root}/{dataset}/{name or selected}")

    def deploy(self, dataset: str, model: TreeModel) -> None:
        """Deploy ``model`` for this dataset, leaving other datasets unchanged.

        The old trees are invalidated first, so an interrupted deployment cannot pair them with the new encoder.
        """
        encoder_path, nodes_path = self.deployed_paths(dataset)
        invalidate_table(self.spark, nodes_path, TREE_SCHEMA)
        model.encoder.save(self.spark, encoder_path)
        write_table(model.node_table(self.spark).coalesce(1), nodes_path)

    def deployed(self, dataset: str) -> TreeModel:
        """Load the dataset's deployed model."""
        if not all(
            files.exists(self.spark, table_path(self.root, name))
            for name in DEPLOYED_TABLES
        ):
            raise FileNotFoundError(f"There are no deployed models in {self.root}.")
        tables = (read_table(self.spark, self.root, name) for name in DEPLOYED_TABLES)
        return TreeModel.from_tables(
            *(table.filter(F.col("model_name") == dataset) for table in tables)
        )

    def deployed_paths(self, dataset: str) -> list[str]:
        """Return the partition paths that :meth:`deploy` writes for a dataset."""
        return [
            f"{table_path(self.root, name)}/model_name={dataset}"
            for name in DEPLOYED_TABLES
        ]

    def _choice_path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}/choice"
