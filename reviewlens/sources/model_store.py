"""Versioned storage for each dataset's trained models.

A version contains ``manifest.json`` (stop words, scaler, vocabulary names, row counts), the Parquet
tables ``terms``, ``weights`` and ``trees``, and any extra tables saved with them, such as the split.
It becomes visible to readers only after it has been fully written.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewlens.errors import InvalidInputError, MissingInputError
from reviewlens.models.classifiers import (
    Classifier,
    Forest,
    LinearClassifier,
    ModelSuite,
    Suites,
)
from reviewlens.models.features import FeatureSpace, Scaler, Vocabulary
from reviewlens.session import run_concurrently
from reviewlens.sources.small_tables import collect_small, create_local_dataframe
from reviewlens.sources.storage import Folder
from reviewlens.sources.versions import VersionedOutput

MANIFEST_FILE = "manifest.json"
NODE_FIELDS = ("feature", "cut", "left", "right", "vote")
SCHEMAS = {
    "terms": "block string, term string, idf double",
    "weights": "model string, blocks array<string>, influence array<double>, "
    "coefficients array<array<double>>, intercepts array<double>",
    "trees": "model string, root bigint, feature array<int>, cut array<double>, left array<int>, "
    "right array<int>, vote array<double>",
}


@dataclass(frozen=True)
class ModelStore:
    folder: Folder

    def versions(self, dataset: str) -> VersionedOutput:
        return VersionedOutput(self.folder.for_dataset(dataset))

    def current(self) -> dict[str, Folder]:
        """Return the latest published version of each dataset that has one."""
        latest_versions = {
            dataset: self.versions(dataset).current()
            for dataset in self.folder.datasets()
        }
        return {
            dataset: version for dataset, version in latest_versions.items() if version
        }

    def require_current(self, dataset: str | None = None) -> dict[str, Folder]:
        """Return the latest published version of one dataset or of all datasets. Raise if there are none."""
        versions = (
            self.current()
            if dataset is None
            else {dataset: self.versions(dataset).require_current()}
        )
        if not versions:
            raise MissingInputError(
                f"no models have been published in {self.folder.path}; train them first"
            )
        return versions

    def publish(
        self,
        suites: Suites,
        notes: Mapping[str, str] | None = None,
        **tables: DataFrame,
    ) -> dict[str, Folder]:
        """Publish each suite as its dataset's next version, with that dataset's note and rows from ``tables``."""

        def publish_dataset(dataset: str) -> Folder:
            dataset_tables = {
                name: df.filter(col("dataset") == dataset)
                for name, df in tables.items()
            }
            with self.versions(dataset).publish(
                notes[dataset] if notes else ""
            ) as version:
                _save_suite(version, suites[dataset], dataset_tables)
            return version

        return dict(
            zip(
                suites,
                run_concurrently(
                    self.folder.spark,
                    [partial(publish_dataset, name) for name in suites],
                ),
            )
        )


def load_suites(versions: Mapping[str, Folder]) -> Suites:
    """Load each dataset's model suite from the given version. Raise if an artifact is missing or incomplete."""
    return {dataset: _load_suite(version) for dataset, version in versions.items()}


def read_saved_table(versions: Mapping[str, Folder], name: str) -> DataFrame:
    """Read a table saved with the models, unioned across one or more versions."""
    return reduce(
        DataFrame.unionByName,
        ((version / name).read_table() for version in versions.values()),
    )


def _save_suite(
    version: Folder, suite: ModelSuite, extra_tables: Mapping[str, DataFrame]
) -> None:
    features = suite.features
    scaler = suite.features.scaler
    rows_by_table = {
        "terms": [
            (block, term, idf)
            for block, vocabulary in features.vocabularies.items()
            for term, idf in zip(vocabulary.terms.to_pylist(), vocabulary.idf)
        ],
        "weights": [
            _to_weights_row(name, model) for name, model in suite.classifiers.items()
        ],
        "trees": [
            row
            for name, model in suite.classifiers.items()
            for row in _to_tree_rows(name, model)
        ],
    }
    dfs = {
        name: create_local_dataframe(version.spark, rows_by_table[name], SCHEMAS[name])
        for name in SCHEMAS
    } | dict(extra_tables)
    run_concurrently(
        version.spark,
        [partial((version / name).write_table, df) for name, df in dfs.items()],
    )
    manifest = {
        "rows": {name: len(rows) for name, rows in rows_by_table.items()},
        "vocabularies": list(features.vocabularies),
        "stop_words": list(features.stop_words),
        "scaler": scaler
        and {"means": scaler.means.tolist(), "scales": scaler.scales.tolist()},
    }
    version.write_text(MANIFEST_FILE, json.dumps(manifest))


def _to_weights_row(name: str, model: Classifier) -> tuple:
    linear_params = (
        (list(model.coefficients), model.intercepts)
        if isinstance(model, LinearClassifier)
        else (None, None)
    )
    return (name, model.blocks, model.influence, *linear_params)


def _to_tree_rows(name: str, model: Classifier) -> list[tuple]:
    if not isinstance(model, Forest):
        return []
    fields = (np.split(getattr(model, field), model.roots[1:]) for field in NODE_FIELDS)
    return [(name, *tree) for tree in zip(model.roots, *fields)]


def _load_suite(version: Folder) -> ModelSuite:
    manifest = json.loads(version.read_text(MANIFEST_FILE))

    def collect_table(name: str) -> pa.Table:
        table = collect_small(
            (version / name).read_table(SCHEMAS[name]),
            name,
            limit=manifest["rows"][name],
        )
        if table.num_rows < manifest["rows"][name]:
            raise InvalidInputError(
                f"{version.path} is incomplete: some of its {name} are missing"
            )
        return table

    terms, weights, trees = run_concurrently(
        version.spark, [partial(collect_table, name) for name in SCHEMAS]
    )
    vocabularies = {
        block: Vocabulary.from_table(terms.filter(pc.field("block") == block))
        for block in manifest["vocabularies"]
    }
    scaler = manifest["scaler"] and Scaler(
        **{name: np.array(values) for name, values in manifest["scaler"].items()}
    )
    classifiers = {
        row["model"]: _classifier_from_row(row, trees) for row in weights.to_pylist()
    }
    return ModelSuite(
        FeatureSpace(manifest["stop_words"], vocabularies, scaler), classifiers
    )


def _classifier_from_row(row: dict, trees: pa.Table) -> Classifier:
    blocks = tuple(row["blocks"])
    influence = np.array(row["influence"])
    if row["intercepts"] is not None:
        return LinearClassifier(
            blocks,
            influence,
            np.array(row["coefficients"]),
            np.array(row["intercepts"]),
        )
    model_trees = trees.filter(pc.field("model") == row["model"]).sort_by("root")
    node_arrays = (
        model_trees[field].combine_chunks().flatten().to_numpy()
        for field in NODE_FIELDS
    )
    return Forest(blocks, influence, model_trees["root"].to_numpy(), *node_arrays)
