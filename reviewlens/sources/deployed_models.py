"""Load deployed models from the ``saved_models``, ``saved_terms`` and ``saved_trees`` tables."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from reviewlens.errors import SizeLimitError
from reviewlens.functions.behavior import BEHAVIOR_FEATURES
from reviewlens.models.classifiers import (
    HYBRID_FOREST,
    LEAF,
    LOGISTIC_REGRESSION,
    Forest,
    LinearClassifier,
    ModelSuite,
    Suites,
    safe_divide,
)
from reviewlens.models.features import HYBRID, WORDS, FeatureSpace, Scaler, Vocabulary
from reviewlens.models.sparse import flatten
from reviewlens.session import run_concurrently
from reviewlens.sources.model_store import ModelStore, load_suites
from reviewlens.sources.small_tables import collect_small
from reviewlens.sources.storage import Folder
from reviewlens.sources.tables import (
    SAVED_MODELS,
    SAVED_TERMS,
    SAVED_TREES,
    read_stop_words,
)

MAX_TERMS = 2_000_000
MAX_TREE_NODES = 10_000_000


def load_deployed_models(
    spark: SparkSession, data_dir: str, with_forests: bool = True
) -> Suites:
    """Load each dataset's linear text model and, if it has saved trees, its hybrid forest.

    Raises an error if a table is missing. Trees are not read when ``with_forests`` is False.
    """
    stop_words, models, terms, trees = run_concurrently(
        spark,
        [
            lambda: read_stop_words(spark, data_dir),
            lambda: collect_small(SAVED_MODELS.read(spark, data_dir), "saved models"),
            lambda: collect_small(
                SAVED_TERMS.read(spark, data_dir), "saved terms", MAX_TERMS
            ),
            lambda: _collect_trees(spark, data_dir) if with_forests else None,
        ],
    )
    return {
        model["dataset"]: _build_suite(model, stop_words, terms, trees)
        for model in models.to_pylist()
    }


def load_screening_models(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> Suites:
    """Load the trained models published to ``models_dir`` if provided, otherwise the deployed models."""
    if models_dir is None:
        return load_deployed_models(spark, data_dir)
    return load_suites(ModelStore(Folder(spark, str(models_dir))).require_current())


def _collect_trees(spark: SparkSession, data_dir: str) -> pa.Table:
    trees = SAVED_TREES.read(spark, data_dir)
    if (trees.agg(F.sum(size("nodes.cut"))).first()[0] or 0) > MAX_TREE_NODES:
        raise SizeLimitError(f"more than {MAX_TREE_NODES} saved tree nodes")
    return collect_small(trees, "saved trees")


def _build_suite(
    model: dict, stop_words: list[str], terms: pa.Table, trees: pa.Table | None
) -> ModelSuite:
    dataset_filter = pc.field("dataset") == model["dataset"]
    terms = terms.filter(dataset_filter).sort_by("term")
    vocabulary = Vocabulary.from_table(terms)
    scaler = Scaler.by_name(
        model["behavior_names"], model["behavior_means"], model["behavior_scales"]
    )
    coefficients = terms["coefficient"].to_numpy()
    classifiers = {
        LOGISTIC_REGRESSION: LinearClassifier(
            (WORDS,),
            np.abs(coefficients),
            np.array([coefficients]),
            np.array([model["intercept"]]),
        )
    }
    if trees and (dataset_trees := trees.filter(dataset_filter)):
        nodes = dataset_trees.sort_by("tree_id")["nodes"].combine_chunks()
        classifiers[HYBRID_FOREST] = _build_forest(
            nodes, vocabulary, terms["importance"].to_numpy()
        )
    return ModelSuite(
        FeatureSpace(stop_words, {WORDS: vocabulary}, scaler), classifiers
    )


def _build_forest(
    trees: pa.ListArray, vocabulary: Vocabulary, importance: np.ndarray
) -> Forest:
    tree_index, nodes = flatten(trees)
    roots = np.searchsorted(tree_index, np.arange(len(trees)))

    def get_field(name: str) -> np.ndarray:
        return nodes.field(name).fill_null(0).to_numpy()

    kind = nodes.field("kind").to_numpy(zero_copy_only=False)
    term_index = vocabulary.index_of(nodes.field("feature"))
    behavior_index = (
        pc.index_in(nodes.field("feature"), pa.array(BEHAVIOR_FEATURES))
        .fill_null(0)
        .to_numpy()
    )
    feature_index = np.where(
        kind == "term", term_index.clip(min=0), len(vocabulary.idf) + behavior_index
    )
    # An out-of-vocabulary term has weight 0 in every review, so all reviews follow the same branch.
    oov_threshold = np.where(get_field("cut") >= 0, np.inf, -np.inf)
    return Forest(
        blocks=HYBRID,
        influence=importance,
        roots=roots,
        feature=np.where(kind == "leaf", LEAF, feature_index),
        cut=np.where(
            (kind == "term") & (term_index < 0), oov_threshold, get_field("cut")
        ),
        left=roots[tree_index] + get_field("left_node"),
        right=roots[tree_index] + get_field("right_node"),
        vote=safe_divide(
            get_field("deceptive_weight"),
            get_field("genuine_weight") + get_field("deceptive_weight"),
        ),
    )
