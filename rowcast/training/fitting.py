"""Fit a single model with Spark ML, or from packed row blocks for large datasets."""

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.execution import BlockCache, cached
from rowcast.functions.measures import TIE_TOLERANCE
from rowcast.functions.vectors import feature_vector
from rowcast.model import (
    FAMILIES,
    FOREST,
    LOGISTIC,
    TREE,
    Model,
    Scaling,
    Trees,
    Weights,
)
from rowcast.operators.scaling import fit_scaling
from rowcast.operators.splits import DEFAULT_SEED
from rowcast.sources import staging
from rowcast.spec import FeatureSpec
from rowcast.training.binned_trees import Growth, grow_trees
from rowcast.training.newton import MAX_WEIGHTS, fit_weights
from rowcast.training.packed_rows import PackedRows
from rowcast.training.spark_ml import export_classifier

type Params = Mapping[str, float]

DEFAULT_ROWS_PER_PARTITION = 75_000

LARGE_FIT_SETTING = "spark.rowcast.fit.largeRows"

_DEFAULT_LARGE_ROWS = 500_000
_TREE_SETTINGS = {"numTrees", "maxDepth", "minInstancesPerNode"}
_LOGISTIC_SETTINGS = {"regParam", "elasticNetParam", "maxIter"}


class NoTrainableRowsError(ValueError):
    """Raised when no training rows remain after cleaning, the holdout split or the fold split."""


@contextmanager
def held_for_fitting(
    rows: DataFrame,
    spec: FeatureSpec,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
    *,
    stored: bool = False,
) -> Iterator[DataFrame]:
    """Cache trainable rows in balanced, deterministically sorted partitions for iterative fitting.

    Spark ML draws bootstrap samples and candidate thresholds by position within a partition. Here
    positions depend only on the data, so sampling is reproducible across clusters and after a lost
    partition is recomputed. Sorting by the features also sends adjacent rows down the same tree
    path, which is faster. Each column is cached in its smallest lossless type.

    A fit uses at most one task per `rows_per_partition` rows. The yielded DataFrame is valid only
    inside the `with` block. Set `stored` to skip staging rows already stored as a clean table.
    """
    if rows_per_partition < 1:
        raise ValueError(
            f"a partition needs at least one row, got {rows_per_partition}"
        )
    with staging.scratch(rows.sparkSession, "clean-rows") as scratch:
        # Stage to storage before counting: caching one split of a compact file takes gigabytes.
        staged_df = rows if stored else scratch.table(rows)
        n_rows, types = _count_and_narrow_types(staged_df, spec)
        if n_rows == 0:
            raise NoTrainableRowsError(
                "no row has finite features and a class as its label"
            )
        downcast_df = staged_df.withColumns(
            {name: F.col(name).cast(types[name]) for name in types}
        )
        partitioned_df = downcast_df.repartition(
            math.ceil(n_rows / rows_per_partition), spec.key
        )
        with cached(
            partitioned_df.sortWithinPartitions(*spec.feature_columns, spec.key)
        ) as cached_df:
            cached_df.count()
            yield cached_df.withColumns(
                {name: F.col(name).cast("double") for name in types}
            )


def _count_and_narrow_types(
    rows: DataFrame, spec: FeatureSpec
) -> tuple[int, dict[str, str]]:
    """Return the row count and a target type for each double column that downcasts losslessly."""
    double_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "double" and name in spec.known_columns
    ]
    size_exprs = (
        f"max(CASE WHEN abs(`{name}`) < 128 AND rint(`{name}`) = `{name}` THEN 1 "
        f"WHEN double(float(`{name}`)) = `{name}` THEN 4 ELSE 8 END)"
        for name in double_columns
    )
    n_rows, *byte_sizes = rows.selectExpr("count(*)", *size_exprs).first()
    types = {1: "tinyint", 4: "float"}
    return n_rows, {
        name: types[size]
        for name, size in zip(double_columns, byte_sizes)
        if size in types
    }


def make_classifier(
    family: str, params: Params, seed: int = DEFAULT_SEED
) -> Classifier:
    """Build the Spark ML estimator for a model family, with estimator `params` such as `maxDepth`."""
    if family == LOGISTIC:
        return LogisticRegression(**{"family": "multinomial", "maxIter": 50, **params})
    # A minimum information gain prevents splits on floating-point noise.
    tree_defaults = {"seed": seed, "minInfoGain": TIE_TOLERANCE}
    if family == FOREST:
        return RandomForestClassifier(
            **{**tree_defaults, "cacheNodeIds": True, **params}
        )
    if family == TREE:
        return DecisionTreeClassifier(**{**tree_defaults, **params})
    raise ValueError(
        f"unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
    )


def labelled_vectors(rows: DataFrame, spec: FeatureSpec, scaling: Scaling) -> DataFrame:
    """Convert trainable rows to Spark ML's `label` and `features` columns.

    The label metadata declares the class count, so the model includes rare classes even if they
    are missing from the sample.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": spec.n_classes}}
    return rows.select(
        F.col("label").cast("double").alias("label", metadata=label_metadata),
        array_to_vector(feature_vector(spec, scaling)).alias("features"),
    )


def fit_model(
    rows: DataFrame,
    spec: FeatureSpec,
    family: str,
    params: Params,
    seed: int = DEFAULT_SEED,
    scaling: Scaling | None = None,
    cache: BlockCache | None = None,
    *,
    without_fold: int | None = None,
) -> Model:
    """Fit a classifier on trainable rows, which should come from `held_for_fitting`.

    Scaling is fitted on the same rows unless provided; `{}` leaves the features unscaled. Rows
    whose `fold` equals `without_fold` are excluded from fitting both the scaling and the classifier.

    When the row count exceeds the session's `spark.rowcast.fit.largeRows`, `binned_trees` fits the
    trees (same rules, different random samples) and `newton` fits the logistic weights. Fits with
    params that only Spark ML supports use Spark ML at any size. Large fits that share a `cache`
    pack the same rows only once.
    """
    classifier = make_classifier(family, params, seed)
    with BlockCache() as fallback_cache:
        part = PackedRows(rows, spec, cache or fallback_cache, without_fold)
        if scaling is None:
            scaling = fit_scaling(part.rows, spec)
        if is_large_dataset(part) and supports_block_fitting(family, params, spec):
            fitted = _fit_in_blocks(part, scaling, classifier)
        else:
            vectors = labelled_vectors(part.rows, spec, scaling)
            fitted = export_classifier(rows.sparkSession, classifier.fit(vectors))
    return Model(spec, family, json.dumps(dict(params)), scaling, fitted)


def is_large_dataset(part: PackedRows) -> bool:
    """Return whether the row count exceeds the threshold for block-based processing."""
    threshold = part.source.sparkSession.conf.get(
        LARGE_FIT_SETTING, str(_DEFAULT_LARGE_ROWS)
    )
    return part.n_rows > int(threshold)


def supports_block_fitting(family: str, params: Params, spec: FeatureSpec) -> bool:
    """Return whether a model with these params can be fitted without Spark ML."""
    if family != LOGISTIC:
        return params.keys() <= _TREE_SETTINGS
    n_weights = (len(spec.feature_columns) + 1) * spec.n_classes
    return params.keys() <= _LOGISTIC_SETTINGS and n_weights <= MAX_WEIGHTS


def _fit_in_blocks(
    packed: PackedRows, scaling: Scaling, classifier: Classifier
) -> Weights | Trees:
    if isinstance(classifier, LogisticRegression):
        penalty = classifier.getRegParam(), classifier.getElasticNetParam()
        return fit_weights(packed, scaling, *penalty, classifier.getMaxIter())
    return grow_trees(packed, scaling, _get_growth_params(classifier, packed.spec))


def _get_growth_params(classifier: Classifier, spec: FeatureSpec) -> Growth:
    """Return the estimator's tree params. Features are subsampled per node only with multiple trees."""
    is_forest = isinstance(classifier, RandomForestClassifier)
    n_trees = classifier.getNumTrees() if is_forest else 1
    n_features = len(spec.feature_columns)
    return Growth(
        n_trees=n_trees,
        n_choices=math.ceil(math.sqrt(n_features)) if n_trees > 1 else n_features,
        bootstrap=is_forest,
        max_depth=classifier.getMaxDepth(),
        min_rows_per_child=classifier.getMinInstancesPerNode(),
        seed=classifier.getSeed(),
    )
