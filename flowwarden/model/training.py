"""Train the classifier as one Spark ML pipeline: label indexing, feature assembly, scaling and random forest."""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, to_date

from flowwarden.functions.traffic import class_name
from flowwarden.model.classifier import FlowClassifier
from flowwarden.operators.normalize import feature_columns, has_infinite_feature
from flowwarden.operators.skew import with_row_number
from flowwarden.schema import CLASSES, FEATURES
from flowwarden.settings import DEFAULTS
from flowwarden.workspace import cached

HOLD_OUT_EVERY = 5
_SEED = 1883
# Training rescans a task's rows for every node group: 0.8 kB per row, or 2 kB with node IDs cached for every tree.
# Caching is faster and gives the same model, so it is enabled while a task reads no more than a full uncached task.
_ROWS_PER_TASK = 100_000
_NODE_CACHE_FACTOR = 2.5


class ForestSize(NamedTuple):
    """Number of trees and maximum tree depth of a random forest."""

    trees: int = 100
    depth: int = 12


DEFAULT_SIZE = ForestSize()


class TrainTestSplit(NamedTuple):
    """Training flows and held-out test flows."""

    training: DataFrame
    held_out: DataFrame


class NoTrainingRowsError(ValueError):
    """Raised when there are no trainable flows."""


def filter_trainable_flows(labelled_flows: DataFrame) -> DataFrame:
    """Return the flows whose label exactly matches a known class and whose features are all finite."""
    return labelled_flows.filter(
        col("label").isin(*CLASSES) & ~has_infinite_feature(labelled_flows)
    )


def split_train_test(labelled_flows: DataFrame) -> TrainTestSplit:
    """Split the trainable flows into training and test sets, deterministically by ``record_id``."""
    flows = filter_trainable_flows(labelled_flows)
    is_held_out = col("record_id") % HOLD_OUT_EVERY == 0
    return TrainTestSplit(flows.filter(~is_held_out), flows.filter(is_held_out))


def split_train_test_by_last_day(labelled_flows: DataFrame) -> TrainTestSplit:
    """Split timestamped flows by date: train on the trainable flows of earlier days, test on the entire last day."""
    (last_day,) = labelled_flows.agg(to_date(F.max("ts"))).first()
    cutoff = lit(last_day).cast("timestamp_ntz")
    return TrainTestSplit(
        filter_trainable_flows(labelled_flows.filter(col("ts") < cutoff)),
        labelled_flows.filter(col("ts") >= cutoff),
    )


def compare_label_indices(labelled_flows: DataFrame) -> DataFrame:
    """Index labels by descending frequency, as training does, and compare them with the class dictionary."""
    counts = (
        labelled_flows.filter(col("label").isNotNull())
        .groupBy("label")
        .agg(count("*").alias("flow_count"))
    )
    return (
        with_row_number(counts, [], [desc("flow_count"), "label"], "label_id")
        .withColumn("label_id", (col("label_id") - 1).cast("int"))
        .withColumn("dictionary_name", class_name(col("label_id")))
        .withColumn("agrees", col("dictionary_name") == col("label"))
    )


def train_forests(
    flows: DataFrame,
    sizes: Sequence[ForestSize],
    *,
    class_order: Sequence[str] | None = None,
    partitions: int = DEFAULTS.training_partitions,
) -> list[FlowClassifier]:
    """Train one classifier per size on trainable flows, concurrently, fitting the preprocessing stages only once.

    Labels are indexed by descending frequency unless ``class_order`` is given. ``partitions`` is the minimum partition
    count; large inputs use more. Training is deterministic for the same flows and settings.
    """
    spark = flows.sparkSession
    row_count, has_one_class = flows.agg(
        count("*"), F.min("label") == F.max("label")
    ).first()
    if not row_count:
        raise NoTrainingRowsError("no labelled flow is usable for training")
    num_partitions = max(partitions, math.ceil(row_count / _ROWS_PER_TASK))
    cache_node_ids = row_count / num_partitions * _NODE_CACHE_FACTOR <= _ROWS_PER_TASK
    # Bootstrap samples are drawn per partition. Partitioning and sorting by id makes them independent of the file
    # layout and the machine, and reproducible when a lost partition is recomputed.
    examples = (
        flows.select("record_id", "label", *feature_columns(flows))
        .repartition(num_partitions, "record_id")
        .sortWithinPartitions("record_id")
    )
    with cached(examples), ThreadPoolExecutor() as pool:
        preprocessor = _build_preprocessing_pipeline(class_order, has_one_class).fit(
            examples
        )
        vectors = preprocessor.transform(examples).select("class_no", "scaled")
        forests = [_build_random_forest(size, cache_node_ids) for size in sizes]
        futures = [
            pool.submit(inheritable_thread_target(spark)(forest.fit), vectors)
            for forest in forests
        ]
        return [
            FlowClassifier(PipelineModel([*preprocessor.stages, future.result()]))
            for future in futures
        ]


def train(
    flows: DataFrame, size: ForestSize = DEFAULT_SIZE, **options
) -> FlowClassifier:
    """Train a single classifier on trainable flows. ``options`` are passed to ``train_forests``."""
    return train_forests(flows, [size], **options)[0]


def _build_preprocessing_pipeline(
    class_order: Sequence[str] | None, has_one_class: bool
) -> Pipeline:
    if class_order:
        indexer = StringIndexerModel.from_labels(
            list(class_order), inputCol="label", outputCol="class_no"
        )
    else:
        # A random forest needs two classes. With only one, the index reserved for unseen labels acts as the second.
        handle_invalid = "keep" if has_one_class else "error"
        indexer = StringIndexer(
            inputCol="label",
            outputCol="class_no",
            stringOrderType="frequencyDesc",
            handleInvalid=handle_invalid,
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled")
    scaler = StandardScaler(
        inputCol="unscaled", outputCol="scaled", withMean=False, withStd=True
    )
    return Pipeline(stages=[indexer, assembler, scaler])


def _build_random_forest(
    size: ForestSize, cache_node_ids: bool
) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="scaled",
        labelCol="class_no",
        numTrees=size.trees,
        maxDepth=size.depth,
        maxBins=32,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        cacheNodeIds=cache_node_ids,
        seed=_SEED,
    )
