"""Tests for classifier training and the detection jobs that use the trained model."""

import math
from dataclasses import replace
from itertools import product

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import desc

from flowwarden.model import training
from flowwarden.plans import detection, replays, sql
from flowwarden.schema import ALERT_SCHEMA, BENIGN, CLASSES
from flowwarden.settings import Settings, Thresholds
from flowwarden.sources.alert_table import open_alert_table, with_embedded_database
from flowwarden.sources.tables import read_table
from flowwarden.sources.versioned_table import VersionedTable
from tests.support import (
    ATTACKER,
    DEVICE,
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    make_input_df,
    write_table,
    write_tables,
)

TINY_FOREST = training.ForestSize(trees=3, depth=3)


@pytest.fixture(scope="module")
def split(spark, sample_dir) -> training.TrainTestSplit:
    return training.split_train_test(read_table(spark, sample_dir, "labeled_flows"))


@pytest.fixture(scope="module")
def compact(spark, split, tmp_path_factory) -> Settings:
    """Return settings pointing to a small, fast model, for tests that do not depend on its accuracy."""
    model_path = str(tmp_path_factory.mktemp("compact") / "model")
    training.train(split.training, training.ForestSize(trees=10)).save(
        spark, model_path
    )
    return Settings(model_path=model_path)


def make_labeled_flows_df(spark, *labels: str):
    return make_input_df(
        spark,
        "labeled_flows",
        [{"record_id": index, "label": label} for index, label in enumerate(labels)],
    )


def read_timed_flows(data_dir: str) -> list[dict]:
    return run_sql(
        data_dir, 'SELECT * REPLACE (ts AS "timestamp") FROM {{timed_flows}}'
    ).to_pylist()


def test_training_rejects_empty_input_but_accepts_single_class(spark):
    with pytest.raises(training.NoTrainingRowsError):
        training.train(make_labeled_flows_df(spark))
    flows_df = make_labeled_flows_df(spark, "Bot", "Bot", "Bot")
    assert (
        collect_rows(
            training.train(flows_df, TINY_FOREST).classify(flows_df),
            "attack_name",
            "confidence",
        )
        == [("Bot", 1.0)] * 3
    )


def test_model_is_independent_of_partitioning_and_row_order(split):
    input_dfs = split.training, split.training.repartition(5).sortWithinPartitions(
        desc("dst_port")
    )
    first, second = (
        training.train(df, TINY_FOREST).forest.toDebugString.partition("\n")[2]
        for df in input_dfs
    )
    assert first == second


def test_model_is_independent_of_default_parallelism(split, monkeypatch):
    forests = set()
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forests.add(
            training.train(split.training, TINY_FOREST).forest.toDebugString.partition(
                "\n"
            )[2]
        )
    assert len(forests) == 1


def test_replay_writes_alerts_to_configured_database(
    spark, awkward_dir, compact, tmp_path
):
    db_settings = with_embedded_database(spark, Settings(state_dir=str(tmp_path)))
    alerts_df = replays.live_detection_stream(
        spark, awkward_dir, replace(compact, replay_db_url=db_settings.db_url)
    )
    assert 0 < alerts_df.count() <= open_alert_table(spark, db_settings).read().count()


def test_backfill_overwrites_only_days_in_input(spark, compact, tmp_path):
    def run_backfill(days: list[int], dos_pkts: int) -> None:
        flow = {"src_ip": ATTACKER, "dst_ip": DEVICE}
        flows = [
            flow
            | {"timestamp": str(at(days=day)), "tot_fwd_pkts": 1000 + day + len(days)}
            for day in days
        ]
        data_dir = write_tables(
            tmp_path / str(dos_pkts),
            flows=flows,
            device_settings=[{"device_ip": DEVICE}],
        )
        thresholds = Thresholds(dos_pkts=dos_pkts, hb_votes=9)
        detection.detection_backfill(
            spark,
            data_dir,
            replace(compact, output_dir=str(tmp_path), thresholds=thresholds),
        )

    run_backfill([0, 1, 2], dos_pkts=1000)
    run_backfill([1, 2], dos_pkts=1004)
    alerts_table = VersionedTable(
        spark, str(tmp_path / "backfilled_alerts"), ALERT_SCHEMA, "window_start"
    )
    assert_same_rows(
        collect_rows(alerts_table.read(), "window_start", "pkt_count"),
        [(at(0), 1003), (at(days=2), 1004)],
    )


@pytest.mark.parametrize(("row_count", "tasks"), [(20, 2), (90, 5)])
def test_training_partition_count_scales_with_row_count(
    spark, monkeypatch, row_count, tasks
):
    original_cached = training.cached
    partition_counts = []

    def record_partition_count(examples_df):
        partition_counts.append(examples_df.rdd.getNumPartitions())
        return original_cached(examples_df)

    monkeypatch.setattr(training, "cached", record_partition_count)
    monkeypatch.setattr(training, "_ROWS_PER_TASK", 20)
    training.train(
        make_labeled_flows_df(spark, *[BENIGN, CLASSES[-1]] * (row_count // 2)),
        TINY_FOREST,
        partitions=2,
    )
    assert partition_counts == [tasks]


def test_model_is_independent_of_node_id_caching(split, monkeypatch):
    size = training.ForestSize(trees=3, depth=6)
    forest_with_cache = training.train(split.training, size, partitions=2).forest
    monkeypatch.setattr(training, "_ROWS_PER_TASK", split.training.count())
    forest_without_cache = training.train(split.training, size, partitions=2).forest
    assert (
        forest_with_cache.getCacheNodeIds(),
        forest_without_cache.getCacheNodeIds(),
    ) == (True, False)
    assert (
        forest_without_cache.toDebugString.splitlines()[1:]
        == forest_with_cache.toDebugString.splitlines()[1:]
    )
