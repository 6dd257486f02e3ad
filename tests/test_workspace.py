"""Tests for the disk usage of intermediate results in iterative jobs."""

import time
from pathlib import Path

from flowwarden.workspace import step_store


def test_step_store_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with step_store(spark) as materialize:
        materialized_df = materialize(spark.range(1000).repartition(3, "id"))
        deadline = time.monotonic() + 5
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not list_shuffle_files() - files_before
        assert materialized_df.count() == 1000
