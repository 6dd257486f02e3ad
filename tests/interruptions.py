"""Test helper for interrupting and restarting a replay."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from flowwarden.streaming.replay import Replay


def run_with_restart(run: Callable[[], DataFrame]) -> DataFrame:
    """Interrupt a replay after one batch, restart it and return the result. Assert no batch is delivered twice."""
    original_deliver = Replay.deliver
    delivered_batches = []
    pending_errors = [InterruptedError()]

    def deliver_or_interrupt(replay: Replay, files: str, batch_number: int) -> None:
        if delivered_batches and pending_errors:
            raise pending_errors.pop()
        original_deliver(replay, files, batch_number)
        delivered_batches.append(batch_number)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Replay, "deliver", deliver_or_interrupt)
        with pytest.raises(InterruptedError):
            run()
        result = run()
    assert len(delivered_batches) == len(set(delivered_batches)) > 1
    return result
