"""Run all layers continuously on processing-time triggers."""

import math
import time
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwatch.session import FILE_OPEN_COST_CONF, default_setting
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.layers import GOLD_LAYERS, TIERS, build_layer_stage, run_layers
from tillwatch.streaming.progress import ProgressLog
from tillwatch.streaming.stage import Stage

TRIGGER_INTERVAL = timedelta(seconds=10)

# A running stream lists every load since it started, so restart it after this many triggers.
TRIGGERS_PER_START = 200

_POLL_INTERVAL_SECONDS = 0.1

_ProgressPredicate = Callable[[StreamingQueryProgress], bool]


class ContinuousRun:
    """Context manager that runs the four layers, each on its own processing-time trigger.

    Every commit is immediately visible through the catalog. A normal exit stops the queries and
    drains in-flight data through to gold. On an exception, the queries stop without draining and
    the next run resumes where they left off.
    """

    def __init__(
        self,
        events_df: DataFrame,
        warehouse: Warehouse,
        interval: timedelta = TRIGGER_INTERVAL,
    ):
        self.events = events_df
        self.warehouse = warehouse
        self.interval = interval
        self.stages: dict[str, Stage] = {}
        self.progress = ProgressLog(warehouse)
        self._running: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "ContinuousRun":
        self.warehouse.pin_state_rules()
        with ExitStack() as stack:
            stack.enter_context(
                default_setting(self.warehouse.spark, *FILE_OPEN_COST_CONF)
            )
            stack.enter_context(self.progress.listening())
            stack.callback(lambda: self._stop(*self._running))
            # A query triggers on startup, so starting tier by tier clears any backlog immediately.
            for tier in TIERS:
                for layer in tier:
                    self.stages[layer] = build_layer_stage(
                        layer, self.events, self.warehouse
                    )
                    self._running[layer] = self.stages[layer].start(self.interval)
                self._await(tier, lambda progress: True)
            self.warehouse.register_layers()
            self._shutdown = stack.pop_all()
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        with self._shutdown:
            if exc_value is None:
                queries = self._stop("bronze", "silver")
                # Flush closed windows now; after a restart, Spark needs new input to emit them.
                self._await(GOLD_LAYERS, lambda progress: progress.numInputRows == 0)
                queries += self._stop(*GOLD_LAYERS)
                self.progress.record(
                    [*queries, *run_layers(self.events, self.warehouse)]
                )

    def await_arrival(self, layer: str = "kpi") -> None:
        """Block until all files landed so far have been processed through the given layer's tier.

        For gold layers, also wait for the windows closed by those files to be written.
        """
        for tier in TIERS:
            self._await(tier, _started_after(datetime.now(UTC)))
            if layer in tier:
                break
        if layer in GOLD_LAYERS:
            # Windows are emitted one micro-batch after the batch that closes them.
            self._await(GOLD_LAYERS, _started_after(datetime.now(UTC)))

    def record_progress(self) -> None:
        """Flush micro-batch progress reports, which are otherwise buffered until the run ends."""
        self.progress.record()

    def _await(self, layers: Iterable[str], predicate: _ProgressPredicate) -> None:
        """Poll until each layer's latest progress meets ``predicate``; raise if any query stops."""
        for layer in layers:
            while (
                progress := self._running[layer].lastProgress
            ) is None or not predicate(progress):
                for query in self._running.values():
                    if not query.isActive:
                        raise query.exception() or RuntimeError(
                            f"{query.name} was stopped"
                        )
                time.sleep(_POLL_INTERVAL_SECONDS)

    def _stop(self, *layers: str) -> list[StreamingQuery]:
        queries = [self._running.pop(layer) for layer in layers]
        for query in queries:
            query.stop()
        return queries


def run_continuously(
    events_df: DataFrame,
    warehouse: Warehouse,
    interval: timedelta = TRIGGER_INTERVAL,
    duration_seconds: float = math.inf,
) -> DataFrame:
    """Run all layers for roughly ``duration_seconds`` and return the micro-batch progress log."""
    deadline = time.monotonic() + duration_seconds
    while True:
        with ContinuousRun(events_df, warehouse, interval) as run:
            restart_at = (
                time.monotonic() + TRIGGERS_PER_START * interval.total_seconds()
            )
            while time.monotonic() < min(restart_at, deadline):
                run.await_arrival()
                run.record_progress()
        if time.monotonic() >= deadline:
            return run.progress.read()


def _started_after(cutoff: datetime) -> _ProgressPredicate:
    return lambda progress: datetime.fromisoformat(progress.timestamp) >= cutoff
