"""Alerts for cases whose next run is overdue, from the log of runs read as a stream.

Each case keeps its runs and a timer for the deadline of its last one.  So an
alert needs no further run: the timer raises it, also when the stream was down
at that moment.  Rows may arrive in any order; a late run corrects or withdraws
the alerts that it disproves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tessera.streaming.common import latest_per_key, read_epochs, write_epoch

ALERT_SCHEMA = "case_id string, last_at timestamp_ntz, due_at timestamp_ntz, resumed_at timestamp_ntz, state string"
#: Keeps timers and state; Spark's default store has no timers.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HOUR = 3_600_000_000
#: Runs are stored by spans of 30 days, so that a new one touches few others.
SPAN = 30 * 24 * HOUR
RUN = np.dtype([("at", "<i8"), ("hours", "<i4")])


def merged_runs(*parts: np.ndarray) -> np.ndarray:
    """Runs in order, each once, with the smallest interval that any of its rows has (0: none)."""
    rows = np.concatenate(parts)
    rows["hours"][rows["hours"] <= 0] = np.iinfo("<i4").max
    rows = rows[np.lexsort((rows["hours"], rows["at"]))]
    rows = rows[np.r_[True, rows["at"][1:] != rows["at"][:-1]]] if len(rows) else rows
    rows["hours"][rows["hours"] == np.iinfo("<i4").max] = 0
    return rows


def gaps(runs: np.ndarray, followed: int | None) -> dict[int, tuple[int, int | None]]:
    """``{last: (due, resumed)}`` of runs with a late successor, and of the last one if none follows it.

    ``followed`` is the time of the next run after these.
    """
    if not len(runs):
        return {}
    due = runs["at"] + runs["hours"].astype("i8") * HOUR * 3 // 2
    after = np.append(runs["at"][1:], np.iinfo("i8").max if followed is None else followed)
    late = np.flatnonzero((runs["hours"] > 0) & (after > due))
    return {int(runs["at"][i]): (int(due[i]), None if followed is None and i == len(runs) - 1 else int(after[i])) for i in late}


class OverdueCases(StatefulProcessor):
    """Emits what changes about a case's overdue runs: ``waiting`` until a deadline, ``overdue``, or ``withdrawn``."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getMapState("runs", "span bigint", "runs binary")

    def _runs(self, span: int | None) -> np.ndarray:
        found = None if span is None else self.spans.getValue((span,))
        return np.frombuffer(found[0], RUN) if found else np.zeros(0, RUN)

    def _changes(self, case: str, changed: dict[int, tuple | None], now: int) -> Iterator[pd.DataFrame]:
        rows = []
        for last, gap in sorted(changed.items()):
            due, resumed = gap or (None, None)
            rows.append((case, last, due, resumed, "withdrawn" if gap is None else "overdue" if due < now else "waiting"))
        if rows:
            out = pd.DataFrame(rows, columns=["case_id", "last_at", "due_at", "resumed_at", "state"])
            for c in ("last_at", "due_at", "resumed_at"):
                out[c] = pd.to_datetime(out[c].astype("Int64"), unit="us")
            yield out

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs() * 1000
        parts = []
        for part in rows:
            runs = np.zeros(len(part), RUN)
            runs["at"] = part["executed_at"].astype("datetime64[us]").astype("int64")
            runs["hours"] = part["every_hours"].fillna(0)
            parts.append(runs)
        new = merged_runs(*parts)
        known = sorted(k for k, in self.spans.keys())
        changed: dict[int, tuple | None] = {}
        for span in np.unique(new["at"] // SPAN).tolist():
            before = self._runs(max((k for k in known if k < span), default=None))[-1:]
            after = self._runs(min((k for k in known if k > span), default=None))
            followed = int(after["at"][0]) if len(after) else None
            old = self._runs(span)
            both = merged_runs(old, new[new["at"] // SPAN == span])
            was, now_is = (gaps(np.concatenate([before, x]), followed) for x in (old, both))
            changed.update({last: now_is.get(last) for last in was.keys() | now_is.keys() if was.get(last) != now_is.get(last)})
            self.spans.updateValue((span,), (both.tobytes(),))
            known = sorted({*known, span})
        for due, resumed in filter(None, changed.values()):
            if resumed is None and due >= now:
                self.handle.registerTimer(due // 1000 + 1)
        yield from self._changes(key[0], changed, now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Raise the alert, unless the case ran again since the timer was set."""
        now = timerValues.getCurrentProcessingTimeInMs() * 1000
        last = self._runs(max(k for k, in self.spans.keys()))[-1:]
        due = {at: gap for at, gap in gaps(last, None).items() if gap[0] < now}
        yield from self._changes(key[0], due, now)


def start_overdue_alerts(runs: DataFrame, checkpoint: str, work: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the alert stream over rows of ``case_id, executed_at, every_hours``.

    Progress, runs and timers are kept in ``checkpoint``, alerts in ``work``.
    Without ``processing_time`` the stream ends with the input at hand, and
    timers that are still set then go off in its next run.
    """
    alerts = runs.select("case_id", "executed_at", "every_hours").groupBy("case_id").transformWithStateInPandas(
        OverdueCases(), ALERT_SCHEMA, "Update", "ProcessingTime")
    writer = alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch: write_epoch(batch, f"{work}/alerts", epoch))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    # The query copies these settings when it starts.  Batches without data serve the timers; a stream that is to end has none.
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE,
                "spark.sql.streaming.noDataMicroBatches.enabled": str(bool(processing_time)).lower()}
    conf = runs.sparkSession.conf
    before = {k: conf.get(k, None) for k in settings}
    for k, v in settings.items():
        conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


def read_overdue_cases(spark: SparkSession, work: str) -> DataFrame:
    """``case_id, last_at, due_at, resumed_at``: current alerts, by the time of the latest run of any case."""
    epochs = read_epochs(spark, f"{work}/alerts", ALERT_SCHEMA)
    if epochs is None:
        return spark.createDataFrame([], ALERT_SCHEMA).drop("state")
    current = latest_per_key(epochs, ["case_id", "last_at"]).where("state <> 'withdrawn'")
    clock = epochs.agg(F.max(F.greatest("last_at", "resumed_at")).alias("clock"))
    return current.join(F.broadcast(clock)).where("resumed_at is not null or due_at < clock").select("case_id", "last_at", "due_at", "resumed_at")
