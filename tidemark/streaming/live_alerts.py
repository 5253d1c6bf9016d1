"""Rising alerts on the live processing clock, with processing-time timers.

Each sensor keeps its previous reading and the due time of a pending timer in
``transformWithStateInPandas`` state; timers are registered with the state
store and fire even when no further reading arrives for the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType


ALERT_STATE = StructType([StructField("previous", DoubleType()), StructField("due", LongType())])


class WallClockRisingAlert(StatefulProcessor):
    """Rising alerts on the live processing clock.

    Readings of a micro-batch are taken at the batch's processing time.  A
    strict rise arms a processing-time timer ``interval_ms`` later unless one
    is pending; a flat or falling reading cancels it.  A timer that expires
    before the next reading fires an alert at its due time.
    """

    def __init__(self, key: str, seq: str, value: str, interval_ms: int):
        self.key, self.seq, self.value, self.interval_ms = key, seq, value, interval_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rise", ALERT_STATE)

    def _alert(self, key, due: int) -> pd.DataFrame:
        return pd.DataFrame({self.key: pd.Series([key[0]], dtype=object),
                             "alert_time": pd.to_datetime([due], unit="ms", utc=True)})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.seq, kind="stable")
        now = timerValues.getCurrentProcessingTimeInMs()
        prev, due = self.state.get() if self.state.exists() else (None, None)
        fired = []
        values = batch[self.value].to_numpy(dtype="float64")
        # Readings of one key in one batch are folded in order (timers are
        # per key); null and NaN readings are skipped.
        for v in values[~np.isnan(values)]:
            if due is not None and due <= now:
                fired.append(due)
                self.handle.deleteTimer(due)
                due = None
            if prev is not None:
                if v > prev:
                    if due is None:
                        due = now + self.interval_ms
                        self.handle.registerTimer(due)
                elif due is not None:
                    self.handle.deleteTimer(due)
                    due = None
            prev = float(v)
        self.state.update((prev, due))
        for d in fired:
            yield self._alert(key, d)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        prev, _ = self.state.get() if self.state.exists() else (None, None)
        self.state.update((prev, None))
        yield self._alert(key, expiredTimerInfo.getExpiryTimeInMs())

    def close(self) -> None:
        pass


def wall_clock_rising_alerts(df: DataFrame, key: str, seq: str, value: str,
                             interval_ms: int) -> DataFrame:
    """``key, alert_time`` from :class:`WallClockRisingAlert`."""
    schema = StructType([StructField(key, df.schema[key].dataType),
                         StructField("alert_time", TimestampType())])
    return df.select(seq, key, value).groupBy(key).transformWithStateInPandas(
        statefulProcessor=WallClockRisingAlert(key, seq, value, interval_ms),
        outputStructType=schema, outputMode="Append", timeMode="ProcessingTime")
