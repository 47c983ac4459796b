"""Running totals over rows that arrive sorted by entity, time bucket and time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadline.context import DAY_US


def _running(values: np.ndarray) -> np.ndarray:
    """Totals of the first 0, 1, 2, ... values."""
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


class Trail:
    """History and events around the anchors of sorted rows.

    Times become places: whole numbers that grow along the rows, with so much room between groups that no
    window reaches into another one. From batch to batch only rows stay that later anchors can still reach.
    """

    def __init__(self, width: int, back: int, ahead: int) -> None:
        self.width, self.back, self.ahead_by = width, back, ahead
        self.offset = max(back, ahead)
        self.span = width + self.offset + ahead
        self.history = self.events = np.zeros(0, np.int64)
        self.values: np.ndarray | None = None
        self.last: tuple | None = None
        self.end = self.base = 0

    def add(self, b: pa.RecordBatch) -> np.ndarray:
        """Take in rows (entity, bucket, time, is history, is anchor, value); returns the places of the anchors.

        Rows that are neither history nor anchors are events, each at the first instant that sees it ahead.
        """
        entity, bucket, time = b.column(0), b.column(1).to_numpy(), b.column(2).to_numpy()
        is_history, is_anchor = (b.column(i).to_numpy(zero_copy_only=False) for i in (3, 4))
        value = b.column(5).to_numpy()
        other = pc.not_equal(entity.slice(1), entity.slice(0, len(entity) - 1)).to_numpy(zero_copy_only=False)
        new = np.concatenate([[self.last != (entity[0].as_py(), bucket[0])], other | (np.diff(bucket) != 0)])
        group = np.cumsum(new) * self.span
        place = group + (time - bucket * self.width + self.offset)
        in_reach = self.history >= max(self.end - self.back, self.base)
        self.history = np.concatenate([self.history[in_reach] - self.base, place[is_history]])
        self.values = value[is_history] if self.values is None else np.concatenate([self.values[in_reach], value[is_history]])
        ahead = self.events >= max(self.end - self.ahead_by, self.base)
        self.events = np.concatenate([self.events[ahead] - self.base, place[~is_history & ~is_anchor]])
        self.last, self.end, self.base = (entity[-1].as_py(), bucket[-1]), place[-1], group[-1]
        return place[is_anchor]

    def _window(self, at: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """First history row of each window [at - reach, at), and one past its last."""
        return np.searchsorted(self.history, at - reach), np.searchsorted(self.history, at)

    def count(self, at: np.ndarray, reach: int) -> np.ndarray:
        first, end = self._window(at, reach)
        return end - first

    def total(self, at: np.ndarray, reach: int) -> np.ndarray:
        """Sum of the values in each window, as doubles."""
        first, end = self._window(at, reach)

        def over(values: np.ndarray) -> np.ndarray:
            sums = _running(values)
            return (sums[end] - sums[first]).astype(float)

        finite = np.isfinite(self.values)
        if finite.all():
            return over(self.values)
        # Values that are no numbers may only reach the windows they are in.
        found = over(np.where(finite, self.values, 0.0))
        for value, held in ((np.nan, np.isnan(self.values)), (np.inf, self.values == np.inf), (-np.inf, self.values == -np.inf)):
            found[over(held.astype(int)) > 0] += value
        return found

    def mean_gap(self, at: np.ndarray, reach: int) -> pa.Array:
        """Mean of the whole days between neighbours in each window; null under two rows."""
        first, end = self._window(at, reach)
        gaps = np.cumsum(np.diff(self.history, prepend=self.history[:1]) // DAY_US)
        some = end - first >= 2
        mean = np.zeros(len(at))
        mean[some] = (gaps[end[some] - 1] - gaps[first[some]]) / (end - first - 1)[some]
        return pa.array(mean, mask=~some)

    def present(self, at: np.ndarray) -> np.ndarray:
        """Whether an event lies exactly at each anchor."""
        events = self.events + self.ahead_by
        return np.searchsorted(events, at, "right") > np.searchsorted(events, at)

    def coming(self, at: np.ndarray) -> np.ndarray:
        """Number of events that lie ahead of each anchor, within reach."""
        return np.searchsorted(self.events, at, "right") - np.searchsorted(self.events + self.ahead_by, at, "right")
