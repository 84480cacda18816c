"""Per-visitor state of the daily traffic stream.

A visitor's distinct events are kept as a packed int64 array of
(time in microseconds, event id, is-view).  On new events the visitor is
re-sessionized with numpy (30-minute gap) and the change of its per-day
contribution (sessions touching the day, active, views, first-ever visit) is
emitted, so daily totals can be updated by addition.  Days that can no longer
change are dropped from state; the visitor keeps only the time of its first
event and of the last dropped one, so state stays bounded per visitor.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import types as T

SESSION_GAP_SECONDS = 30 * 60

# Events reach the stream at most this long after they happen.
LATE_DAYS = 3

# Per visitor: the distinct events of days that can still change
# (time, id, is-view), the per-day contribution last emitted for those days
# (day number, sessions, active, views, new), the time of the first event
# ever and the time of the newest event already dropped from state.
VISITOR_STATE = T.StructType([
    T.StructField("events", T.BinaryType()),
    T.StructField("contrib", T.BinaryType()),
    T.StructField("first_ts", T.LongType()),
    T.StructField("boundary", T.LongType()),
])

_DAY_MICROS = 86_400_000_000
_GAP_MICROS = SESSION_GAP_SECONDS * 1_000_000


def contributions(events: np.ndarray, first_ts: int, boundary) -> np.ndarray:
    """Per UTC day of the kept events: (day, sessions touching it, 1, views,
    first-ever flag).  ``boundary`` is the time of the event just before the
    kept ones, so a session running into them is not counted as new."""
    if len(events) == 0:
        return np.zeros((0, 5), dtype=np.int64)
    order = np.lexsort((events[:, 1], events[:, 0]))
    ev = events[order]
    ts = ev[:, 0]
    starts = np.ones(len(ts), dtype=np.int64)
    starts[1:] = (np.diff(ts) > _GAP_MICROS).astype(np.int64)
    if boundary is not None and ts[0] - boundary <= _GAP_MICROS:
        starts[0] = 0
    session = np.cumsum(starts)
    day = np.floor_divide(ts, _DAY_MICROS)
    frame = pd.DataFrame({"day": day, "session": session, "view": ev[:, 2]})
    per_day = frame.groupby("day").agg(sessions=("session", "nunique"), views=("view", "sum"))
    out = np.zeros((len(per_day), 5), dtype=np.int64)
    out[:, 0] = per_day.index.to_numpy()
    out[:, 1] = per_day["sessions"].to_numpy()
    out[:, 2] = 1
    out[:, 3] = per_day["views"].to_numpy()
    out[:, 4] = (out[:, 0] == first_ts // _DAY_MICROS).astype(np.int64)
    return out


def _watermark_micros(state):
    try:
        wm = state.getCurrentWatermarkMs()
    except Exception:
        return None
    return wm * 1000 if wm and wm > 0 else None


def visitor_update(key, batches, state):
    """Merge a visitor's new events, emit per-day changes, drop final days."""
    site, _user = key
    if state.exists:
        stored_events, stored_contrib, first_ts, boundary = state.get
        events = np.frombuffer(stored_events, dtype=np.int64).reshape(-1, 3)
        before = np.frombuffer(stored_contrib, dtype=np.int64).reshape(-1, 5)
    else:
        events = np.zeros((0, 3), dtype=np.int64)
        before = np.zeros((0, 5), dtype=np.int64)
        first_ts, boundary = None, None
    fresh = [events]
    if not state.hasTimedOut:
        for pdf in batches:
            micros = pdf["ts_micros"].to_numpy(dtype=np.int64)
            fresh.append(np.column_stack([micros, pdf["event_id"].to_numpy(dtype=np.int64),
                                          pdf["is_view"].to_numpy(dtype=np.int64)]))
    merged = np.concatenate(fresh)
    _, first_index = np.unique(merged[:, 1], return_index=True)
    merged = merged[np.sort(first_index)]
    if len(merged):
        newest_first = int(merged[:, 0].min())
        first_ts = newest_first if first_ts is None else min(first_ts, newest_first)
    after = contributions(merged, first_ts, boundary)

    old = pd.DataFrame(before[:, 1:], index=before[:, 0], columns=["s", "u", "v", "n"])
    new = pd.DataFrame(after[:, 1:], index=after[:, 0], columns=["s", "u", "v", "n"])
    delta = new.sub(old, fill_value=0).astype(np.int64)
    delta = delta[(delta != 0).any(axis=1)]

    # Days before (watermark - lateness - gap) can no longer change: a new
    # event is at most LATE_DAYS old and touches sessions within one gap.
    wm = _watermark_micros(state)
    if wm is not None and len(merged):
        final_before = (wm - LATE_DAYS * _DAY_MICROS - _GAP_MICROS) // _DAY_MICROS
        old_rows = np.floor_divide(merged[:, 0], _DAY_MICROS) < final_before
        if old_rows.any():
            dropped = int(merged[old_rows, 0].max())
            boundary = dropped if boundary is None else max(boundary, dropped)
            merged = merged[~old_rows]
            after = after[after[:, 0] >= final_before]
    state.update((merged.astype(np.int64).tobytes(), after.astype(np.int64).tobytes(),
                  first_ts, boundary))
    if len(merged):
        # Wake the visitor once its newest kept day is final, to drop it.
        newest = int(merged[:, 0].max())
        state.setTimeoutTimestamp((newest + (LATE_DAYS + 2) * _DAY_MICROS) // 1000)

    if len(delta):
        epoch = dt.date(1970, 1, 1)
        yield pd.DataFrame({
            "site": site,
            "date": [epoch + dt.timedelta(days=int(d)) for d in delta.index],
            "d_sessions": delta["s"].to_numpy(), "d_users": delta["u"].to_numpy(),
            "d_views": delta["v"].to_numpy(), "d_new": delta["n"].to_numpy(),
        })
