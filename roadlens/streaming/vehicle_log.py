"""A live log of when each vehicle starts to move, leaves, falls silent and is cleared off the road.

The job remembers of each vehicle what it was last seen doing, and the reports
that are not yet due.  A report is due once the arrival clock is so far past
its time that no earlier one can still come in; only then it takes effect, in
order of its time.  So the log doesn't depend on how the stream is cut into
batches.  Silence needs no report: the state carries a timer for the moment at
which a vehicle will count as stalled, then as cleared.

Vehicles are dealt over ``groups`` that keep their state together.  Calling Python
for a group costs far more than a vehicle's few reports, so one vehicle alone
would not be worth it.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadlens.functions.columns import event_time
from roadlens.operators.reports import usable
from roadlens.streaming import jobs

CHANGES = "highway string, plate string, since double, state string"
REPORT = ["unix_time", "dist", "lane", "_id", "exited"]
#: One value of the first five lists for each vehicle.  ``seen`` and ``last``: the last state logged and the last
#: report's time.  ``waiting``: how many of its reports are not yet due; the other lists hold those of all vehicles.
MEMORY = ("highway array<string>, plate array<string>, seen array<string>, last array<double>, waiting array<int>, "
          "unix_time array<double>, dist array<int>, lane array<int>, _id array<string>, exited array<boolean>")
GROUPS = 4096


def follow(seen: str | None, last: float | None, due: list[tuple], until: float, stall_after: float,
           clear_after: float) -> tuple[str | None, float | None, list[tuple[float, str]]]:
    """Applies the reports that are due, then silence up to ``until``: the new state, last time and changes.

    ``due`` holds ``(unix_time, dist, lane, id, exited)`` in ascending order,
    all before ``until``.  Of reports with one time, the last counts.
    """
    changes = []

    def silent(now: float) -> None:
        nonlocal seen
        for state, after, then in (("moving", stall_after, "stalled"), ("stalled", stall_after + clear_after, "cleared")):
            if seen == state and last + after < now:
                seen = then
                changes.append((last + after, then))

    for time, exited in {report[0]: report[4] for report in due}.items():
        silent(time)
        state = "exited" if exited else "moving"
        if state != seen:
            changes.append((time, state))
        seen, last = state, time
    silent(until)
    return seen, last, changes


def vehicle_log_job(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    heartbeats: DataFrame | None = None, stall_after: float = 4.0, clear_after: float = 40.0,
                    late_after: float = jobs.LATE_AFTER, groups: int = GROUPS) -> StreamingQuery:
    """Appends ``(highway, plate, since, state)`` for each change of a vehicle's state, exactly once.

    The log is final up to ``late_after`` seconds before the newest arrival
    (in whole milliseconds).  ``source`` must deliver reports in the order of
    their ``stored_at``; late ones are skipped.  A sender whose clock runs
    ahead only makes its own reports wait.  Cleared vehicles leave the state;
    of the others, a few values each stay on disk.  A checkpoint needs the same
    ``groups`` at each restart.
    """
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        vehicles, reports = {}, defaultdict(set)
        if state.exists:
            highway, plate, seen, last, waiting, *report = state.get
            told = zip(*report)
            for vehicle, was, at, n in zip(zip(highway, plate), seen, last, waiting):
                vehicles[vehicle] = was, at
                reports[vehicle].update(islice(told, n))
        for batch in batches:
            highway, plate, *report = (batch[name].tolist() for name in ["highway", "plate", *REPORT])
            for vehicle, told in zip(zip(highway, plate), zip(*report)):
                reports[vehicle].add(told)
        clock = max(state.getCurrentWatermarkMs(), 0)
        until = clock / 1000
        changes, kept, later, moments = [], [], [], []
        for vehicle, told in reports.items():
            ordered = sorted(told)
            due = bisect_left(ordered, (until,))
            seen, last, found = follow(*vehicles.get(vehicle, (None, None)), ordered[:due], until, stall_after, clear_after)
            changes += [(*vehicle, *change) for change in found]
            waiting = ordered[due:]
            if seen == "cleared":
                # The next report will be a change, as a first one is.
                seen, last = None, None
            if seen is not None or waiting:
                kept.append((*vehicle, seen, last, len(waiting)))
                later += waiting
            moments += [report[0] for report in waiting[:1]]
            after = {"moving": stall_after, "stalled": stall_after + clear_after}.get(seen)
            if after is not None:
                moments.append(last + after)
        if kept:
            state.update((*zip(*kept), *(zip(*later) if later else [()] * len(REPORT))))
            if moments:
                state.setTimeoutTimestamp(max(int(min(moments) * 1000), clock, 1))
        elif state.exists:
            state.remove()
        if changes:
            yield pd.DataFrame(changes, columns=["highway", "plate", "since", "state"])

    clock = F.col(jobs.CLOCK)
    start = F.timestamp_seconds(F.lit(0))
    # All arrivals move the clock, so rows are only chosen after it: the conditions refer to it.
    clocked = jobs.with_heartbeats(source, heartbeats, "stored_at").withColumn(
        jobs.CLOCK, F.greatest("stored_at", start)).withWatermark(jobs.CLOCK, f"{int(1000 * late_after)} milliseconds")
    timely = usable() & jobs.not_late(F.col("stored_at"), late_after) & event_time(F.col("unix_time")).isNotNull()
    kept = clocked.where(F.when(clock >= start, timely).otherwise(F.lit(False))).select(
        "highway", "plate", "unix_time", "dist", "lane", F.coalesce("_id", F.lit("")).alias("_id"),
        F.coalesce(~F.col("in_lane"), F.lit(False)).alias("exited"), jobs.CLOCK)
    group = F.pmod(F.xxhash64("highway", "plate"), F.lit(groups))
    log = kept.withColumn("group", group).groupBy("group").applyInPandasWithState(
        step, CHANGES, MEMORY, "append", GroupStateTimeout.EventTimeTimeout)
    with jobs.disk_state(source.sparkSession):
        return log.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(
            **(trigger or {"processingTime": "1 second"})).format("parquet").option("path", out).start()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
