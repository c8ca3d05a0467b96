"""Connected components of occupied road cells, labelled with numpy inside a task.

Spark clusters the cells by ``(highway, tick)`` and sorts each partition;
:func:`label_partition` walks a partition's Arrow batches and labels all
ticks of a batch at once, carrying a tick that a batch boundary cuts over to
the next batch, so every component is seen whole.  Memory per call is one
batch plus one tick, whose size is bounded by the road's cells.  The module
is shipped to Python workers by value, so it works whether or not the
package is installed on the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

JAM_SCHEMA = ("highway string, tick bigint, anchor_lane int, anchor_dist int, cells bigint, "
              "vehicles bigint, dist_from int, dist_to int, lanes bigint")


OUT_COLUMNS = [c.split()[0] for c in JAM_SCHEMA.split(", ")]


def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Labels the components of a partition sorted by ``(highway, tick)``."""
    carry = None
    for frame in batches:
        if carry is not None:
            frame = pd.concat([carry, frame], ignore_index=True)
        if frame.empty:
            continue
        last = (frame["highway"] == frame["highway"].iloc[-1]) & (frame["tick"] == frame["tick"].iloc[-1])
        carry = frame[last]
        done = frame[~last]
        if len(done):
            yield label_components(done)
    if carry is not None and len(carry):
        yield label_components(carry)


def label_components(frame: pd.DataFrame) -> pd.DataFrame:
    """Connected components of occupied cells, for many ticks and highways at once.

    Cells are nodes; edges join cells one apart in distance (same lane) or
    in lane (same distance) at the same tick.  Labels start as row numbers
    and take the minimum over each edge, with pointer jumping, until stable;
    rows are sorted by ``(tick, lane, dist)`` so a component's label is its
    least cell.
    """
    frame = frame.drop(columns=[c for c in frame.columns if c.startswith("_")])
    if frame.empty:
        return pd.DataFrame(columns=OUT_COLUMNS)
    frame = frame.sort_values(["highway", "tick", "lane", "dist"], kind="mergesort").reset_index(drop=True)
    frame["lane"] = frame["lane"].astype("int64")
    frame["dist"] = frame["dist"].astype("int64")
    frame["tick"] = frame["tick"].astype("int64")
    n = len(frame)
    idx = pd.Series(np.arange(n), index=pd.MultiIndex.from_frame(frame[["highway", "tick", "lane", "dist"]]))
    src, dst = [], []
    for dl, dd in ((0, 1), (1, 0)):
        key = pd.MultiIndex.from_arrays([frame["highway"], frame["tick"], frame["lane"] + dl, frame["dist"] + dd])
        other = idx.reindex(key).to_numpy()
        hit = ~np.isnan(other)
        src.append(np.arange(n)[hit])
        dst.append(other[hit].astype(np.int64))
    u = np.concatenate(src)
    v = np.concatenate(dst)
    label = np.arange(n)
    while True:
        m = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, m)
        np.minimum.at(new, v, m)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    frame["_c"] = label
    g = frame.groupby("_c", sort=False)
    out = pd.DataFrame({
        "highway": g["highway"].first(),
        "tick": g["tick"].first(),
        "anchor_lane": g["lane"].first(),
        "anchor_dist": g["dist"].first(),
        "cells": g.size(),
        "vehicles": g["vehicles"].sum().astype("int64"),
        "dist_from": g["dist"].min(),
        "dist_to": g["dist"].max(),
        "lanes": g["lane"].nunique(),
    })
    return out[OUT_COLUMNS]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
