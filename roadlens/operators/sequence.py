"""Looking back along each key's ordered rows without putting a busy key in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts all of a key's rows in
one task.  Here rows are ordered inside ``(key, block)`` partitions, where
``block`` is a coarse, order-compatible bucket (a time slice); the first row
of each block takes the last row of the key's nearest earlier block from a
per-block summary, which has one row per key and block.  The summary is
taken from the ordered rows in place, so only it, not the rows, moves
between tasks.  The same pattern carries running counts across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], block: Column | None, order: list[str], cols: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each column of ``cols``: its value on the previous row of the key.

    ``block`` must not decrease along ``order`` within a key; pass ``None``
    when ``df`` already carries a ``_block`` column.  Also adds ``_key`` (the
    key as one struct) and ``_seq`` (position within the block) for later use.

    A struct is never null, so keys with null parts match as well, and no
    filter on them makes the summary read other rows than the rows' branch.
    """
    blocked = df if block is None else df.withColumn("_block", block)
    keyed = blocked.select(F.struct(*keys).alias("_key"), *[c for c in blocked.columns if c not in keys])
    inner = Window.partitionBy("_key", "_block").orderBy(*order)
    ranked = keyed.select(
        "*",
        F.row_number().over(inner).alias("_seq"),
        *[F.lag(c).over(inner).alias(f"_in_{c}") for c in cols],
    )
    # Whole rows, so that both branches read the same columns and share one scan and shuffle.
    summary = ranked.groupBy("_key", "_block").agg(F.max_by(F.struct(*keyed.columns), F.col("_seq")).alias("_last"))
    across = Window.partitionBy("_key").orderBy("_block")
    carry = summary.select("_key", "_block", F.lag("_last").over(across).alias("_carry"))
    joined = ranked.join(carry, ["_key", "_block"], "left")
    return joined.select(
        *[F.col(f"_key.{c}").alias(c) if c in keys else F.col(c) for c in blocked.columns], "_key", "_seq",
        *[F.when(F.col("_seq") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}")).alias(prefix + c)
          for c in cols],
    )


def running_count(df: DataFrame, flag: str, out: str) -> DataFrame:
    """Adds ``out``: the number of rows with ``flag`` true up to and including this row of the key.

    ``df`` must carry ``_key``, ``_block`` and ``_seq`` from :func:`with_previous`.
    """
    inner = Window.partitionBy("_key", "_block").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.sum(F.col(flag).cast("long")).over(inner))
    per_block = local.groupBy("_key", "_block").agg(F.max_by(F.struct(*local.columns), F.col("_seq")).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("_key", "_block", F.coalesce(F.sum("_last._local").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, ["_key", "_block"], "left").withColumn(
        out, F.col("_offset") + F.col("_local")).drop("_local", "_offset")


def last_set(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Replaces each column of ``cols`` by its last non-null value up to and including this row of the key.

    ``df`` carries a ``_block`` column as for :func:`with_previous`.
    """
    keyed = df.select(F.struct(*keys).alias("_key"), *[c for c in df.columns if c not in keys])
    inner = Window.partitionBy("_key", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.select("*", F.row_number().over(Window.partitionBy("_key", "_block").orderBy(*order)).alias("_seq"),
                         *[F.last(c, ignorenulls=True).over(inner).alias(f"_in_{c}") for c in cols])
    ends = local.groupBy("_key", "_block").agg(F.max_by(F.struct(*[f"_in_{c}" for c in cols]), F.col("_seq")).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select("_key", "_block", *[F.last(f"_last._in_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols])
    return local.join(carry, ["_key", "_block"], "left").select(
        *[F.col(f"_key.{k}").alias(k) for k in keys], *[c for c in df.columns if c not in keys and c not in cols],
        *[F.coalesce(f"_in_{c}", f"_carry_{c}").alias(c) for c in cols])
