"""Join helpers that keep record-sized data from shuffling when the other side is small.

- ``bounded_broadcast`` broadcasts a side only after measuring its bytes; beyond the bound the
  caller gets the plain DataFrame and Spark plans a shuffle join.
- ``interval_lookup`` attaches to each row the interval ``[lo, hi)`` containing one of
  its values. It is an equi-join on (keys, bucket) followed by a range filter, so it
  never becomes a nested-loop join and a hot key spreads over many buckets.
- ``order_index`` numbers the distinct values of a column in ascending order without
  moving them all into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanin.session import checkpoint_root

# Bytes a broadcast side may hold.
BROADCAST_BYTES = 64 << 20
# How much larger a row of a lookup's statistics or buckets may be than the interval it comes from.
BUCKET_ROW = 2


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by later steps, in the session's checkpoint folder.

    A lost executor costs no recomputation. Nothing stays cached, so a later read of the
    same tables sees files that have arrived since.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def latest_micros(df: DataFrame, ts_col: str) -> int | None:
    """The largest value of a timestamp column, as microseconds since the epoch (one value)."""
    return df.agg(F.max(F.unix_micros(F.col(ts_col)))).first()[0]


def measured_bytes(df: DataFrame) -> int:
    """What the rows take: 16 bytes each, 8 for each column, and the length of texts and binaries. Plain columns only."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return df.agg(F.sum(size)).first()[0] or 0


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if its rows take at most ``max_bytes``, else ``df`` for a shuffle join.

    Nothing is cached here; sides that are costly to recompute should be materialized by the caller first.
    """
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def interval_lookup(
    left: DataFrame,
    value: Column,
    intervals: DataFrame,
    keys: Sequence[str] = (),
    lo: str = "lo",
    hi: str = "hi",
    payload: Sequence[str] = (),
    how: str = "inner",
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join each ``left`` row to the interval of the same keys that contains ``value``.

    Intervals are half-open ``[lo, hi)`` on longs and must not overlap within a key. A
    null ``lo`` is unbounded below and a null ``hi`` unbounded above. ``payload``
    columns of the matching interval are added to ``left``; with ``how="left"`` rows
    without an interval keep null payload.

    Each key's span is cut into about as many buckets as it has intervals; every
    interval is listed under the buckets it covers, and a row probes only its own
    bucket. As intervals don't overlap, the bucket table has at most three rows for each, so
    measuring the intervals tells whether it and the statistics can be broadcast. With
    no keys the span statistics are one row, read once as literals.
    """
    keys = list(keys)
    payload = list(payload)
    iv = materialize(intervals.select(*keys, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), *payload))
    small = 3 * BUCKET_ROW * measured_bytes(iv) <= max_broadcast_bytes
    stats = iv.groupBy(*keys).agg(
        F.coalesce(F.min(F.coalesce("_lo", F.col("_hi") - 1)), F.lit(0).cast("long")).alias("_base"),
        F.max(F.coalesce(F.col("_hi") - 1, "_lo")).alias("_top"),
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.max(F.col("_lo").isNull()), F.lit(False)).alias("_open_lo"),
        F.coalesce(F.max(F.col("_hi").isNull()), F.lit(False)).alias("_open_hi"),
    )
    stats = stats.withColumn("_top", F.coalesce("_top", "_base")).withColumn(
        "_width",
        F.greatest(F.lit(1).cast("long"), F.ceil((F.col("_top") - F.col("_base") + 1) / F.greatest(F.col("_n"), F.lit(1)))),
    )
    stat_cols = ["_base", "_top", "_open_lo", "_open_hi", "_width"]
    if keys:
        stats = stats.select(*keys, *stat_cols)
        stats = F.broadcast(stats) if small else bounded_broadcast(stats, max_broadcast_bytes)

        def with_stats(df: DataFrame, how_: str) -> DataFrame:
            return df.join(stats, keys, how_)

        def stat(name: str) -> Column:
            return F.col(name)

    else:
        row = stats.select(*stat_cols).first()
        values = dict(zip(stat_cols, row)) if row is not None else dict.fromkeys(stat_cols)

        def with_stats(df: DataFrame, how_: str) -> DataFrame:
            return df

        def stat(name: str) -> Column:
            return F.lit(values[name])

    def bucket_of(v: Column) -> Column:
        return F.floor((v - stat("_base")) / stat("_width")).cast("long")

    exploded = with_stats(iv, "inner").select(
        *keys,
        *payload,
        F.coalesce(F.col("_lo"), stat("_base")).alias("_lo"),
        F.coalesce(F.col("_hi"), stat("_top") + 1).alias("_hi"),
        F.explode(
            F.sequence(
                bucket_of(F.coalesce(F.col("_lo"), stat("_base"))),
                bucket_of(F.coalesce(F.col("_hi") - 1, stat("_top"))),
            )
        ).alias("_bucket"),
    )
    exploded = F.broadcast(exploded) if small else bounded_broadcast(exploded, max_broadcast_bytes)

    probe = with_stats(left.withColumn("_v", value.cast("long")), "left")
    clamped = (
        F.when(F.col("_v") < stat("_base"), F.when(stat("_open_lo"), stat("_base")))
        .when(F.col("_v") > stat("_top"), F.when(stat("_open_hi"), stat("_top")))
        .otherwise(F.col("_v"))
    )
    probe = probe.withColumn("_v", clamped).withColumn("_bucket", bucket_of(F.col("_v")))
    probe = probe.select(*left.columns, "_v", "_bucket")

    p, e = probe.alias("_p"), exploded.alias("_e")
    cond = [F.col(f"_p.{k}") == F.col(f"_e.{k}") for k in keys]
    cond += [
        F.col("_p._bucket") == F.col("_e._bucket"),
        F.col("_p._v") >= F.col("_e._lo"),
        F.col("_p._v") < F.col("_e._hi"),
    ]
    joined = p.join(e, cond, how)
    out_cols = [F.col(f"_p.{c}") for c in left.columns] + [F.col(f"_e.{c}") for c in payload]
    return joined.select(*out_cols)


def order_index(df: DataFrame, order_col: str, index_col: str, n_slices: int = 64) -> DataFrame:
    """Add ``index_col``: the 0-based rank of each row by ascending ``order_col``.

    ``order_col`` must be a timestamp or integer column with distinct values. Rows are
    cut into ``n_slices`` value ranges; each range is ranked in its own window and
    shifted by the sizes of the ranges before it, which form a table of ``n_slices``
    rows. Only the smallest and largest value pass through the driver.
    """
    as_long = (
        F.unix_micros(F.col(order_col))
        if dict(df.dtypes)[order_col].startswith("timestamp")
        else F.col(order_col).cast("long")
    )
    bounds = df.agg(F.min(as_long).alias("lo"), F.max(as_long).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(index_col, F.lit(None).cast("long")).where(F.lit(False))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    span = hi - lo + 1
    sliced = df.withColumn(
        "_slice",
        F.least(F.lit(n_slices - 1), F.floor((as_long - F.lit(lo)) * F.lit(n_slices) / F.lit(span))).cast(
            "int"
        ),
    )
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    ranked = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice").orderBy(order_col)) - 1
    )
    return (
        ranked.join(F.broadcast(starts), "_slice")
        .withColumn(index_col, (F.col("_start") + F.col("_local")).cast("long"))
        .drop("_slice", "_start", "_local")
    )
