"""Surrogate keys and keyed last-wins merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per id bucket.  Buckets are ranges of the ordering column, so their
# sizes are bounded by this width whatever the data's skew.
ID_BUCKET_WIDTH = 1 << 16


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest id of a table (0 when empty): one scalar aggregate."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def max_ids(tables: dict[str, DataFrame], col: str = "id") -> dict[str, int]:
    """Largest id of several tables in one job: one aggregate row per table,
    unioned and collected (the result has exactly one row per table)."""
    parts = [df.agg(F.max(col).alias("m")).select(F.lit(name).alias("t"), "m")
             for name, df in tables.items()]
    if not parts:
        return {}
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r.t: int(r.m) if r.m is not None else 0 for r in union.collect()}


def _offsets(counts: DataFrame, width: int, levels: int) -> DataFrame:
    """Rows before each ``_bucket``, from the ``_n`` rows of each.

    The sums run within ranges of ``width`` buckets, to which the rows before
    the range are added; those come from the ranges' sums in the same way.
    """
    before = F.coalesce(F.sum("_n").over(
        (Window.partitionBy("_range") if levels else Window).orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if not levels:
        return counts.select("_bucket", before.alias("_offset"))
    counts = counts.withColumn("_range", F.floor(F.col("_bucket") / width))
    ranges = counts.groupBy(F.col("_range").alias("_bucket")).agg(F.sum("_n").alias("_n"))
    above = _offsets(ranges, width, levels - 1).select(F.col("_bucket").alias("_range"), F.col("_offset").alias("_above"))
    return counts.select("_bucket", "_range", before.alias("_within")).join(above, "_range").select(
        "_bucket", (F.col("_within") + F.col("_above")).alias("_offset"))


def assign_ids(df: DataFrame, order_cols: list[str], base: int, id_col: str = "id",
               bucket_width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Dense ids base+1, base+2, ... in ``order_cols`` order, without a
    global sort into one partition.

    Rows are bucketed by ranges of the first (integer) ordering column, and
    ranked within their bucket in parallel.  The rows before a bucket come
    from a prefix sum in two steps, within ranges of buckets and over the
    ranges, so that sparse values, where every row is a bucket of its own,
    don't meet in one task either.
    """
    lead = order_cols[0]
    bucketed = df.withColumn("_bucket", F.floor(F.col(lead) / bucket_width))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    return (bucketed.join(_offsets(counts, bucket_width, 1), "_bucket")
            .withColumn(id_col, (F.lit(base) + F.col("_offset") + rank).cast("bigint"))
            .drop("_bucket", "_offset"))


def latest_per_key(df: DataFrame, key: list[str], value_cols: list[str], order: Column | str) -> DataFrame:
    """The row with the greatest ``order`` per key, as a grouped ``max_by``
    (partial aggregation before the shuffle, no per-key sort)."""
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
            .select(*key, "_v.*"))


def insert_if_absent(target: DataFrame, rows: DataFrame, key: list[str], order: list[str],
                     base: int) -> DataFrame:
    """New rows whose key is not in ``target``; the first row per key (by the
    ``order`` columns, the first one an integer) wins and gets the next id.
    Returns only the inserted rows, with ``id``."""
    values = [c for c in rows.columns if c not in key]
    first = (rows.groupBy(*key).agg(F.min(F.struct(*order, *[c for c in values if c not in order]))
                                    .alias("_v"))
             .select(*key, "_v.*"))
    fresh = first.join(target.select(*key).distinct(), key, "left_anti")
    return assign_ids(fresh, order, base)
