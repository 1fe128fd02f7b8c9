"""Long <-> wide reshaping with explicit value lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(df: DataFrame, keys: list[str], name: str, value: str, values: list[str]) -> DataFrame:
    """Long to wide: a column per entry of ``values``; absent cells are null.

    A key that would fill one cell twice raises an error instead of picking a value. The
    guard is a count per cell computed in the same aggregation, so it costs no extra pass.
    """
    aggs, guards = [], []
    for v in values:
        hit = F.col(name) == v
        aggs.append(F.max(F.when(hit, F.col(value))).alias(v))
        guards.append(F.count(F.when(hit, F.lit(1))).alias(f"_n_{v}"))
    g = df.groupBy(*keys).agg(*aggs, *guards)
    dup = None
    for v in values:
        c = F.col(f"_n_{v}") > 1
        dup = c if dup is None else (dup | c)
    checked = F.when(dup, F.raise_error(F.lit(f"to_wide: duplicate cell in column {name}")))
    return g.select(*keys, *[F.coalesce(checked.cast(g.schema[v].dataType), F.col(v)).alias(v)
                             for v in values])


def to_long(df: DataFrame, keys: list[str], cols: list[str], name: str, value: str) -> DataFrame:
    """Wide to long, keeping nulls: one row per key and listed column."""
    return df.unpivot(keys, cols, name, value)


def union_extracts(dfs: list[DataFrame]) -> DataFrame:
    """Append extracts by column name, keeping duplicates; a missing column is an error."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def select_range(df: DataFrame, keys: list[str], first: str, last: str,
                 rename: dict[str, str] | None = None) -> DataFrame:
    """Keep ``keys`` and the run of adjacent columns from ``first`` to ``last`` (inclusive),
    optionally renaming some of them."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    run = cols[min(i, j): max(i, j) + 1]
    rename = rename or {}
    return df.select(*keys, *[F.col(c).alias(rename.get(c, c)) for c in run if c not in keys])


def order_categories(df: DataFrame, col: str, levels: list[str], rank: str = "rank") -> DataFrame:
    """Add the 1-based position of ``col`` in ``levels`` (null for other values)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col))
    return df.withColumn(rank, F.when(pos > 0, pos.cast("int")))
