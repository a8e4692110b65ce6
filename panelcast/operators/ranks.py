"""Ranks within groups (normally eras) that stay balanced when one group is huge.

A plain ``rank().over(Window.partitionBy("era"))`` sends a whole era to one
task.  Here each group is cut into blocks that are ranked apart:

1. About one row in ``block_rows``, chosen by a hash, starts a new block.  The
   choice depends on the row alone, so a retried task finds the same blocks.
2. The rows are counted by block.  That table has a few rows per group and is
   broadcast; it gives each block the number of rows before it.
3. One shuffle brings the rows of a block together, and a window ranks them.

Where ties are ordered by id, blocks are ranges of value and id, so the rows of
a very frequent value are spread too.  Where ties share their mean place, a value
that starts a block has a block of its own, whose rows need no window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.stats import with_ppf

DEFAULT_BLOCK_ROWS = 2_000_000
DEFAULT_MAX_BLOCKS = 4096
_ALL = "_all_rows"


def _groups(group: Sequence[str] | str | None) -> list[str]:
    if group is None:
        return []
    return [group] if isinstance(group, str) else list(group)


def _in_blocks(df: DataFrame, group: Sequence[str], order: Sequence[str], block_rows: int, own_blocks: bool = False) -> DataFrame:
    """Add ``_block``, which is unique in the table, with its ``_size``, the rows ``_earlier`` in the group,
    the group's count ``_n`` of rows that have a place and its count ``_n_all`` of all rows.

    Rows that lack a group or a value have no place: their ``_earlier`` is null and their blocks are small.
    With ``own_blocks`` each start has a block (``_own``) without other values.
    """
    group, at = list(group), F.struct(*order)
    placed = F.lit(True)
    for c in [*group, *order[:max(1, len(order) - 1)]]:
        placed = placed & F.col(c).isNotNull()
    starts = (df.where(placed & (F.pmod(F.xxhash64(*df.columns), F.lit(block_rows)) == 0))
              .groupBy(*group).agg(F.collect_set(at).alias("_starts")))
    # Both broadcast tables hold about one row or count for every `block_rows` rows, and one for each group.
    split = df.join(F.broadcast(starts), group, "left")
    number = F.size(F.filter("_starts", lambda start: start <= at))
    if own_blocks:
        number = number + F.size(F.filter("_starts", lambda start: start < at))
    number = F.when(F.col("_starts").isNull(), F.lit(0)).otherwise(number)
    split = split.withColumn("_range", F.when(placed, number).otherwise(F.lit(-1))).drop("_starts")
    sizes = split.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    whole, size = Window.partitionBy(*group), F.when(F.col("_range") >= 0, F.col("_size"))
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    table = sizes.select(
        *group, "_range", "_size", F.when(F.col("_range") >= 0, F.coalesce(F.sum(size).over(before), F.lit(0))).alias("_earlier"),
        F.sum(size).over(whole).alias("_n"), F.sum("_size").over(whole).alias("_n_all"),
        F.row_number().over(Window.orderBy(*group, "_range")).alias("_block"))
    own = F.lit(own_blocks) & (F.col("_range") % 2 == 1)
    spread = -F.lit(1) - F.pmod(F.xxhash64(*df.columns), F.lit(DEFAULT_MAX_BLOCKS)).cast("int")
    return (split.join(F.broadcast(table), [*group, "_range"], "left").withColumn("_own", own)
            .withColumn("_block", F.when(F.col("_earlier").isNull() | F.col("_own"), spread).otherwise(F.col("_block"))).drop("_range"))


def _numbered_ties(df: DataFrame, keys: Sequence[str], tie_col: str, out: str, block_rows: int) -> DataFrame:
    """Add ``out``: the 1-based place by ``tie_col`` among the rows that are equal in ``keys``."""
    return _numbered(_in_blocks(df, keys, [tie_col], block_rows), [tie_col], out).drop("_n", "_n_all")


def _numbered(blocks: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    return blocks.withColumn(out, F.col("_earlier") + place).drop("_block", "_size", "_earlier", "_own")


def with_rank(df: DataFrame, value: str, group: Sequence[str] | str | None = None,
              ties: str = "average", tie_col: str = "id", rank_col: str = "_rank",
              count_col: str = "_n", block_rows: int = DEFAULT_BLOCK_ROWS, all_col: str | None = None) -> DataFrame:
    """Add the 1-based ascending rank of ``value`` within ``group`` and the
    group's non-null count.  Nulls get a null rank and count, and are not
    counted, except in ``all_col``.

    ``ties="average"`` gives tied values the mean of their positions;
    ``ties="ordinal"`` orders ties by ``tie_col``.
    """
    g = _groups(group)
    base = df if g else df.withColumn(_ALL, F.lit(0))
    g = g or [_ALL]
    if ties == "ordinal":
        out = _numbered(_in_blocks(base, g, [value, tie_col], block_rows), [value, tie_col], "_place")
        rank = F.col("_place").cast("double")
    elif ties == "average":
        inside = Window.partitionBy("_block")
        out = (_in_blocks(base, g, [value], block_rows, own_blocks=True)
               .withColumn("_place", F.rank().over(inside.orderBy(value)))
               .withColumn("_ties", F.count(F.lit(1)).over(Window.partitionBy("_block", value))))
        rank = F.col("_earlier") + F.when(F.col("_own"), (F.col("_size") + F.lit(1)) / F.lit(2.0)).otherwise(
            F.col("_place") + (F.col("_ties") - F.lit(1)) / F.lit(2.0))
    else:
        raise ValueError(f"unknown ties rule {ties!r}: use 'average' or 'ordinal'")
    there = F.col(value).isNotNull()
    found = {rank_col: F.when(there, rank), count_col: F.when(there, F.col("_n"))}
    if all_col:
        found[all_col] = F.col("_n_all")
    return out.select(*df.columns, *[v.alias(k) for k, v in found.items()])


def ranked_values(df: DataFrame, value: str, group: Sequence[str], stats: DataFrame, sums: Sequence[Column],
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per group and distinct value: its average-tie rank ``_rank``, the number of rows ``_cnt``,
    the group's count ``_n`` and the given ``sums`` over the value's rows.

    Statistics that need a row's rank and sums of its other columns start from here, so
    that no rank has to be joined back to the rows.  ``stats`` has one row per group with
    the least and greatest value, ``_lo`` and ``_hi``, and the count ``_n`` of values.
    """
    g = list(group)
    blocks = F.least(F.lit(DEFAULT_MAX_BLOCKS), F.ceil(F.col("_n") / F.lit(block_rows)))
    span = F.col("_hi") - F.col("_lo")
    block = F.when(span > 0, F.least(blocks - 1, F.floor((F.col(value) - F.col("_lo")) / span * blocks))).otherwise(F.lit(0))
    # One row per group.
    rows = df.where(F.col(value).isNotNull()).join(F.broadcast(stats.select(*g, "_lo", "_hi", "_n")), g)
    rows = rows.withColumn("_blk", block.cast("int"))
    values = rows.groupBy(*g, "_blk", value).agg(F.count(F.lit(1)).alias("_cnt"), F.first("_n").alias("_n"), *sums)
    inside = Window.partitionBy(*g, "_blk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_cnt").over(inside), F.lit(0))
    sizes = rows.where(F.col("_n") > block_rows).groupBy(*g, "_blk").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    # At most `DEFAULT_MAX_BLOCKS` rows for each group that is cut at all.
    offsets = sizes.select(*g, "_blk", F.sum("_size").over(earlier).alias("_earlier"))
    ranked = values.withColumn("_before", before)
    if not stats.where(F.col("_n") > block_rows).isEmpty():
        ranked = ranked.join(F.broadcast(offsets), [*g, "_blk"], "left").withColumn(
            "_before", F.col("_before") + F.coalesce("_earlier", F.lit(0))).drop("_earlier")
    return ranked.withColumn("_rank", F.col("_before") + (F.col("_cnt") + F.lit(1)) / F.lit(2.0)).drop("_before", "_blk")


def pct_rank_col(rank_col: str = "_rank", count_col: str = "_n") -> Column:
    return F.col(rank_col) / F.col(count_col)


def era_pct_rank(df: DataFrame, value: str, group: Sequence[str] | str = "era",
                 out: str = "pct") -> DataFrame:
    """Average-tie rank divided by the group's non-null count, in (0, 1]."""
    r = with_rank(df, value, group, "average")
    return r.withColumn(out, pct_rank_col()).drop("_rank", "_n")


def global_pct_rank(df: DataFrame, value: str, out: str = "pct") -> DataFrame:
    """The same percentile rank over the whole table (no group)."""
    return era_pct_rank(df, value, None, out)


def uniform_rank(df: DataFrame, value: str, group: Sequence[str] | str = "era",
                 out: str = "u", tie_col: str = "id", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(ordinal rank - 0.5) / n with ties by ``tie_col``; n counts null rows
    too, since nulls sort last."""
    r = with_rank(df, value, group, "ordinal", tie_col, block_rows=block_rows, all_col="_n_all")
    return r.withColumn(out, (F.col("_rank") - F.lit(0.5)) / F.col("_n_all")).drop("_rank", "_n", "_n_all")


def gaussianize(df: DataFrame, value: str, group: Sequence[str] | str = "era",
                out: str = "g", ties: str = "average", tie_col: str = "id") -> DataFrame:
    """Normal scores ppf((rank - 0.5) / n) among the group's non-null values."""
    r = with_rank(df, value, group, ties, tie_col)
    return with_ppf(r, (F.col("_rank") - F.lit(0.5)) / F.col("_n"), out).drop("_rank", "_n")
