"""Row filtering by a set of ids, packed into a bitmap so that the join rarely needs a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.scratch import stage


def semi_join_ids(df: DataFrame, row_id: Column, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose integer id appears in the ``id`` column of ``ids_df``. The join is null-safe."""
    return _join_bitmap(df, row_id, ids_df, "left_semi")


def anti_join_ids(df: DataFrame, row_id: Column, ids_df: DataFrame) -> DataFrame:
    """Return the rows that `semi_join_ids` filters out."""
    return _join_bitmap(df, row_id, ids_df, "left_anti")


def _join_bitmap(
    df: DataFrame, row_id: Column, ids_df: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to a bitmap that packs 64 consecutive ids into each word.

    The bitmap is staged so that Spark knows its actual size. Spark broadcasts it if it is within the
    session's threshold, and otherwise shuffles by word index, so other columns cannot cause skew.
    """
    words_df = ids_df.groupBy(_word(F.col("id")).alias("word")).agg(
        F.bit_or(_bit_mask(F.col("id"))).alias("bits")
    )
    bitmap_df = stage(
        words_df.toDF("_bitmap_word", "_bitmap_bits").hint("rebalance"), "id-bitmap"
    )
    is_set = bitmap_df[1].bitwiseAND(_bit_mask(row_id)) != 0
    return df.join(bitmap_df, _word(row_id).eqNullSafe(bitmap_df[0]) & is_set, how)


def _word(row_id: Column) -> Column:
    return F.shiftright(row_id.cast("long"), 6)


def _bit_mask(row_id: Column) -> Column:
    bit_index = F.coalesce(row_id.cast("long").bitwiseAND(63), F.lit(0)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
