"""Semi and anti joins against a set of IDs encoded as a bitmap.

A batch can easily have too many IDs to broadcast as rows, which forces a full shuffle of the table
being filtered. The bitmap packs up to 64 consecutive IDs into one row. Membership is exact for any
IDs, and Spark still broadcasts the bitmap only if it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.session import materialize


def join_ids(
    rows: DataFrame, ids_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join `rows` with `ids_df` on the integer column `key`. Nulls never match."""
    word_index = F.expr(f"shiftright(bigint({key}), 6)")
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap_df = materialize(
        ids_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    return rows.join(
        bitmap_df,
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )
