"""A map of bits that tells which of very many hashes may be among some wanted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_possible(rows: DataFrame, wanted: DataFrame, column: str, mark: str) -> DataFrame:
    """Add ``mark``: false only if the row's hash isn't wanted, so that most rows need no shuffle to find out.

    The wanted hashes set bits in a map of fixed size, 8 MB at most, which every
    task gets. Rows that share a bit with a wanted one are marked too.
    """
    bit = F.pmod(column, F.lit(1 << 26))
    bits = (wanted.groupBy(F.bitmap_bucket_number(bit).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.bitmap_bit_position(bit) / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.getbit(byte.cast("int"), (F.bitmap_bit_position(bit) % 8).cast("int")) == 1
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == F.col("_bucket"), "left")
            .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(mark)))
