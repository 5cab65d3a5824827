"""Telling rows that a small set of ids concerns from the many it does not.

Joining long texts with a few ids would shuffle every text. A bit map of fixed size,
2**23 bits, first names the rows whose id may be in the set; only those are joined,
and all others pass by. With very many ids the map fills up and more rows are joined
than need be, but the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitpath.llm.storage import saved

_BITS = 23


def _place(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - _BITS)


def may_be_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test for values of the one bigint column of ``ids``: never false for one of them.

    Null is in no set.
    """
    place = _place(F.col(ids.columns[0]))
    bits = ids.groupBy(F.shiftright(place, 6).alias("id")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))).alias("bits")
    )
    every = ids.sparkSession.range(1 << (_BITS - 6)).join(bits, "id", "left")
    pairs = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    table = saved(every.agg(F.transform(pairs, lambda p: p["bits"]).alias("bits")), "members")

    def test(value: Column) -> Column:
        place = _place(value)
        word = F.get(table.select("bits").scalar(), F.shiftright(place, 6).cast("int"))
        return value.isNotNull() & (F.getbit(word, (place % 64).cast("int")) == 1)

    return test


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` (bigint) is not in the stored ``ids``."""
    maybe = may_be_in(ids)(F.col("doc_id"))
    return docs.where(~maybe).unionByName(docs.where(maybe).join(ids, "doc_id", "left_anti").select(*docs.columns))
