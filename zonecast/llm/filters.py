"""A fixed-size membership filter, to keep texts that a join would drop out of its shuffle.

The filter may let strangers through but never loses a member, so a join
behind it gives the same rows.  Its size is constant: on very large inputs it
lets more through, and the join does all the work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.text import mix
from zonecast.session import use_small_batches

#: Bits of the filter: 4 MB.
BITS = 1 << 25


class Members:
    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def contains(self, ids: np.ndarray) -> np.ndarray:
        at = place(ids)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def place(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) & np.uint64(BITS - 1)).astype(np.int64)


def member_filter(ids: DataFrame) -> Broadcast:
    """A broadcast filter that contains every value of ``ids`` (one column of type long, no nulls)."""
    (name,) = ids.columns

    def mark(batches):
        for batch in batches:
            at = place(batch.column(name).to_numpy(zero_copy_only=False))
            bit = (np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(bit)], ["word", "bits"])

    marked = ids.mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(BITS // 64, np.int64)
    words[marked.column("word").to_numpy()] = marked.column("bits").to_numpy()
    return ids.sparkSession.sparkContext.broadcast(Members(words.view(np.uint8)))


def parted(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as rows whose doc_id may be among ``ids`` and rows whose doc_id is null or surely isn't.

    Only the first part needs a join with ``ids``; the texts of the second stay where they are read.
    """
    use_small_batches(docs.sparkSession)
    known = member_filter(ids)

    def part(member: bool) -> DataFrame:
        def run(batches):
            for batch in batches:
                column = batch.column("doc_id")
                there = column.is_valid().to_numpy(zero_copy_only=False)
                there &= known.value.contains(column.fill_null(0).to_numpy(zero_copy_only=False))
                yield batch.filter(pa.array(there == member))

        return docs.mapInArrow(run, docs.schema)

    return part(True), part(False)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't among ``ids`` (one column); rows without an id stay."""
    maybe, others = parted(docs, ids)
    return maybe.join(ids.toDF("doc_id"), "doc_id", "left_anti").select(*docs.columns).unionByName(others)
