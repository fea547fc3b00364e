"""A size-bounded broadcast bitmap that filters out most non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, call_function, lit, shiftright

from evenkeel.llm.tasks import ship_library

# 64 MB. Too many keys for this size raise the false positive rate, adding work for the exact match downstream.
MAX_BITS = 1 << 29


@dataclass(frozen=True)
class Sieve:
    """Single-hash Bloom filter over 64-bit hashes, with no false negatives and few false positives."""

    bitmap: Broadcast

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, bits_per_row: int = 64) -> "Sieve":
        ship_library(df.sparkSession)
        n_buckets = min(MAX_BITS, bits_per_row << df.count().bit_length()) // 64
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        buckets = (
            df.groupBy(shiftright(key_hash, 6).bitwiseAND(n_buckets - 1).cast("int"))
            .agg(bit_or(bit_mask))
            .toArrow()
        )
        bitmap = np.zeros(n_buckets, np.int64)
        bitmap[buckets[0].to_numpy()] = buckets[1].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(bitmap))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bitmap = self.bitmap.value
        return bitmap[hashes >> 6 & len(bitmap) - 1] >> (hashes & 63) & 1 == 1

    def may_hold(self, key_hash: Column) -> Column:
        """Apply ``passes`` as a column expression. Only the hash leaves the JVM."""

        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.passes(hashes.to_numpy()))

        # Mark the UDF nondeterministic so the optimizer does not copy the filter to the other side of a join.
        return arrow_udf(might_contain, "boolean").asNondeterministic()(key_hash)
