"""Size-limited text sampling for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from wattlake.functions.hashing import hash_to_uniform


@dataclass(frozen=True)
class SampleLimit:
    """Limits a sample to `rows` untruncated texts and an expected total size of `text_bytes`."""

    rows: int
    text_bytes: int

    def rate(self, total_rows: int, total_bytes: int, fraction: float = 1.0) -> float:
        """Return the sampling rate at which a dataset of this size fills `fraction` of the limit."""
        return fraction * min(
            self.rows / max(total_rows, 1), self.text_bytes / max(total_bytes, 1)
        )

    def draw(self, docs: DataFrame, rate: Column | float) -> pa.Table:
        """Collect a deduplicated sample in pseudorandom order.

        Selection and order are based on hashes of `text`, so neither depends on partitioning.
        """
        sampled = docs.filter(hash_to_uniform(xxhash64("text")) <= rate).distinct()
        with_sort_key = sampled.withColumn("_place", F.hash("text"))
        table = with_sort_key.toArrow()
        sort_keys = [(name, "ascending") for name in ("_place", *docs.columns)]
        return table.sort_by(sort_keys).slice(0, self.rows).drop_columns("_place")
