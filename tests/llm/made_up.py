"""Synthetic test documents generated from random syllables."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattlake.operators.frames import literal_frame

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ñé".split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "🌞 \x00    ", "12 34 !?"]


def words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables))


def create_documents_df(
    spark: SparkSession, rows: Sequence[Sequence], *extra_fields: str
) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id`, `text` and any extra DDL fields."""
    return literal_frame(
        spark, rows, ", ".join(["doc_id long", "text string", *extra_fields])
    )


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns plus one whose name needs quoting, each filled with its own name."""
    return df.withColumns({name: lit(name) for name in (*column_names, "a.b c")})
