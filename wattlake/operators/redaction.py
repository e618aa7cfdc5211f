"""Name redaction for delimited text that cannot be reliably parsed into fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    from_json,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from wattlake.operators.joins import Lookup

# Matches text up to and including the next comma or semicolon.
SEGMENT_PATTERN = "[^,;]*+[,;]"


class Redactor:
    """Redacts each `name` wherever it is delimited by commas, semicolons or the text boundaries.

    Quotes are ignored, since the quoting may be malformed. A name also matches if its non-ASCII
    characters were replaced with U+FFFD. Matching joins n-grams of text segments to the names, so
    it scales to any number of texts and names.
    """

    def __init__(self, names: DataFrame) -> None:
        misdecoded = regexp_replace(
            "name", r"[^\x00-\x7F]", "\N{REPLACEMENT CHARACTER}"
        )
        variants = names.select(explode(array("name", misdecoded)).alias("name"))
        keys = variants.select(_match_key(_pieces("name")).alias("key")).distinct()
        self._keys = Lookup(keys.filter(col("key").rlike("[^,]")), ["key"])
        # Safe to collect: the longest name bounds the number of distinct segment counts.
        widths = self._keys.rows.select(regexp_count("key", lit(","))).distinct()
        self._widths = [width for (width,) in widths.collect()]

    def add_to(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `_redacted`: the text with names removed, or null if it contains none."""
        df = df.withColumn("_text", text)
        redactions = Lookup(
            self._changes(df.select("_text").dropna().distinct()), ["_text"]
        )
        return redactions.add_to(df, "left").drop("_text")

    def add_to_json(self, df: DataFrame, json_text: Column) -> DataFrame:
        """Like `add_to`, but redact the values of a JSON object of strings."""
        df = df.withColumn("_json", json_text)
        objects = df.select("_json").dropna().distinct()
        entries = objects.select(
            "_json", posexplode(from_json("_json", "map<string, string>"))
        )
        value = nullif(coalesce("_redacted", "value"), lit("")).alias("value")
        sorted_entries = sort_array(collect_list(struct("pos", "key", value)))
        redacted_json = to_json(
            map_from_arrays(sorted_entries["key"], sorted_entries["value"])
        )
        redactions = (
            self.add_to(entries, col("value"))
            .groupBy("_json")
            .agg(when(count("_redacted") > 0, redacted_json).alias("_redacted"))
        )
        return Lookup(redactions.dropna(), ["_json"]).add_to(df, "left").drop("_json")

    def _changes(self, texts: DataFrame) -> DataFrame:
        start = col("first")
        width = col("width")
        num_segments = size("pieces")
        ngrams = (
            texts.withColumn("pieces", _pieces("_text"))
            .withColumn("width", explode(lit(self._widths).cast("array<int>")))
            .filter(width <= num_segments)
            .withColumn("first", explode(sequence(lit(0), num_segments - width)))
            .withColumn("key", _match_key(F.slice("pieces", start + 1, width)))
        )
        span = struct(start, (start + width - 1).alias("last"))
        matches = (
            self._keys.add_to(ngrams)
            .groupBy("_text")
            .agg(collect_list(span).alias("runs"))
        )

        def redact_segment(segment: Column, index: Column) -> Column:
            name_continues = exists(
                "runs", lambda span: index.between(span["first"], span["last"] - 1)
            )
            ends_name = array_contains(col("runs")["last"], index)
            return (
                when(name_continues, "")
                .when(ends_name, right(segment, lit(1)))
                .otherwise(segment)
            )

        redacted = array_join(transform(_pieces("_text"), redact_segment), "")
        return matches.select(
            "_text", regexp_replace(redacted, r",\z", "").alias("_redacted")
        )


def _pieces(text_col: str) -> Column:
    """Split text into segments that keep their delimiters, appending a comma to the last one."""
    return regexp_extract_all(concat(text_col, lit(",")), lit(SEGMENT_PATTERN), 0)


def _match_key(segments: Column) -> Column:
    """Build a join key from segments, stripping quotes and replacing semicolons with commas."""
    return translate(array_join(segments, ""), ';"', ",")
