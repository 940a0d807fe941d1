"""Order-preserving lookup of word arrays in a vocabulary table."""

import json
import zlib

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodlake.operators.joins import join_lookup
from moodlake.sources.scratch import materialize

MAX_INLINE_WORDS = 100_000


class Vocabulary:
    """Lookup table that maps unique words to values and is applied to arrays of words.

    Tables of up to `MAX_INLINE_WORDS` entries are inlined in the query as a literal, so lookups
    need no shuffle at any input size, in batch or streaming. Larger tables fall back to an
    equivalent explode and join, which streams must apply per micro-batch.
    """

    def __init__(self, table: DataFrame, word: Column, value: Column) -> None:
        self._table = table.select(word.alias("word"), value.alias("value"))
        as_json = self._table.select(
            "word", F.to_json(F.create_map("word", "value")).alias("map")
        )
        entries = as_json.limit(MAX_INLINE_WORDS + 1).collect()
        self._bucket_count = len(entries) // 2 + 1
        self._buckets = (
            self._inline(entries) if len(entries) <= MAX_INLINE_WORDS else None
        )

    def look_up(self, rows: DataFrame, words: Column, output: str) -> DataFrame:
        """Add an `output` array with each word's value, or null for out-of-vocabulary words."""
        if self._buckets is None:
            return self._look_up_by_join(rows, words, output)

        def get_value(word: Column) -> Column:
            bucket = F.crc32(word.cast("binary")) % self._bucket_count
            return self._buckets[bucket.cast("int")][word]

        return rows.withColumn(output, F.transform(words, get_value))

    def _inline(self, entries: list[Row]) -> Column:
        # Spark map lookups are linear scans, so hash the entries into many small buckets.
        buckets: list[dict] = [{} for _ in range(self._bucket_count)]
        for word, entry in entries:
            buckets[zlib.crc32(word.encode()) % self._bucket_count].update(
                json.loads(entry)
            )
        value_type = self._table.schema["value"].dataType.simpleString()
        return F.from_json(
            F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
        )

    def _look_up_by_join(
        self, rows: DataFrame, words: Column, output: str
    ) -> DataFrame:
        if rows.isStreaming:
            raise ValueError(
                "apply a word table this large to each batch, as stream_enriched does"
            )
        # Rows have no natural key. Materialize the generated ids so task retries can't change them.
        indexed = materialize(
            rows.withColumn("_row", F.monotonically_increasing_id()), "texts"
        )
        exploded = indexed.select("_row", F.posexplode(words).alias("position", "word"))
        sorted_entries = F.array_sort(F.collect_list(F.struct("position", "value")))
        joined = join_lookup(exploded, self._table, "word", "left")
        values = joined.groupBy("_row").agg(sorted_entries["value"].alias(output))
        empty_default = F.when(
            words.isNotNull(), F.array().cast(values.schema[output].dataType)
        )
        return indexed.join(values, "_row", "left").select(
            *rows.columns, F.coalesce(output, empty_default).alias(output)
        )
