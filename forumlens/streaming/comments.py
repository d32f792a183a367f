"""Per-site sentiment class counts from a stream of comments.

The stream drops repeats of a comment by ``(sites, id)`` (only these keys stay in
state). Each micro-batch is scored by the same lexicon join as the batch reports, and
its counts are added to the version before it, so a replayed batch rebuilds the same
version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.comments import comment_polarity, sentiment_per_site
from forumlens.sources.store import VersionedStore
from forumlens.streaming.common import file_stream, latest_or_empty, run_available

SENTIMENT_COUNTS_SCHEMA = (
    "sites string, positive_count bigint, negative_count bigint, very_positive_count bigint, "
    "very_negative_count bigint"
)


def _add_counts(spark: SparkSession, lexicon: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    store = VersionedStore(spark, out, key=("sites",))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = sentiment_per_site(comment_polarity(batch, lexicon))
        earlier = [v for v in store.versions() if v < batch_id]
        if earlier:
            both = store.read(earlier[-1]).unionByName(counts)
            counts = both.groupBy("sites").agg(*[F.sum(c).alias(c) for c in counts.columns if c != "sites"])
        store.write_version(counts, batch_id)

    return write


def run_sentiment_per_site(spark: SparkSession, source: str, pattern: str, lexicon: DataFrame,
                           out: str, checkpoint: str) -> DataFrame:
    """Consume the comment files available under ``source`` and return the current counts."""
    comments = file_stream(spark, source, pattern).select("sites", "id", "text").dropDuplicates(["sites", "id"])
    run_available(comments.writeStream.foreachBatch(_add_counts(spark, lexicon, out)), checkpoint)
    return latest_or_empty(spark, out, SENTIMENT_COUNTS_SCHEMA)
