"""Keep a stored cleaned table consistent with a full recompute as scan batches arrive.

A single scan can shift the median weight, its segment's outlier bounds and its van's later
outcomes, so any record may change. Cleaning is therefore recomputed for each batch, but only the
changed deliveries are upserted. Change detection compares a few narrow columns, which avoids a
full shuffle of the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, struct, when

from doorstep.jobs.merging import HISTORY, ORIGIN_COLUMNS, SCAN, with_origin
from doorstep.operators.cleaning import clean
from doorstep.operators.sieve import BloomFilter
from doorstep.schema import CLEANED_COLUMNS
from doorstep.scratch import stage_to_parquet
from doorstep.sources.layered import LayeredTable

# Columns that cleaning can change even when the same source record survives deduplication.
_DERIVED_COLUMNS = ("delivery_outcome", "package_weight_kg", "is_outlier")


class CleanedStore:
    """Stores all received records in ``records`` and their cleaned output in ``cleaned``.

    Batches may arrive out of order or be replayed, and an interrupted refresh is safe to rerun.
    """

    def __init__(self, spark: SparkSession, base_dir: str, aliases: DataFrame):
        self._aliases = aliases
        self._records = LayeredTable(spark, f"{base_dir}/records", ORIGIN_COLUMNS)
        self._cleaned = LayeredTable(spark, f"{base_dir}/cleaned", ["key"])

    def start(self, history: DataFrame) -> None:
        """Store the cleaned ``history`` as the change-tracking baseline, unless one exists."""
        if self._cleaned.version() is None:
            self._records.write(with_origin(history, HISTORY), 0)
            self._cleaned.write(
                self._full_cleaning().withColumn("change_kind", lit("same"))
            )

    def refresh(self, scans: DataFrame) -> None:
        """Apply a batch of scans. Raises ``MissingInputError`` if called before ``start``."""
        stored = self._cleaned.read()
        self._records.write(with_origin(scans, SCAN).distinct())
        recomputed = self._full_cleaning()
        # Put a numeric column first so that the join's sort rarely has to compare whole rows.
        compare_cols = [
            "origin_id",
            "key",
            struct("origin", "zone_id", *_DERIVED_COLUMNS).alias("state"),
        ]
        current = recomputed.select(compare_cols)
        previous = stored.select(compare_cols)
        changed_keys = stage_to_parquet(
            current.join(previous, current.columns, "left_anti").select("key")
        )
        baseline = self._cleaned.matching(changed_keys, 0)
        baseline_values = baseline.select(
            "key", struct(*_DERIVED_COLUMNS).alias("first")
        )
        change_kind = (
            when(isnull("first"), "new")
            .when(col("origin") == SCAN, "replaced")
            .when(struct(*_DERIVED_COLUMNS) != col("first"), "revised")
            .otherwise("same")
        )
        changed = (
            BloomFilter(changed_keys)
            .candidates(recomputed)
            .join(changed_keys, "key", "left_semi")
        )
        upserts = changed.join(baseline_values, "key", "left").withColumn(
            "change_kind", change_kind
        )
        self._cleaned.write(upserts.select(*stored.columns))

    def read(self) -> DataFrame:
        """Return the cleaned deliveries with their origin and ``change_kind`` since ``start``.

        ``change_kind`` is ``new``, ``replaced`` (by a scan), ``revised`` (a derived value changed)
        or ``same``.
        """
        return self._cleaned.read().select(
            *CLEANED_COLUMNS, *ORIGIN_COLUMNS, "change_kind"
        )

    def _full_cleaning(self) -> DataFrame:
        # Scans never overwrite history records, so version 0 can be read directly without merging.
        records = self._records.written(0)
        if self._records.version():
            scans = self._records.read(only=lambda df: df.filter(col("origin") == SCAN))
            records = records.unionByName(stage_to_parquet(scans))
        sequenced = records.withColumn(
            "row_seq", struct(col("origin") == SCAN, "origin_id")
        )
        # Records with a null id count as one delivery, under a key that cannot collide with any id.
        key = coalesce(concat(lit("="), "delivery_id"), lit("")).alias("key")
        return clean(sequenced, self._aliases, is_stored=True).select(
            key, *CLEANED_COLUMNS, *ORIGIN_COLUMNS
        )
