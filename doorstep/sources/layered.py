"""Versioned Parquet tables that store each update in a new directory, so writes are incremental.

Parquet has no ``MERGE``, and overwriting a table in place loses data if the job fails midway.
Each update is therefore written to ``layer-<version>`` and is committed once Spark writes its
``_SUCCESS`` marker. Committed data is never rewritten or deleted, so writes do not affect
concurrent readers. Only one writer at a time is supported.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, regexp_extract
from pyspark.sql.types import StructType

from doorstep.operators.lookup import materialize_and_measure
from doorstep.operators.sieve import BloomFilter, should_use_bloom_filter
from doorstep.operators.top import first_per_group
from doorstep.session import configured
from doorstep.sources import files
from doorstep.sources.tables import empty_table

_LAYER = "layer"
_SNAPSHOT = "snapshot"
_PART = "part"
_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# A small update can still touch many partitions, whose files a single task would write serially.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table that upserts rows by ``keys``, or an append-only log without keys.

    Keys must be unique and non-null within a layer. One key may be the ``partition`` column,
    which must hold plain strings. Readers then scan only the partitions they request.

    Every ``max_layers`` updates are compacted into a ``snapshot-<version>``. For a log, it holds
    only those updates; for a keyed table, it holds all rows of the partitions they modified.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    schema: StructType | None = None
    max_layers: int = 64
    partition: str | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self._committed(_LAYER), None)

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit ``rows`` as the next version, or as ``version`` unless it is already the latest."""
        latest = next(self._committed(_LAYER), -1)
        version = latest + 1 if version is None else version
        if version < latest:
            raise ValueError(
                f"Cannot write version {version}: {self.path} is at {latest}."
            )
        if version > latest:
            self._commit(rows, _LAYER, version)
        update_dirs, _ = self._folders(version)
        if len(update_dirs) >= self.max_layers:
            self._commit(self._compacted(update_dirs, version), _SNAPSHOT, version)

    def read(
        self,
        version: int | None = None,
        only: Callable[[DataFrame], DataFrame] = _identity,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, or the given ``partitions``, as of ``version`` (default: the latest).

        ``only`` filters rows by key before updates are merged, so other rows are not shuffled.
        Without it, a Bloom filter lets the unchanged rows of a large table bypass the join.
        """
        update_dirs, base_dirs = self._folders(version)
        if not self.keys:
            return only(self._load(update_dirs + base_dirs))
        # Read each partition from the newest base directory that contains it.
        base_paths = {
            name: path
            for base in base_dirs[::-1]
            for name, path in self._parts(base, partitions)
        }
        base_df = only(self._load(list(base_paths.values())))
        update_paths = [
            path
            for folder in update_dirs
            for _, path in self._parts(folder, partitions)
        ]
        if not update_paths:
            return base_df
        all_updates_df = self._load(update_paths)
        updates_df = only(all_updates_df)
        if only is _identity and should_use_bloom_filter(base_df):
            candidates_df, unmatched_df = BloomFilter(
                all_updates_df.select(*self.keys)
            ).split(base_df)
            unchanged_df = candidates_df.join(
                updates_df, list(self.keys), "left_anti"
            ).unionByName(unmatched_df)
        else:
            unchanged_df = base_df.join(updates_df, list(self.keys), "left_anti")
        if len(update_dirs) > 1:
            layer_version = regexp_extract(
                "_metadata.file_path", rf".*/{_LAYER}-(\d+)/", 1
            ).cast("long")
            versioned_df = only(all_updates_df.withColumn("_layer", layer_version))
            updates_df = first_per_group(
                versioned_df, self.keys, [desc("_layer")]
            ).drop("_layer")
        return updates_df.unionByName(unchanged_df)

    def matching(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows whose keys appear in ``rows``.

        The range of the first key is pushed down to the scan to skip data clustered outside it.
        If the keys are too large to broadcast, a Bloom filter prunes rows before the shuffle.
        """
        first_key = col(self.keys[0])
        lookup_keys = materialize_and_measure(
            rows.select(*self.keys).distinct(),
            low=F.min(first_key),
            high=F.max(first_key),
        )
        bloom_filter = None if lookup_keys.is_small else BloomFilter(lookup_keys.table)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            candidates_df = df.filter(
                first_key.between(lookup_keys.figures.low, lookup_keys.figures.high)
            )
            candidates_df = (
                bloom_filter.candidates(candidates_df)
                if bloom_filter
                else candidates_df
            )
            return candidates_df.join(
                lookup_keys.for_join(), list(self.keys), "left_semi"
            )

        return self.read(version, filter_by_keys)

    def written(self, version: int) -> DataFrame:
        """Return the rows written by the update ``version``."""
        return self._load([self._folder(_LAYER, version)])

    def touched(self, since: int, version: int) -> set[str]:
        """Return the partitions modified after ``since``, up to and including ``version``."""
        return {
            name
            for layer in self._layers(since, version)
            for name, _ in self._parts(layer)
        }

    def _compacted(self, update_dirs: Sequence[str], version: int) -> DataFrame:
        if not self.keys:
            return self._load(update_dirs).hint("rebalance")
        modified_partitions = {
            name for folder in update_dirs for name, _ in self._parts(folder)
        }
        merged_df = self.read(version, partitions=modified_partitions)
        return merged_df if self.partition else merged_df.orderBy(*self.keys)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:010d}"

    def _committed(
        self, kind: str, after: int = -1, up_to: int | None = None
    ) -> Iterator[int]:
        """Yield committed versions newest first, so stopping early saves ``_SUCCESS`` checks."""
        for path in files.matching(self.spark, self.path, f"{kind}-*"):
            version = int(path.rpartition("-")[2])
            if version <= after:
                return
            if (up_to is None or version <= up_to) and files.exists(
                self.spark, f"{path}/_SUCCESS"
            ):
                yield version

    def _layers(self, after: int, up_to: int | None) -> list[str]:
        return [
            self._folder(_LAYER, version)
            for version in self._committed(_LAYER, after, up_to)
        ]

    def _folders(self, version: int | None) -> tuple[list[str], list[str]]:
        """Return the update directories and the base directories, each newest first.

        Updates are the layers since the last snapshot. Bases are the snapshots and the first layer.
        """
        snapshots = list(self._committed(_SNAPSHOT, up_to=version))
        initial_layers = self._layers(-1, snapshots[-1] if snapshots else version)
        update_dirs = (
            self._layers(snapshots[0], version) if snapshots else initial_layers[:-1]
        )
        return update_dirs, [
            *(self._folder(_SNAPSHOT, v) for v in snapshots),
            *initial_layers[-1:],
        ]

    def _parts(
        self, folder: str, partitions: Collection[str] | None = None
    ) -> list[tuple[str, str]]:
        """Return ``(name, path)`` for each requested partition, or the folder if unpartitioned."""
        if not self.partition:
            return [("", folder)]
        paths = files.matching(self.spark, folder, f"{_PART}=*")
        named_paths = ((path.rpartition("=")[2], path) for path in paths)
        return [
            (name, path)
            for name, path in named_paths
            if partitions is None or name in partitions
        ]

    def _commit(self, rows: DataFrame, kind: str, version: int) -> None:
        writer = rows.write
        if self.partition:
            partitioned_df = rows.withColumn(_PART, col(self.partition)).hint(
                "rebalance", _PART
            )
            writer = partitioned_df.write.partitionBy(_PART).option(
                "partitionOverwriteMode", "static"
            )
        # Overwriting is safe: any existing files come from an attempt that failed before committing.
        writer = writer.mode("overwrite").option(_MARK_SUCCESS_KEY, True)
        with configured(
            rows.sparkSession, _SMALL_PARTITION_CONF if self.partition else {}
        ):
            writer.parquet(self._folder(kind, version))

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*folders, recursiveFileLookup=True)
        if self.schema is None:
            raise files.MissingInputError(
                f"No table found: nothing is stored in {self.path}."
            )
        return empty_table(self.spark, self.schema)
