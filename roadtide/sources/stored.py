"""Plain Parquet tables that are updated in batches and can recover from a mid-batch failure.

Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from roadtide.functions.text import quoted
from roadtide.operators.joins import Dimension
from roadtide.session import checkpoint, concurrent_partition_writers
from roadtide.sources.files import SUCCESS_MARKER, REPLACED, STAGED, Files

BatchId = str | int

# For large regions, coordinates and polygons exceed Parquet's dictionary limit and fall back to plain encoding.
PARQUET_CODEC = "zstd"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in fields
    )
    return spark.range(0).limit(0).selectExpr(*null_exprs)


def overwrite_partitions(
    writer: DataFrameWriter, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions that receive rows, and only after all tasks have succeeded."""
    writer.partitionBy(*partition_by).save(
        path, mode="overwrite", partitionOverwriteMode="dynamic"
    )


def resolve_read_paths(
    spark: SparkSession, table_path: str, dirs: Sequence[str], depth: int
) -> dict[str, list[str]]:
    """Map base paths to read paths for ``dirs`` of a :class:`PartitionedTable` with ``depth`` partition columns.

    A partially published batch is included in full, even if some files are still staged. No files are modified.
    """
    fs = Files(spark, table_path)
    batches = _find_interrupted_batches(fs, table_path)
    paths_by_base = {}
    if batches:
        replaced_files = {
            file for batch in batches.values() for file in batch["replaces"]
        }
        prefixes = tuple(f"{directory}/" for directory in dirs)
        for base_path in (
            table_path,
            *(f"{staging_dir}/rows" for staging_dir in batches),
        ):
            for file in fs.nested_names(base_path, depth + 1):
                if file not in replaced_files and f"{table_path}/{file}".startswith(
                    prefixes
                ):
                    paths_by_base.setdefault(base_path, []).append(
                        f"{base_path}/{file}"
                    )
    return paths_by_base or {table_path: list(dirs)}


class PartitionedTable:
    """A partitioned Parquet table with exactly-once writes per batch ID.

    Each batch's output is written once to ``_staged``, moved into the table, and then recorded
    with a commit marker in ``_applied``. The next writer completes any interrupted commit.

    Updates rewrite only the files that contain a changed key, without shuffling their other rows.
    The old files are moved to ``_replaced``, where a retention policy can expire them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = list(partition_by)
        self._files = Files(spark, path)

    def read(self, relative_paths: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partition directories or files, skipping missing ones."""
        names = (
            self._files.names(self._path)
            if relative_paths is None
            else self._existing(relative_paths)
        )
        if not names:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*(f"{self._path}/{name}" for name in names))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the existing rows that match ``keys``, which must include the partition columns."""
        if self._is_new():
            return self.read()
        candidate_keys = self._stored_among(keys)
        return candidate_keys.join_to(
            self.read(candidate_keys.figures["folders"]), keys.columns, "semi"
        )

    def is_pending(self, batch_id: BatchId) -> bool:
        """Recover any interrupted batches, then return whether this batch still needs to be applied."""
        self.recover()
        return not self._files.exists(_receipt(self._path, batch_id))

    def recover(self) -> None:
        """Publish any batches that were fully staged but not committed."""
        for staging_dir, batch in _find_interrupted_batches(
            self._files, self._path
        ).items():
            self._put_in_place(staging_dir, batch["id"], batch["replaces"])

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows so that each partition is written as a few files of bounded size."""
        return df.hint("rebalance", *self._partition_by).sortWithinPartitions(
            *self._partition_by
        )

    def append(
        self, df: DataFrame, batch_id: BatchId, is_arranged: bool = False
    ) -> list[str]:
        """Append rows without modifying existing files, and return the partition directories written to."""
        if not self.is_pending(batch_id):
            return []
        return self._commit(df if is_arranged else self.arranged(df), batch_id, [])

    def replace(self, keys: DataFrame, df: DataFrame, batch_id: BatchId) -> None:
        """Delete the existing rows :meth:`matching` these keys and insert ``df``."""
        if self.is_pending(batch_id):
            self._rewrite(keys, lambda _: self.arranged(df), batch_id)

    def merge(
        self,
        updates: DataFrame,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId,
        is_arranged: bool = False,
    ) -> None:
        """Upsert ``updates``, replacing rows matched on key and partition with ``merge_fn(matched, updates)``.

        If ``is_arranged`` is set, the result of ``merge_fn`` is written without rebalancing.
        """

        def apply_updates(matched: DataFrame) -> DataFrame:
            # A custom layout may take several passes, so checkpoint to avoid rescanning the table for each.
            matched = (
                checkpoint(matched) if is_arranged and not self._is_new() else matched
            )
            return (
                merge_fn(matched, updates)
                if is_arranged
                else self.arranged(merge_fn(matched, updates))
            )

        if self.is_pending(batch_id):
            updates = updates if self._is_new() else checkpoint(updates)
            self._rewrite(
                updates.select(*key_columns, *self._partition_by),
                apply_updates,
                batch_id,
            )

    def insert_new(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append the rows not already in the table. Input rows must be distinct; comparison is null-safe."""
        if self.is_pending(batch_id) and not self._is_new():
            row_struct = F.struct(*df.columns).alias("_row")
            batch = self._measured(df)
            existing = self.read(batch.figures["folders"]).select(row_struct)
            duplicates = existing.join(
                batch.hinted().select(row_struct), "_row", "semi"
            )
            df = (
                batch.rows.select(row_struct)
                .join(duplicates, "_row", "anti")
                .select("_row.*")
            )
        self.append(df, batch_id)

    def exchange(
        self, files: Sequence[str], df: DataFrame, max_rows_per_file: int
    ) -> None:
        """Replace the given data files with ``df``, keeping its partitioning and capping the rows per file."""
        self._commit(
            df,
            f"exchange-{uuid.uuid4().hex}",
            list(files),
            maxRecordsPerFile=max_rows_per_file,
        )

    def _rewrite(
        self,
        keys: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        batch_id: BatchId,
    ) -> None:
        if self._is_new():
            self._commit(update_fn(self.read()), batch_id, [])
            return
        candidate_keys = self._stored_among(keys)
        file_path = F.concat_ws(
            "/", self._folder(), F.substring_index(F.input_file_name(), "/", -1)
        )
        key_locations = self.read(candidate_keys.figures["folders"]).select(
            *keys.columns, file_path.alias("_file")
        )
        matched_keys = candidate_keys.join_to(key_locations, keys.columns, "semi")
        if not candidate_keys.fits_broadcast:
            # The matched keys alone may be small enough to broadcast, which avoids shuffling full rows.
            matched_keys = checkpoint(matched_keys.distinct())
            candidate_keys = Dimension(matched_keys.drop("_file"))
        files = sorted(matched_keys.agg(F.collect_set("_file")).first()[0])
        existing = self.read(files)
        updated = update_fn(candidate_keys.join_to(existing, keys.columns, "semi"))
        with concurrent_partition_writers(updated.sparkSession):
            self._commit(
                updated.unionByName(
                    candidate_keys.join_to(existing, keys.columns, "anti")
                ),
                batch_id,
                files,
            )

    def _commit(
        self,
        df: DataFrame,
        batch_id: BatchId,
        replaced_files: list[str],
        **options: int,
    ) -> list[str]:
        with self._files.scratch_folder(f"{self._path}/{STAGED}") as staging_dir:
            writer = df.write.options(compression=PARQUET_CODEC, **options)
            writer.partitionBy(*self._partition_by).parquet(f"{staging_dir}/rows")
            manifest = json.dumps({"id": batch_id, "replaces": replaced_files})
            self._files.write_text(f"{staging_dir}/batch.json", manifest)
            return self._put_in_place(staging_dir, batch_id, replaced_files)

    def _put_in_place(
        self, staging_dir: str, batch_id: BatchId, replaced_files: list[str]
    ) -> list[str]:
        """Publish a staged batch. This is idempotent and safe to retry after a partial failure."""
        for file in self._existing(replaced_files):
            self._files.move(f"{self._path}/{file}", f"{self._path}/{REPLACED}/{file}")
        for file in self._files.nested_names(
            f"{staging_dir}/rows", len(self._partition_by) + 1
        ):
            self._files.move(f"{staging_dir}/rows/{file}", f"{self._path}/{file}")
        self._files.touch(_receipt(self._path, batch_id))
        return self._files.nested_names(f"{staging_dir}/rows", len(self._partition_by))

    def _stored_among(self, keys: DataFrame) -> Dimension:
        """Return the distinct keys in existing partitions. Others can't match and are dropped before the shuffle."""
        in_existing_partition = self._folder().isin(
            self._files.nested_names(self._path, len(self._partition_by))
        )
        return self._measured(keys.filter(in_existing_partition).distinct())

    def _measured(self, df: DataFrame) -> Dimension:
        """Materialize the rows and collect their partition directories as ``folders``."""
        return Dimension(df, folders=F.collect_set(self._folder()))

    def _folder(self) -> Column:
        segments = (
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self._partition_by
        )
        return F.concat_ws("/", *segments)

    def _is_new(self) -> bool:
        return not self._files.names(self._path)

    def _existing(self, relative_paths: Sequence[str]) -> list[str]:
        return [
            name
            for name in relative_paths
            if self._files.exists(f"{self._path}/{name}")
        ]


class VersionedTable:
    """A table that stores each write as a full snapshot in a new version directory.

    Readers get the latest complete version, so an interrupted write never exposes partial data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = Files(spark, path)

    def read(self) -> DataFrame:
        """Read the latest complete version, or return an empty DataFrame if there is none."""
        for version in reversed(self._versions()):
            version_dir = f"{self._path}/version={version}"
            if self._files.exists(f"{version_dir}/{SUCCESS_MARKER}"):
                return self._spark.read.schema(self._schema).parquet(version_dir)
        return empty_dataframe(self._spark, self._schema)

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the next version, keeping only the columns in the table schema."""
        version_dir = f"{self._path}/version={max(self._versions(), default=0) + 1}"
        df.select(*empty_dataframe(self._spark, self._schema).columns).write.parquet(
            version_dir
        )
        self._files.touch(f"{version_dir}/{SUCCESS_MARKER}")

    def _versions(self) -> list[int]:
        return sorted(
            int(name.removeprefix("version=")) for name in self._files.names(self._path)
        )


def _find_interrupted_batches(fs: Files, table_path: str) -> dict[str, dict]:
    """Map the staging directory of each fully staged, uncommitted batch to its manifest (``id``, ``replaces``)."""
    staging_dirs = (
        f"{table_path}/{STAGED}/{name}" for name in fs.names(f"{table_path}/{STAGED}")
    )
    complete_dirs = (path for path in staging_dirs if fs.exists(f"{path}/batch.json"))
    batches = {
        path: json.loads(fs.read_text(f"{path}/batch.json")) for path in complete_dirs
    }
    return {
        path: batch
        for path, batch in batches.items()
        if not fs.exists(_receipt(table_path, batch["id"]))
    }


def _receipt(table_path: str, batch_id: BatchId) -> str:
    return f"{table_path}/_applied/batch-{quote(str(batch_id), safe='')}"
