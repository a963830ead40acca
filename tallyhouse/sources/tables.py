"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the job fails midway. Instead, each
write goes to a new directory under `data/`, and a numbered JSON manifest under `versions/` then
lists the table's directories. A read is a plain Parquet scan of those in the latest manifest.
This module never deletes files, so earlier versions stay readable. Concurrent writers to a table
are not supported.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.frames import join_null_safe, create_literal_df, union_all
from tallyhouse.sources import files
from tallyhouse.sources.parcels import open_shared_store
from tallyhouse.sources.scratch import materialise_to_scratch
from tallyhouse.sources.stretches import DailyFileWriter, DailyIntervals

# Prefix of each write's directory, which Spark treats as the top-level partition.
_WRITE_DIR_PREFIX = "write=w"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Cap file size because one stale row forces a rewrite of its whole file. Cap row group size
# because every open file buffers one row group.
_FILE_OPTIONS = {
    "maxRecordsPerFile": 1_000_000,
    "parquet.block.size": 16 * 2**20,
    "compression": "zstd",
    "parquet.size.statistics.enabled": False,
}

# Without a concurrent writer for each partition, a task first sorts and spills all of its rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16

# Returns a daily table's intervals, or an empty sequence if it has no interval representation.
LazyIntervals = Callable[[], Sequence[DailyIntervals]]


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. Partially retained directories are listed file by file."""

    schema: dict
    description: str
    folders: Sequence[str]
    token: str | None = None


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, stored with its table and column descriptions.

    `partitions` maps each partition column to its SQL expression. Partition columns absent from
    the input only affect the directory layout and are hidden from readers.

    `searched_by` lists the columns with min/max statistics for data skipping (default: all).
    Collecting these statistics adds comparisons for every value written to those columns.

    Each write takes an optional idempotency `token`, such as a batch ID. A write is skipped if
    its token matches the latest version's, which makes it safe to retry.
    """

    spark: SparkSession
    path: str
    description: str = ""
    column_descriptions: Mapping[str, str] = field(default_factory=dict)
    partitions: Mapping[str, str] = field(default_factory=dict)
    searched_by: Sequence[str] = ()

    def latest_number(self) -> int:
        """Return the latest version number, or 0 before the first commit."""
        return self._versions.latest_number()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest_number() > 0

    def version(self, version_number: int | None = None) -> Version:
        """Return the manifest of the given version, defaulting to the latest."""
        version_number = version_number or self.latest_number()
        if not version_number:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return Version(**self._versions.read(version_number))

    def was_written_by(self, token: str | None) -> bool:
        """Return whether the latest version was committed with `token`."""
        return token is not None and self.exists() and self.version().token == token

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot of the given version (default: latest), unaffected by later writes."""
        return self._rows(self.version(version_number))

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with `schema` if there is none."""
        return (
            self.read() if self.exists() else create_literal_df(self.spark, [], schema)
        )

    def replace(
        self,
        df: DataFrame,
        token: str | None = None,
        intervals: LazyIntervals | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the stored result.

        Daily rows are written from their `intervals`, unless Arrow can't access the table's path.
        """
        if not self.was_written_by(token):
            metadata = {
                name: {"comment": text}
                for name, text in self.column_descriptions.items()
            }
            df = df.select(
                *(df[x].alias(x, metadata=metadata.get(x)) for x in df.columns)
            )
            folders = self._write(df, intervals)
            self._commit(
                Version(df.schema.jsonValue(), self.description, folders, token)
            )
        return self.read()

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append `df` to the table."""
        if not self.exists():
            self.replace(df, token)
        elif not self.was_written_by(token):
            version = self.version()
            new_paths = self._write(df)
            self._commit(
                replace(version, folders=[*version.folders, *new_paths], token=token)
            )

    def merge(
        self,
        changes_df: DataFrame,
        key_cols: Sequence[str],
        deleted: str = "false",
        token: str | None = None,
    ) -> DataFrame:
        """Upsert `changes_df`, replacing all rows that match on `key_cols`, and return the changes.

        Rows matching the SQL predicate `deleted` are tombstones: they delete without inserting.
        Columns of `changes_df` that are not in the table's schema are ignored.
        """
        if not self.exists():
            return self.replace(changes_df.filter(~F.expr(deleted)), token)
        if self.was_written_by(token):
            return changes_df.limit(0)
        changes_df = materialise_to_scratch(changes_df, "changes")

        def join_stale(target_df: DataFrame, how: str) -> DataFrame:
            return join_null_safe(
                target_df, changes_df.select(*key_cols), key_cols, how
            )

        self.overwrite(changes_df.filter(~F.expr(deleted)), join_stale, token)
        return changes_df

    def overwrite(
        self,
        df: DataFrame,
        join_stale: Callable[[DataFrame, str], DataFrame],
        token: str | None = None,
    ) -> DataFrame:
        """Insert `df` and delete the existing rows matched by `join_stale`, a semi or anti join.

        Only files that contain a matching row are rewritten. Returns the deleted rows.
        """
        version = self.version()
        relative_path = F.regexp_extract("_path", f".*/({_WRITE_DIR_PREFIX}.*)", 1)
        target_df = self._rows(version, F.col("_metadata.file_path").alias("_path"))
        stale_paths_df = join_stale(target_df, "left_semi").select("_path").distinct()
        stale_files = {
            unquote(name) for (name,) in stale_paths_df.select(relative_path).collect()
        }
        rewrite_df = self._rows(
            replace(version, folders=sorted(stale_files) or version.folders[:1])
        )
        rewrite_df = rewrite_df if stale_files else rewrite_df.limit(0)
        retained_df = join_stale(rewrite_df, "left_anti")
        new_paths = self._write(
            union_all([retained_df, df]).select(*rewrite_df.columns)
        )
        unchanged_paths = self._without(version.folders, stale_files)
        self._commit(
            replace(version, folders=[*unchanged_paths, *new_paths], token=token)
        )
        return join_stale(rewrite_df, "left_semi")

    def restore(self, version_number: int) -> None:
        """Roll back to an earlier version by recommitting its manifest. No data is copied."""
        if version_number != self.latest_number():
            self._commit(self.version(version_number))

    def compact(self) -> str:
        """Compact the table into a single Parquet directory and return its path."""
        version = self.version()
        write_dirs = {name.partition("/")[0] for name in version.folders}
        if len(write_dirs) != 1 or self._folders_in(*write_dirs) != sorted(
            version.folders
        ):
            version = replace(version, folders=self._write(self._rows(version)))
            self._commit(version)
        return f"{self.path}/data/{version.folders[0].partition('/')[0]}"

    def register(self, name: str) -> None:
        """Register the current snapshot as catalog view `name`, with table and column comments."""
        folder, version = self.compact(), self.version()
        schema = StructType.fromJson(version.schema)
        column_defs = ", ".join(
            f"{_quote_identifier(column.name)} COMMENT {_quote_literal(column.metadata.get('comment', ''))}"
            for column in schema
        )
        cast_exprs = ", ".join(
            f"CAST({_quote_identifier(column.name)} AS {column.dataType.simpleString()})"
            for column in schema
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER({_quote_literal(name)}) ({column_defs}) "
            f"COMMENT {_quote_literal(version.description)} "
            f"AS SELECT {cast_exprs} FROM parquet.{_quote_identifier(folder)}"
        )

    def _rows(self, version: Version, *extra_cols: Column) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        data_dir = f"{self.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        df = reader.parquet(*(f"{data_dir}/{name}" for name in version.folders))
        cols_with_metadata = (
            F.col(x.name).alias(x.name, metadata=x.metadata) for x in schema
        )
        return df.select(*cols_with_metadata, *extra_cols)

    def _without(self, folders: Sequence[str], stale_files: set[str]) -> list[str]:
        """Return the paths excluding `stale_files`, listing affected directories file by file."""
        affected_dirs = {name.rpartition("/")[0] for name in stale_files}.intersection(
            folders
        )
        listed_files = {
            f"{folder}/{name}"
            for folder in affected_dirs
            for name in files.list_names(self.spark, f"{self.path}/data/{folder}")
        }
        return sorted(listed_files.union(folders) - affected_dirs - stale_files)

    def _write(
        self, df: DataFrame, intervals: LazyIntervals | None = None
    ) -> list[str]:
        name = f"{_WRITE_DIR_PREFIX}{uuid.uuid4().hex}"
        output_df = df.withColumns(
            {column: F.expr(sql) for column, sql in self.partitions.items()}
        )
        data_dir = f"{self.path}/data"
        stats_cols = self.searched_by or output_df.columns
        if (
            intervals
            and (shared_store := open_shared_store(self.spark, data_dir))
            and (interval_sets := intervals())
        ):
            DailyFileWriter(
                shared_store.store,
                f"{shared_store.folder}/{name}",
                output_df.drop(*self.partitions).schema,
                self.partitions,
                stats_cols,
                _FILE_OPTIONS["maxRecordsPerFile"],
                _FILE_OPTIONS["compression"],
            ).write(interval_sets)
        else:
            self._write_rows(output_df, f"{data_dir}/{name}", stats_cols)
        if folders := self._folders_in(name):
            return folders
        # An empty partitioned write creates no files. Add a zero-row file to keep it readable.
        empty_dir = "/".join(
            [name, *(f"{column}={_NULL_PARTITION}" for column in self.partitions)]
        )
        output_df.drop(*self.partitions).limit(0).write.parquet(
            f"{self.path}/data/{empty_dir}"
        )
        return [empty_dir]

    def _write_rows(
        self, df: DataFrame, folder: str, stats_cols: Sequence[str]
    ) -> None:
        if self.partitions and self.spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            self.spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        writer = df.write.options(**_FILE_OPTIONS)
        # Amounts are faster to write and compress better without dictionary encoding.
        for column in (column for column, dtype in df.dtypes if dtype == "double"):
            writer = writer.option(f"parquet.enable.dictionary#{column}", False)
        for column in set(df.columns).difference(stats_cols):
            writer = writer.option(f"parquet.column.statistics.enabled#{column}", False)
        writer.partitionBy(*self.partitions).parquet(folder)

    def _folders_in(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for _ in self.partitions:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in files.list_names(self.spark, f"{self.path}/data/{folder}")
            ]
        return folders

    def _commit(self, version: Version) -> None:
        self._versions.append(asdict(version))

    @property
    def _versions(self) -> files.CommitLog:
        return files.CommitLog(self.spark, f"{self.path}/versions")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
