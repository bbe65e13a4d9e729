"""A directory of Parquet tables with atomic multi-table transactions.

Spark writes each change to a new folder. The change becomes visible when a small commit file, which
lists the current folders of all tables, is atomically renamed into place. A job can therefore
overwrite a table while reading it, readers never see partial writes, and a failed job leaves every
table unchanged. Data files are never deleted.
"""

import json
import threading
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import reduce
from os.path import commonprefix

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct

from branchvoice.functions.dates import partition_year
from branchvoice.schemas import YEAR_COLUMN, Table
from branchvoice.session import REVIEW_CODEC
from branchvoice.sources import files
from branchvoice.sources.tables import empty_table

# An upserted table is compacted once it has this many folders, to limit read amplification.
_MOST_UPSERT_FOLDERS = 32


@dataclass
class _TableManifest:
    """A table's data folders, oldest first.

    `greatest_id` is the high-water mark of the first `scanned` folders and of any folders that were
    scanned before being removed.
    """

    folders: list[str] = field(default_factory=list)
    sealed: int = 0
    scanned: int = 0
    greatest_id: int | None = None


@dataclass
class _Commit:
    number: int = 0
    tables: dict[str, _TableManifest] = field(default_factory=dict)
    marks: dict[str, int | str | None] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "_Commit":
        payload = json.loads(text)
        tables = {
            name: _TableManifest(**manifest)
            for name, manifest in payload["tables"].items()
        }
        return cls(payload["number"], tables, payload["marks"])


class Warehouse:
    """Transactional tables under `root`. Supports a single writer process and many readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._writing = threading.Lock()
        self._thread = threading.local()
        path = files.last_glob_match(spark, f"{self.root}/commits/*.json")
        self._latest = (
            _Commit.parse(files.read_text(spark, path)) if path else _Commit()
        )

    # Transactions

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:012}.json"

    def _state(self) -> _Commit:
        """Return this thread's open transaction, or the latest commit if there is none."""
        if pending := getattr(self._thread, "pending", None):
            return pending
        latest = self._latest
        while files.exists(self.spark, path := self._commit_path(latest.number + 1)):
            latest = self._latest = _Commit.parse(files.read_text(self.spark, path))
        return latest

    def _contents(self, table: Table) -> _TableManifest:
        return self._state().tables.get(table.name, _TableManifest())

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically. A nested transaction joins the outer one."""
        if getattr(self._thread, "pending", None):
            yield
            return
        with self._writing:
            base_commit = self._state()
            commit = self._thread.pending = deepcopy(base_commit)
            try:
                yield
            finally:
                self._thread.pending = None
            if commit != base_commit:
                commit.number += 1
                text = json.dumps(asdict(commit), indent=1)
                files.create_text_atomically(
                    self.spark, self._commit_path(commit.number), text
                )

    def mark(self, name: str, value: int | str | None = 1) -> None:
        """Set a progress marker. Inside a transaction, it commits atomically with the data."""
        with self.transaction():
            self._state().marks[name] = value

    def marked(self, name: str) -> int | str | None:
        return self._state().marks.get(name)

    # Reading

    def exists(self, table: Table) -> bool:
        return table.name in self._state().tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's current Parquet folders, oldest first."""
        return list(self._contents(table).folders)

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table, isolated from later writes. A missing table is empty."""
        return self.read_together(table)[table]

    def read_together(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read tables from the same commit, so their ids are consistent even during a write."""
        manifests = self._state().tables
        return {
            table: self._current_rows(
                table, manifests.get(table.name, _TableManifest()).folders
            )
            for table in tables
        }

    def sealed_folders(self, table: Table) -> list[str]:
        manifest = self._contents(table)
        return manifest.folders[: manifest.sealed]

    def unsealed_folders(self, table: Table) -> list[str]:
        manifest = self._contents(table)
        return manifest.folders[manifest.sealed :]

    def read_sealed(self, table: Table) -> DataFrame | None:
        """Read the table's sealed folders, or return None if there are none."""
        folders = self.sealed_folders(table)
        return self._scan(table, folders) if folders else None

    def read_unsealed(self, table: Table) -> DataFrame:
        return self._scan(table, self.unsealed_folders(table))

    def read_numbered(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given folders, adding each row's folder index as `folder_no`."""
        dfs = [self._scan(table, [folder]) for folder in folders] or [
            self._scan(table, [])
        ]
        indexed_dfs = (df.withColumn("folder_no", lit(i)) for i, df in enumerate(dfs))
        return reduce(DataFrame.union, indexed_dfs)

    def filled_folders(self, table: Table, folders: list[str]) -> list[str]:
        """Return the folders that contain data files.

        An empty partitioned write produces no files, so its schema cannot be inferred.
        """
        return [
            folder for folder in folders if self._scan(table, [folder]).inputFiles()
        ]

    def read_as_stored(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given folders with schema merging, keeping any extra columns in their files."""
        df = empty_table(self.spark, table)
        for folder in self.filled_folders(table, folders):
            folder_df = self.spark.read.option("mergeSchema", True).parquet(folder)
            df = df.unionByName(folder_df.drop(YEAR_COLUMN), allowMissingColumns=True)
        return df

    def register_views(self, *tables: Table) -> None:
        """Register a snapshot of the tables as temp views for `spark.table` and `spark.sql`."""
        for table, df in self.read_together(*tables).items():
            df.createOrReplaceTempView(table.name)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or failed writes, for retention cleanup."""
        all_folders = files.glob_paths(self.spark, f"{self.root}/tables/*/*")
        active = {
            path
            for manifest in self._state().tables.values()
            for path in manifest.folders
        }
        return [folder for folder in all_folders if folder not in active]

    def _current_rows(self, table: Table, folders: list[str]) -> DataFrame:
        if not table.key or len(folders) <= 1:
            return self._scan(table, folders)
        return (
            self._scan(table.widened("_version bigint"), folders)
            .groupBy(*table.key)
            .agg(max_by(struct(*table.columns), "_version").alias("latest"))
            .select("latest.*")
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        reader = self.spark.read.schema(table.ddl)
        if not table.by_year:
            return reader.parquet(*folders)
        # Spark's partition discovery handles only one root folder at a time.
        return reduce(
            DataFrame.union, (reader.parquet(f).select(*table.columns) for f in folders)
        )

    # Writing

    def greatest_id(self, table: Table) -> int:
        """Return the serial id high-water mark, or 0 if there is none. Scans only new folders.

        The value survives a `rewrite`, so calling this before deleting rows prevents id reuse.
        """
        with self.transaction():
            manifest = self._contents(table)
            if new_folders := manifest.folders[manifest.scanned :]:
                max_id = greatest(F.max(table.serial), lit(manifest.greatest_id))
                manifest.greatest_id = (
                    self._scan(table, new_folders).agg(max_id).first()[0]
                )
                manifest.scanned = len(manifest.folders)
            return manifest.greatest_id or 0

    def adopt(self, table: Table, *paths: str) -> None:
        """Point the table at existing Parquet data, without copying or modifying it."""
        with self.transaction():
            folders = [files.qualify_path(self.spark, path) for path in paths]
            self._state().tables[table.name] = _TableManifest(folders)

    def truncate(self, *tables: Table) -> None:
        """Empty the tables and restart their serial ids at 1."""
        with self.transaction():
            self._state().tables.update(
                {table.name: _TableManifest() for table in tables}
            )

    def seal(self, table: Table) -> None:
        """Mark the current folders as finalized, so daily jobs don't need to rewrite them."""
        with self.transaction():
            manifest = self._contents(table)
            manifest.sealed = len(manifest.folders)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        return self.write({table: rows}, replace=False)[table]

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        return self.write({table: rows}, replace=True)[table]

    def replace_unsealed(self, table: Table, rows: DataFrame) -> DataFrame:
        with self.transaction():
            return self.rewrite(table, self.unsealed_folders(table), rows)

    def rewrite(self, table: Table, folders: list[str], rows: DataFrame) -> DataFrame:
        """Replace `folders` with `rows`. The new folder is sealed if all the replaced ones were."""
        with self.transaction():
            sealed = self.sealed_folders(table)
            unsealed = self.unsealed_folders(table)
            written_df = self.append(table, rows)
            manifest = self._contents(table)
            stays_sealed = folders and set(folders) <= set(sealed)
            (sealed if stays_sealed else unsealed).append(manifest.folders[-1])
            remaining = [
                folder for folder in sealed + unsealed if folder not in folders
            ]
            manifest.scanned = len(
                commonprefix([manifest.folders[: manifest.scanned], remaining])
            )
            manifest.folders, manifest.sealed = remaining, len(
                set(sealed) - set(folders)
            )
            return written_df

    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Insert or update rows by the table's key, writing only the changed rows."""
        with self.transaction():
            if len(self.folders(table)) >= _MOST_UPSERT_FOLDERS:
                self.replace(table, self.read(table))
            self.append(table, changes)

    def write(
        self, dfs: Mapping[Table, DataFrame], *, replace: bool
    ) -> dict[Table, DataFrame]:
        """Write to several tables in parallel, creating any that don't exist.

        Returns the rows as written. Columns outside a table's schema, such as a review's source
        file, are also stored and can be read through `Table.widened`.
        """
        with self.transaction(), ThreadPoolExecutor(len(dfs)) as pool:
            if replace:
                self.truncate(*dfs)
            futures, written_dfs = {}, {}
            for table, df in dfs.items():
                store = inheritable_thread_target(self.spark)(self._store)
                futures[table] = pool.submit(store, table, df, len(self.folders(table)))
            for table, future in futures.items():
                folder, written_dfs[table] = future.result()
                self._state().tables.setdefault(
                    table.name, _TableManifest()
                ).folders.append(folder)
            return written_dfs

    def _store(
        self, table: Table, rows: DataFrame, version: int
    ) -> tuple[str, DataFrame]:
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()
        ]
        extra_columns = [name for name in rows.columns if name not in table.types]
        cast_df = rows.selectExpr(*cast_exprs, *extra_columns)
        df = (
            cast_df.withColumn("_version", lit(version).cast("bigint"))
            if table.key
            else cast_df
        )
        folder = f"{self.root}/tables/{table.name}/{uuid.uuid4().hex}"
        if table.by_year:
            df = df.withColumn(YEAR_COLUMN, partition_year(col("review_date")))
        partition_by = YEAR_COLUMN if table.by_year else None
        df.write.parquet(folder, partitionBy=partition_by, compression=REVIEW_CODEC)
        return folder, self.spark.read.schema(cast_df.schema).parquet(folder).drop(
            YEAR_COLUMN
        )
