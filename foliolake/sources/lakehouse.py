"""Named Parquet tables in five layers, with atomic commits.

Spark's overwrite mode deletes existing data before writing, so a job that fails midway leaves nothing to read.
Instead, every write goes to a new directory and becomes visible only once it is recorded in the commit log.
Readers therefore see either the old snapshot or the new one, and no job ever deletes a file.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from foliolake.runtime import observe_metrics, quoted, new_scratch_path
from foliolake.sources.journal import (
    CommitLog,
    to_absolute_path,
    make_folder,
    path_exists,
)

log = logging.getLogger(__name__)

LAYERS = {
    "bronze": "Records as the feed delivered them",
    "silver": "One typed row per project",
    "gold": "Totals and reports",
    "docs": "Report files, chunks and their vectors",
    "ml": "Features, scores and evaluations",
}
# Maps each file storage area to its layer.
FILE_AREA_LAYERS = {"landing": "bronze", "raw_pdfs": "docs"}

HISTORY_SCHEMA = """
    table_name string, version bigint, operation string, committed_at timestamp, user_name string,
    run_id string, operation_parameters map<string, string>, operation_metrics map<string, string>"""

# A commit metric is either an aggregate over the new rows or a precomputed value.
Metrics = Mapping[str, Column | int]
# Bookmarks that an incremental job commits atomically with its data, so the two stay in sync.
Progress = Mapping[str, str | int]


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(rf"({'|'.join(LAYERS)})\.\w+", table):
        raise ValueError(
            f"{table!r} is not of the form layer.table with a layer of {', '.join(LAYERS)}"
        )
    return table


def _build_published_filter(commit: Mapping[str, Any]) -> str:
    """Build a SQL predicate that excludes the ``_load`` partitions of aborted or in-progress appends."""
    if not (loads := commit["loads"]):
        return "true"
    return " AND ".join(
        [
            f"_load <= {loads['last']}",
            *(f"_load != {load_id}" for load_id in loads["unfinished"]),
        ]
    )


def _write_with_metrics(
    rows: DataFrame,
    write_path: str,
    metrics: Metrics | None,
    partition_by: Sequence[str] = (),
) -> dict[str, int]:
    all_metrics = {"rows": count("*"), **(metrics or {})}
    rows, get_metrics = observe_metrics(
        rows, {k: v for k, v in all_metrics.items() if isinstance(v, Column)}
    )
    rows.write.parquet(write_path, partitionBy=list(partition_by) or None)
    return all_metrics | get_metrics()


@dataclass(frozen=True)
class Lakehouse:
    """Manages the tables under ``root``, named ``layer.table``. Each table supports one writer at a time.

    If ``namespace`` is set, tables are also registered in the Spark catalog as ``<namespace>_<layer>.<table>``.
    ``run_id`` is recorded in every commit.
    """

    spark: SparkSession
    root: str
    namespace: str | None = None
    run_id: str | None = None

    def __post_init__(self) -> None:
        # Paths stored in the commit log must not depend on the working directory.
        object.__setattr__(self, "root", to_absolute_path(self.spark, self.root))

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Lakehouse:
        """Create an empty lakehouse under the session's checkpoint directory."""
        return cls(
            spark,
            new_scratch_path(spark),
            f"lake_{uuid.uuid4().hex[:12]}" if in_catalog else None,
        )

    def database(self, layer: str) -> str:
        """Return the layer's database name in the Spark catalog."""
        if not re.fullmatch(r"\w+", self.namespace or ""):
            raise ValueError(
                "The catalog needs a namespace of letters, digits and underscores"
            )
        return f"{self.namespace}_{layer}"

    def area(self, name: str) -> str:
        """Return the directory of a file storage area."""
        return f"{self.root}/{FILE_AREA_LAYERS[name]}/{name}"

    def create_layers(self) -> None:
        """Create any missing layers and file storage areas."""
        for layer, comment in LAYERS.items():
            make_folder(self.spark, f"{self.root}/{layer}")
            if self.namespace:
                location = f"{self.root}/{layer}".replace("'", r"\'")
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {self.database(layer)} COMMENT '{comment}' LOCATION '{location}'"
                )
        for name in FILE_AREA_LAYERS:
            make_folder(self.spark, self.area(name))

    def version(self, table: str) -> int:
        """Return the table's latest commit version, or 0 if the table does not exist."""
        return self._journal(table).latest_version()

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one commit."""
        return self.version(table) > 0

    def has_rows(self, table: str) -> bool:
        """Return whether the table exists and is non-empty. Raises if it exists but cannot be read."""
        return self.exists(table) and not self.read(table).isEmpty()

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally selecting only ``columns``."""
        df = self._load(self._note(table))
        return df.select(*columns) if columns else df

    def last_written(self, table: str) -> DataFrame:
        """Read only the rows from the table's latest write or append."""
        commit = self._note(table)
        return self._load(
            {**commit, "path": commit["operation_parameters"]["path"], "loads": None}
        )

    def location(self, table: str) -> str:
        """Return the table's current data directory. Later overwrites do not modify this directory."""
        return self._note(table)["path"]

    def metrics(self, table: str) -> dict[str, int]:
        """Return the metrics of the table's latest commit; ``rows`` is the number of rows written."""
        return self._note(table)["operation_metrics"]

    def progress(self, table: str) -> Progress:
        """Return the latest value of each bookmark committed with the table."""
        return (self._journal(table).read() or {}).get("progress", {})

    def history(self) -> DataFrame:
        """Return one row per commit across all tables, with the schema that the audit operators expect."""
        history_dir = f"{self.root}/history"
        make_folder(self.spark, history_dir)
        return (
            self.spark.read.schema(HISTORY_SCHEMA)
            .option("recursiveFileLookup", True)
            .json(history_dir)
        )

    def expose(self, table: str) -> None:
        """Create or replace a catalog view over the table's current snapshot, if a namespace is set."""
        if not self.namespace:
            return
        commit, (layer, name) = self._note(table), table.split(".")
        columns = ", ".join(map(quoted, StructType.fromJson(commit["schema"]).names))
        view_sql = f"SELECT {columns} FROM parquet.{quoted(commit['path'])} WHERE {_build_published_filter(commit)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database(layer)}.{name} AS {view_sql}"
        )

    def register(self, table: str, path: str, schema: str | None = None) -> DataFrame:
        """Register existing Parquet data as the table without copying it. Later writes do not modify these files."""
        table_schema = (
            StructType.fromDDL(schema)
            if schema
            else self.spark.read.parquet(path).schema
        )
        return self._publish(table, "REGISTER", table_schema, path, {}, None)

    def write(
        self,
        table: str,
        rows: DataFrame,
        metrics: Metrics | None = None,
        progress: Progress | None = None,
        partition_by: Sequence[str] = (),
        operation: str = "REPLACE",
        check: Callable[[Mapping[str, int]], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the new snapshot.

        ``check`` is called with the write metrics before the commit. If it raises, the table is unchanged.
        """
        write_path = self._new_folder(table)
        write_metrics = _write_with_metrics(rows, write_path, metrics, partition_by)
        if check:
            check(write_metrics)
        return self._publish(
            table, operation, rows.schema, write_path, write_metrics, progress
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        metrics: Metrics | None = None,
        progress: Progress | None = None,
    ) -> DataFrame:
        """Append rows to the table as its next ``_load`` partition, and return the new snapshot.

        Creates the table if it is missing. Existing data not yet partitioned by ``_load`` is copied once to load 0.
        """
        commit = self._journal(table).read()
        if commit and dict(self._load(commit).dtypes) != dict(rows.dtypes):
            raise ValueError(f"{table} has other columns, so it can only be replaced")
        if commit and commit["loads"]:
            path = commit["path"]
            load_id = commit["loads"]["last"] + 1
            uncommitted_ids = commit["loads"]["unfinished"]
        else:
            path = self._new_folder(table)
            load_id = 1
            uncommitted_ids = []
            if commit:
                self._load(commit).write.parquet(f"{path}/_load=0")
        while path_exists(self.spark, write_path := f"{path}/_load={load_id}"):
            uncommitted_ids.append(load_id)
            load_id += 1
        write_metrics = _write_with_metrics(rows, write_path, metrics)
        loads = {"last": load_id, "unfinished": uncommitted_ids}
        return self._publish(
            table,
            "APPEND",
            rows.schema,
            write_path,
            write_metrics,
            progress,
            path=path,
            loads=loads,
        )

    def _journal(self, table: str) -> CommitLog:
        return CommitLog(
            self.spark, f"{self.root}/history/{_validate_table_name(table)}"
        )

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{_validate_table_name(table).replace('.', '/')}/{uuid.uuid4().hex}"

    def _note(self, table: str) -> dict[str, Any]:
        commit = self._journal(table).read()
        if commit is None:
            raise MissingTableError(f"There is no table {table}")
        return commit

    def _load(self, commit: Mapping[str, Any]) -> DataFrame:
        df = self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            commit["path"]
        )
        return (
            df.filter(_build_published_filter(commit)).drop("_load")
            if commit["loads"]
            else df
        )

    def _publish(
        self,
        table: str,
        operation: str,
        schema: StructType,
        write_path: str,
        write_metrics: Mapping[str, int],
        progress: Progress | None,
        **layout: Any,
    ) -> DataFrame:
        commit = {
            "table_name": table,
            "operation": operation,
            "committed_at": datetime.now(UTC).isoformat(),
            "user_name": self.spark.sparkContext.sparkUser(),
            "run_id": self.run_id,
            "operation_parameters": {"path": write_path},
            "operation_metrics": dict(write_metrics),
            "progress": {**self.progress(table), **(progress or {})},
            "schema": schema.jsonValue(),
            "path": write_path,
            "loads": None,
            **layout,
        }
        self._journal(table).add(commit)
        log.info("%s %s %s", operation, table, write_metrics)
        self.expose(table)
        return self._load(commit)
