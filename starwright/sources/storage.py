"""Warehouse storage: layered Parquet tables, safe full refresh, stored views and the load audit.

A table is replaced by writing the new contents into a fresh folder and, only
when that write succeeded, pointing the catalog name at it. A failed load
therefore leaves the previous contents readable. A log under the storage root
numbers every table version and keeps the definitions of stored views; opening a
:class:`Warehouse` on the same root reads it and makes all tables and views
readable by name. Every load appends a row to an append-only audit table.

Folders of replaced contents are removed once the log names their successors, if
the running application wrote them. Those of earlier applications are never
touched; :meth:`Warehouse.replaced_locations` lists them for the operators of the
storage.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from starwright.schemas import ddl
from starwright.session import made_folder, remove_folder

AUDIT_SCHEMA = ddl(
    "run_id string, layer string, table_name string, rows_written bigint, status string, "
    "error_class string, error_message string, started_at timestamp_ntz, duration_sec double, "
    "location string"
)
# One row per written table version or saved view; the highest number of a name is current.
VERSION_SCHEMA = ddl(
    "number bigint, layer string, table_name string, location string, partition_by string, "
    "columns string, definition string, written_at timestamp_ntz"
)

# Metadata of columns that a table stores for its own upkeep; readers by name don't see them.
HIDDEN = {"hidden": True}

SUCCEEDED = "succeeded"
FAILED = "failed"


@dataclass
class LoadResult:
    layer: str
    table_name: str | None
    rows_written: int | None
    status: str
    error_class: str | None
    location: str | None


@dataclass(frozen=True)
class Version:
    """Where a table's contents lie, or the text of a stored view."""

    location: str | None
    partition_by: tuple[str, ...] = ()
    columns: StructType | None = None
    definition: str | None = None

    @property
    def visible(self) -> StructType:
        """The columns that readers see."""
        return StructType([f for f in self.columns.fields if not f.metadata.get("hidden")])


def error_class_of(exc: BaseException) -> str:
    """The error's condition name when Spark reports one, else its class name."""
    if isinstance(exc, PySparkException):
        condition = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
        if condition:
            return condition
    return type(exc).__name__


class Warehouse:
    """Layered tables (``bronze``, ``silver``, ``gold`` ...) under one storage root.

    Catalog names are ``<layer>.<table>`` in the session catalog, optionally
    with a ``prefix`` on the namespace so that several warehouses can share
    one session. Opening a warehouse registers all of its tables and views there.
    ``is_new`` says that nothing is stored under ``root`` yet, which saves looking.
    One application writes to a root at a time.
    """

    def __init__(self, spark: SparkSession, root: str, *, prefix: str = "", run_id: str | None = None, is_new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.audit_path = f"{self.root}/_audit"
        self.versions_path = f"{self.root}/_versions"
        self.versions: dict[tuple[str, str], Version] = {}
        self._number = 0
        self._staged: dict[str, Version] = {}
        self._new_versions: list[tuple] = []
        self._audit_rows: list[tuple] = []
        self._replaced: list[str] = []
        self._open_loads = 0
        if not is_new:
            self._read_log()
            self.attach()

    # -- names -----------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def create_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace(layer)}`")

    def attach(self) -> None:
        """Register every current table and view under its catalog name in this session."""
        views = []
        for layer in {layer for layer, _ in self.versions}:
            self.create_layer(layer)
        for (layer, table), version in self.versions.items():
            if version.definition is None:
                self._point(layer, table, version)
            else:
                views.append((layer, table, version))
        # A view can read another one, so those whose sources are still missing wait for the next pass.
        while views:
            waiting = []
            for layer, view, version in views:
                try:
                    self._create_view(layer, view, version.definition)
                except AnalysisException as exc:
                    waiting.append((layer, view, version))
                    error = exc
            if len(waiting) == len(views):
                raise error
            views = waiting

    # -- reading ---------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _read_log(self) -> None:
        log = self._log()
        if log is None:
            return
        latest = log.groupBy("layer", "table_name").agg(
            F.max("number").alias("number"),
            F.max_by(F.struct("location", "partition_by", "columns", "definition"), "number").alias("v"),
        )
        # In the order of writing, so that most views follow what they read.
        for r in latest.orderBy("number").collect():
            v = r["v"]
            columns = StructType.fromJson(json.loads(v["columns"])) if v["columns"] else None
            self.versions[(r["layer"], r["table_name"])] = Version(
                v["location"], tuple((v["partition_by"] or "").split()), columns, v["definition"]
            )
            self._number = max(self._number, r["number"])

    def read(self, version: Version, columns: list[str] | None = None) -> DataFrame:
        schema = version.visible
        if columns is not None:
            schema = StructType([StructField(c, version.columns[c].dataType) for c in columns])
        return self.spark.read.schema(schema).parquet(version.location)

    def table(self, layer: str, table: str, columns: list[str] | None = None) -> DataFrame:
        """The current version of one of this warehouse's tables.

        Read from this storage root, so two warehouses in one session never see
        each other's tables even though both publish under the same catalog names.
        ``columns`` may also name hidden columns of the stored files.
        """
        if not self.exists(layer, table):
            raise KeyError(f"{layer}.{table} has not been written to {self.root}")
        return self.read(self.versions[(layer, table)], columns)

    def exists(self, layer: str, table: str) -> bool:
        return (layer, table) in self.versions

    def staged(self, result: LoadResult) -> DataFrame:
        """The rows of a load that has been written but not yet published."""
        return self.read(self._staged[result.location])

    def replaced_locations(self) -> DataFrame:
        """``layer, table_name, location`` of table contents that later loads have
        replaced. Those written by the running application are already gone."""
        current = self.spark.createDataFrame([(v.location,) for v in self.versions.values()], "location string")
        log = self._log()
        if log is None:
            log = self.spark.createDataFrame([], VERSION_SCHEMA)
        return log.where(F.col("location").isNotNull()).join(current, "location", "left_anti").select("layer", "table_name", "location")

    # -- writing ---------------------------------------------------------
    def _point(self, layer: str, table: str, version: Version) -> None:
        full = self.name(layer, table)
        if version.partition_by:
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{version.location}'")
            self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
        elif self.spark.catalog.tableExists(full) and self.spark.table(full).schema == version.visible:
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{version.location}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            self.spark.catalog.createTable(full, path=version.location, source="parquet", schema=version.visible)

    def _record(self, layer: str, table: str, version: Version) -> None:
        self._number += 1
        old = self.versions.get((layer, table))
        if old is not None and old.location:
            self._replaced.append(old.location)
        self.versions[(layer, table)] = version
        columns = version.columns.json() if version.columns else None
        self._new_versions.append((
            self._number, layer, table, version.location, " ".join(version.partition_by), columns, version.definition, datetime.now()))

    def publish_staged(self, results: list[LoadResult]) -> None:
        """Show readers the contents of finished loads, all of them in one log entry."""
        for result in results:
            version = self._staged.pop(result.location)
            self.create_layer(result.layer)
            self._point(result.layer, result.table_name, version)
            self._record(result.layer, result.table_name, version)
        self._flush()

    def new_location(self, layer: str, table: str) -> str:
        """A fresh folder for new contents of a table."""
        return made_folder(f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}")

    def replace(
        self,
        layer: str,
        table: str,
        df: DataFrame | Callable[[], DataFrame],
        *,
        partition_by: list[str] | None = None,
        audit: bool = True,
        publish: bool = True,
    ) -> LoadResult:
        """Replace a table in full; on error record it, keep the old contents and raise.

        A function instead of a frame is called here, so that errors while the
        frame is built are recorded too. ``audit=False`` leaves out successes only.
        With ``publish=False`` the new contents can be read with :meth:`staged` and
        replace the old ones once they are given to :meth:`publish_staged`.
        """
        started = datetime.now()
        clock = time.monotonic()
        location = self.new_location(layer, table)
        observation = Observation(f"rows-{uuid.uuid4().hex[:8]}")
        try:
            df = df() if callable(df) else df
            writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(location)
            result = self.stage(layer, table, location, df.schema, int(observation.get["rows"]), partition_by)
            if publish:
                self.publish_staged([result])
        except Exception as exc:
            remove_folder(self.spark, location)
            result = LoadResult(layer, table, None, FAILED, error_class_of(exc), None)
            self.record_load(result, str(exc), started, time.monotonic() - clock)
            raise
        if audit:
            self.record_load(result, None, started, time.monotonic() - clock)
        return result

    def stage(
        self, layer: str, table: str, location: str, columns: StructType, rows: int, partition_by: list[str] | None = None
    ) -> LoadResult:
        """Take Parquet files already written to ``location`` as new contents of a table."""
        # Files hold every column as nullable.
        nullable = StructType.fromJson(json.loads(columns.json().replace('"nullable":false', '"nullable":true')))
        self._staged[location] = Version(location, tuple(partition_by or ()), nullable)
        return LoadResult(layer, table, rows, SUCCEEDED, None, location)

    def create_tables(self, layer: str, schemas: dict) -> None:
        """Create a layer and empty typed tables, replacing existing ones."""
        with self.together():
            for table, schema in schemas.items():
                self.replace(layer, table, self.spark.createDataFrame([], schema), audit=False)

    def publish(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace a table and return it as readers see it by name."""
        self.replace(layer, table, df)
        return self.table(layer, table)

    # -- views -----------------------------------------------------------
    def _create_view(self, layer: str, view: str, definition: str) -> None:
        spaces = {known: self.namespace(known) for known, _ in self.versions}
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {definition.format(**spaces)}")

    def save_view(self, layer: str, view: str, definition: str) -> DataFrame:
        """Store a named view: a SELECT that names its tables as ``{layer}.table``.

        Only the text is stored, so readers always see the present rows. A view of
        that name is replaced; a table of that name is an error."""
        if self.exists(layer, view) and self.versions[(layer, view)].definition is None:
            raise ValueError(f"{layer}.{view} is a table")
        self.create_layer(layer)
        self._create_view(layer, view, definition)
        self._record(layer, view, Version(None, definition=definition))
        self._flush()
        return self.spark.table(self.name(layer, view))

    # -- log and audit ---------------------------------------------------
    def _append(self, rows: list[tuple], schema: StructType, path: str) -> None:
        if rows:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def _flush(self) -> None:
        """Append what the log and the audit lack, then remove what was replaced."""
        if self._open_loads:
            return
        versions, self._new_versions = self._new_versions, []
        self._append(versions, VERSION_SCHEMA, self.versions_path)
        audit, self._audit_rows = self._audit_rows, []
        self._append(audit, AUDIT_SCHEMA, self.audit_path)
        replaced, self._replaced = self._replaced, []
        for location in replaced:
            remove_folder(self.spark, location)

    @contextmanager
    def together(self):
        """Log the loads of a block in one write when it ends, normally or by an error."""
        self._open_loads += 1
        try:
            yield self
        finally:
            self._open_loads -= 1
            self._flush()

    @contextmanager
    def layer_load(self, layer: str):
        """As :meth:`together`, with one more audit row, without a table name, for the layer as a whole."""
        started, clock = datetime.now(), time.monotonic()
        result, message = LoadResult(layer, None, None, SUCCEEDED, None, None), None
        with self.together():
            try:
                yield self
            except Exception as exc:
                result, message = LoadResult(layer, None, None, FAILED, error_class_of(exc), None), str(exc)
                raise
            finally:
                self.record_load(result, message, started, time.monotonic() - clock)

    def record_load(self, result: LoadResult, message: str | None, started: datetime, seconds: float) -> None:
        """Add one row to the audit table."""
        self._audit_rows.append((
            self.run_id,
            result.layer,
            result.table_name,
            result.rows_written,
            result.status,
            result.error_class,
            message,
            started,
            float(seconds),
            result.location,
        ))
        self._flush()

    def audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)


def publish_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace a named view of this session over ``df``; it is evaluated again on every read."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
