"""Durable silver tables: create-if-absent, atomic replace, partitioned export.

A :class:`TableStore` keeps each table as a folder of committed versions
``<root>/<namespace>/<table>/v<NNNNNNNN>``. A write always goes to a new
version folder and counts once Spark's committer has written its
``_SUCCESS`` marker; readers take the newest committed version. A replace
is therefore atomic for readers (they see the old rows or the new rows,
never a mix), and a write that fails half-way leaves no visible trace, so
rerunning a failed load yields the same tables. Old versions are kept.

Each table is also registered as an external table ``namespace.table`` in
the session catalog, pointing at its current version, for SQL users.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v"
_VERSION_DIGITS = 8
_LOAD = "_LOAD"  # in a version folder: the load that it belongs to


class OverlappingLoad(RuntimeError):
    """Another load of the same namespace was committed while this one was running."""


class TableStore:
    """Parquet tables under ``root`` with create-if-absent and replace semantics."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "silver", register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.register = register
        self._schemas: dict[str, StructType] = {}  # schemas of versions written by this store

    # -- file system -------------------------------------------------------
    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(conf)

    def table_path(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name}"

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        """(version, committed) for every version folder of a table."""
        p, fs = self._hadoop(self.table_path(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            child = status.getPath()
            base = child.getName()
            if status.isDirectory() and base.startswith(_VERSION_PREFIX) and base[1:].isdigit():
                number, load = self._note(f"{child}/{_LOAD}").split(" ") if self._exists(f"{child}/{_LOAD}") else (None, "")
                done = fs.exists(child.suffix("/_SUCCESS")) if number is None else self._note(self._commit_path(number)) == load
                out.append((int(base[1:]), done))
        return sorted(out)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/{_VERSION_PREFIX}{version:0{_VERSION_DIGITS}d}"

    def current_path(self, name: str) -> str | None:
        committed = [v for v, done in self._versions(name) if done]
        return self._version_path(name, committed[-1]) if committed else None

    # -- catalog -------------------------------------------------------------
    def create_namespace(self) -> None:
        """Create the catalog namespace if absent, located under this store's root."""
        if self.register:
            location = f"{self.root}/{self.namespace}"
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION '{location}'")

    def _register(self, name: str, path: str, schema: StructType, partition_by: str | None) -> None:
        """Point ``namespace.name`` in the session catalog at ``path``.

        An existing unpartitioned table is switched to the new folder in
        place (``SET LOCATION``), so SQL readers see the old version or the
        new one and never a missing table.
        """
        if not self.register:
            return
        self.create_namespace()
        qualified = f"`{self.namespace}`.`{name}`"
        exists = self.spark.catalog.tableExists(f"{self.namespace}.{name}")
        if exists and not partition_by:
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if partition_by:
            # The partition column is discovered from the folder layout; the
            # catalog tracks partitions, so they are recovered after creation.
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        else:
            self.spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)

    # -- public API -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {self.namespace}.{name} has no committed version under {self.root}")
        schema = self._schemas.get(path)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def replace(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` as the new current version of ``name``; returns its folder."""
        versions = self._versions(name)
        nxt = (versions[-1][0] + 1) if versions else 1
        path = self._version_path(name, nxt)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        if partition_by:
            fields = [f for f in df.schema.fields if f.name != partition_by] + [df.schema[partition_by]]
            schema = StructType(fields)
        else:
            schema = df.schema
        self._schemas[path] = schema
        self._register(name, path, schema, partition_by)
        return path

    def replace_all(self, builders: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> None:
        """Replace several tables with one commit.

        Each builder gets the tables written before it in this load. Until the
        last one is written, readers see every table as it was; then a single
        file makes all new versions current. A load that fails leaves the
        stored tables unchanged, and its own files are removed.

        Loads of a namespace are numbered. The commit file of a number can be
        created once, so of two loads that ran at the same time the second
        fails with ``OverlappingLoad``: what it had read may be outdated.
        """
        number, load, staged = self._next_load(), uuid.uuid4().hex, {}
        try:
            for name, build in builders.items():
                df = build({n: self.spark.read.schema(s).parquet(p) for n, (p, s) in staged.items()})
                path = self._claimed_version(name, f"{number} {load}")
                staged[name] = (path, df.schema)
                df.write.mode("append").parquet(path)
            if not self._write_note(self._commit_path(number), load):
                raise OverlappingLoad(f"another load of {self.namespace} was committed since this one began; run it again")
        except BaseException:
            for path, _ in staged.values():
                p, fs = self._hadoop(path)
                fs.delete(p, True)
            raise
        for name, (path, schema) in staged.items():
            self._schemas[path] = schema
            self._register(name, path, schema, None)

    def _commit_path(self, number: int | str) -> str:
        return f"{self.root}/{self.namespace}/_loads/{number}"

    def _next_load(self) -> int:
        p, fs = self._hadoop(f"{self.root}/{self.namespace}/_loads")
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return max((int(n) for n in names if n.isdigit()), default=0) + 1

    def _claimed_version(self, name: str, note: str) -> str:
        """A new version folder that no other load writes to."""
        version = max((v for v, _ in self._versions(name)), default=0) + 1
        while not self._write_note(f"{self._version_path(name, version)}/{_LOAD}", note):
            version += 1
        return self._version_path(name, version)

    def _exists(self, path: str) -> bool:
        p, fs = self._hadoop(path)
        return fs.exists(p)

    def _write_note(self, path: str, text: str) -> bool:
        """Create a small file; False if it exists."""
        p, fs = self._hadoop(path)
        try:
            out = fs.create(p, False)
        except Py4JJavaError:
            if fs.exists(p):
                return False
            raise
        out.writeUTF(text)
        out.close()
        return True

    def _note(self, path: str) -> str:
        """The text of a small file; empty if it is missing or still being written."""
        p, fs = self._hadoop(path)
        if not fs.exists(p) or fs.getFileStatus(p).getLen() == 0:
            return ""
        source = fs.open(p)
        try:
            return source.readUTF()
        finally:
            source.close()

    def write_if_absent(self, df: DataFrame, name: str) -> bool:
        """Write ``df`` only when ``name`` has no committed version; True if written."""
        self.create_namespace()
        if self.exists(name):
            return False
        self.replace(df, name)
        return True


def export_partitioned(df: DataFrame, path: str, partition_col: str = "ano_id") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Uses Spark's dynamic partition overwrite: partitions absent from ``df``
    keep their files. Rows are first gathered by partition, in tasks of even
    size, so each partition gets few files and a large one is still split.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
