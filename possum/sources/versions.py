"""Versioned publishing of whole tables and collections.

A store is a folder. Publishing writes every table of a version into its own attempt folder
``<root>/<table>/v=<version>/attempt=<id>``, and only then adds one manifest row under
``<root>/_manifest``. Readers look up the newest version in the manifest, so they never see a
half-written version, and replacing a collection makes its deleted documents disappear. Nothing
is ever overwritten in place or deleted: a failed attempt leaves an unreferenced folder.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MANIFEST = StructType(
    [
        StructField("tables", StringType()),
        StructField("info", StringType()),
        StructField("written_at", LongType()),
        StructField("v", LongType()),
        StructField("attempt", StringType()),
    ]
)


class TableStore:
    """A folder of table versions with a manifest of complete versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST).json(f"{self.root}/_manifest")
        except AnalysisException:
            return None

    def versions(self) -> list[dict]:
        """Complete versions, oldest first, each with its tables, attempt and info."""
        m = self._manifest()
        if m is None:
            return []
        rows = (
            m.groupBy("v")
            .agg(F.max_by(F.struct("attempt", "tables", "info"), "written_at").alias("a"))
            .orderBy("v")
            .collect()
        )
        return [
            {
                "version": r["v"],
                "attempt": r["a"]["attempt"],
                "tables": json.loads(r["a"]["tables"]),
                "info": json.loads(r["a"]["info"] or "{}"),
            }
            for r in rows
        ]

    def latest(self, before: int | None = None) -> dict | None:
        """The newest complete version, optionally only among versions below ``before``."""
        found = [v for v in self.versions() if before is None or v["version"] < before]
        return found[-1] if found else None

    def newest(self, before: int | None = None) -> dict:
        """``latest``, for jobs that cannot start from nothing."""
        found = self.latest(before)
        if found is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return found

    def path(self, table: str, version: int, attempt: str) -> str:
        return f"{self.root}/{table}/v={version}/attempt={attempt}"

    def begin(self, version: int | None = None) -> tuple[int, str]:
        """Start a version: pick its number (next after the newest unless given) and a fresh
        attempt id. Write its tables under ``path(name, version, attempt)``."""
        if version is None:
            last = self.latest()
            version = (last["version"] + 1) if last else 1
        return version, uuid.uuid4().hex

    def commit(self, version: int, attempt: str, locations: dict[str, str],
               info: dict | None = None) -> int:
        """Make a version visible by adding its manifest row (a single small file)."""
        row = [(json.dumps(locations), json.dumps(info or {}), int(time.time() * 1000))]
        manifest = self.spark.createDataFrame(
            row, "tables string, info string, written_at long"
        ).coalesce(1)
        manifest.write.mode("errorifexists").json(
            f"{self.root}/_manifest/v={version}/attempt={attempt}"
        )
        return version

    def publish(
        self,
        tables: dict[str, DataFrame],
        version: int | None = None,
        info: dict | None = None,
        carry: dict[str, str] | None = None,
    ) -> int:
        """Write ``tables`` as Parquet into one new complete version and return its number.

        ``carry`` maps table names to paths of an earlier version that stay valid unchanged.
        A fixed ``version`` (as a streaming batch uses) makes a rerun of the same batch
        publish the same version number again.
        """
        version, attempt = self.begin(version)
        locations = dict(carry or {})
        targets = {name: self.path(name, version, attempt) for name in tables}
        write_all({targets[name]: (lambda df=df, t=targets[name]: df.write.mode("errorifexists").parquet(t))
                   for name, df in tables.items()})
        locations.update(targets)
        return self.commit(version, attempt, locations, info)

    def location(self, table: str, version: dict | None = None) -> str | list[str]:
        """Folder (or, for an append-only table, list of folders) of one table in a complete
        version (the newest by default)."""
        version = version or self.latest()
        if version is None or table not in version["tables"]:
            raise FileNotFoundError(f"no complete version of {table} under {self.root}")
        return version["tables"][table]

    def read(self, table: str, schema=None, version: dict | None = None) -> DataFrame:
        """Read one Parquet table of a complete version (the newest by default)."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        where = self.location(table, version)
        paths = where if isinstance(where, list) else [where]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"{table} under {self.root} has no parts yet")
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*paths)

    def append(self, table: str, rows: DataFrame, version: int, attempt: str,
               previous: dict | None) -> list[str]:
        """Write ``rows`` as a new part of an append-only table and return the part list of
        the new version: the previous version's parts plus this one."""
        before = previous["tables"].get(table, []) if previous else []
        before = before if isinstance(before, list) else [before]
        target = self.path(table, version, attempt)
        rows.write.mode("errorifexists").parquet(target)
        return before + [target]


def write_all(writes: dict[str, callable]) -> None:
    """Run independent write jobs concurrently, so that small tables do not leave the cluster
    idle while they run one after another. Any failure is raised after all have finished."""
    if len(writes) <= 1:
        for run in writes.values():
            run()
        return
    with ThreadPoolExecutor(max_workers=min(8, len(writes))) as pool:
        futures = [pool.submit(run) for run in writes.values()]
    for f in futures:
        f.result()
