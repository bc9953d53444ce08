"""A folder of versioned tables that readers see only once a load commits.

Writers never overwrite or delete: each table goes to a fresh folder, a small
"done" record marks it complete, and a commit record lists the folders of one
complete version. A table may consist of several folders, so a load that only
adds rows writes just those. Readers take the latest commit, so the previous
complete warehouse stays readable until the new one is complete, and a partly
written table is never published. A stopped load that is started again with
the same run key reuses the tables it already finished.

Commits are numbered, and each number can be taken once. A load commits on top
of the version it has read; if another load was faster, the commit fails with
``CommitConflict`` and the load goes on from the newer version.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "seq long, run_key string, tables string"
_DONE_SCHEMA = "run_key string, table_name string, path string, fmt string"

#: Where a table is kept: one folder or several, and their format.
Place = tuple[str | list[str], str]


class CommitConflict(RuntimeError):
    """Another load has committed since this one read the store."""


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole content, or return False if it exists.

    Of several writers exactly one succeeds. This rests on hard links for
    local paths and on renames elsewhere, which must be atomic and refuse an
    existing target, as they do in HDFS.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    name = f".{uuid.uuid4().hex}.tmp"
    if files.getUri().getScheme() == "file":
        final = target.toUri().getPath()
        draft = os.path.join(os.path.dirname(final), name)
        os.makedirs(os.path.dirname(final), exist_ok=True)
        with open(draft, "x") as out:
            out.write(text)
        try:
            os.link(draft, final)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(draft)
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), name)
    out = files.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.exists(target) and files.rename(draft, target):
        return True
    files.delete(draft, False)
    return False


def parts_of(place: Place) -> list[str]:
    return [place[0]] if isinstance(place[0], str) else list(place[0])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading ---------------------------------------------------------
    def _records(self, pattern: str, schema: str) -> list:
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/{pattern}").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def versions(self) -> list[dict]:
        """Every committed version in order: ``{"seq", "run_key", "tables": {name: place}}``."""
        commits = sorted(self._records("_commits/*.json", _COMMIT_SCHEMA), key=lambda r: r.seq)
        return [{"seq": r.seq, "run_key": r.run_key, "tables": json.loads(r.tables)} for r in commits]

    def current(self) -> dict | None:
        """The latest committed version, if any."""
        return (self.versions() or [None])[-1]

    def read(self, name: str, version: dict | None = None) -> DataFrame | None:
        """A table of the current (or the given) version, or None when there is none yet."""
        version = version or self.current()
        if version is None or name not in version["tables"]:
            return None
        return self.read_path(*version["tables"][name])

    def read_path(self, path: str | list[str], fmt: str) -> DataFrame:
        paths = parts_of((path, fmt))
        if fmt == "parquet":
            return self.spark.read.parquet(*paths)
        if fmt == "csv":
            return self.spark.read.option("header", "true").option("escape", '"').csv(paths)
        return self.spark.read.text(paths)

    def finished(self, run_key: str) -> dict[str, tuple[str, str]]:
        """Tables a run with this key has already written completely."""
        done = {}
        for r in self._records("_done/*.json", _DONE_SCHEMA):
            if r.run_key == run_key:
                done[r.table_name] = (r.path, r.fmt)
        return done

    # -- writing ---------------------------------------------------------
    def new_path(self, run_key: str, name: str) -> str:
        return f"{self.root}/runs/{run_key}/{name}-{uuid.uuid4().hex}"

    def write(self, run_key: str, name: str, df: DataFrame, fmt: str = "parquet", writer=None) -> str:
        """Write one table to a fresh folder and record it as complete for ``run_key``."""
        path = self.new_path(run_key, name)
        if writer is not None:
            writer(df, path)
        elif fmt == "parquet":
            df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        else:
            raise ValueError(f"no default writer for {fmt}")
        done = json.dumps({"run_key": run_key, "table_name": name, "path": path, "fmt": fmt})
        create_once(self.spark, f"{self.root}/_done/{uuid.uuid4().hex}.json", done)
        return path

    def commit(self, run_key: str, tables: dict[str, Place], after: int = 0) -> int:
        """Publish a complete version on top of version ``after`` (0: an empty store); it becomes what readers see."""
        seq = after + 1
        record = json.dumps({"seq": seq, "run_key": run_key, "tables": json.dumps(tables)})
        if not create_once(self.spark, f"{self.root}/_commits/{seq:012d}.json", record):
            raise CommitConflict(f"version {seq} of {self.root} has been committed by another load")
        return seq

    def update(self, change: Callable[[dict | None], dict[str, Place]], run_key: str | None = None) -> dict:
        """Replace some tables together, whatever other loads do meanwhile; returns the new version.

        ``change`` gets the version to build on and returns the places of the
        tables it has written. If another load commits first, nothing of it is
        published and it is called again with the newer version.
        """
        run_key = run_key or uuid.uuid4().hex
        while True:
            base = self.current()
            tables = {**(base or {"tables": {}})["tables"], **change(base)}
            try:
                seq = self.commit(run_key, tables, base["seq"] if base else 0)
                return {"seq": seq, "run_key": run_key, "tables": tables}
            except CommitConflict:
                continue

    def publish(self, name: str, df: DataFrame, fmt: str = "parquet", writer=None) -> DataFrame:
        """Replace one table by ``df`` for all readers, keep the others, and read it back."""
        run_key = uuid.uuid4().hex
        path = self.write(run_key, name, df, fmt, writer)
        self.update(lambda _: {name: (path, fmt)}, run_key)
        return self.read_path(path, fmt)


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
