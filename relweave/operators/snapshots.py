"""Versioned Parquet tables on a shared file system.

Parquet has no UPDATE or DELETE. A change therefore writes a complete new
version into its own folder (``v=000001``, ``v=000002``...) and then drops a
``_COMMITTED`` marker; readers take the newest committed version. A job never
writes the folder it reads, and several tables written in one commit (a table
and its audit log) become visible together.

``AppendTable`` keeps deliveries as separate ``batch=<id>`` folders: loading a
delivery writes only its own folder (with its high-water marks, such as the
largest id handed out), earlier deliveries are never rewritten, and loading a
delivery that is already committed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_COMMITTED"


class _Fs:
    """Minimal file-system access through the Hadoop client of the session."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self.fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def touch(self, path: str, text: str = "") -> None:
        out = self.fs.create(self._Path(path), True)
        if text:
            out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._Path(path))
        reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if there is no such folder."""
    return _Fs(spark, path).children(path)


class SnapshotTable:
    """A table (or a group of tables committed together) kept as immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def versions(self) -> list[int]:
        out = []
        for name in self._fs.children(self.root):
            if name.startswith("v=") and self._fs.exists(f"{self.root}/{name}/{_MARKER}"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int, name: str = "data") -> str:
        return f"{self.root}/v={version:06d}/{name}"

    def read(self, name: str = "data", version: int | None = None) -> DataFrame:
        version = version if version is not None else self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(version, name))

    def commit_many(self, frames: dict[str, DataFrame]) -> int:
        """Write all ``frames`` as one new version; visible only once all are written.

        What a commit that died before its end left of this version is replaced.
        """
        version = (self.latest() or 0) + 1
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(self.path(version, name))
        self._fs.touch(f"{self.root}/v={version:06d}/{_MARKER}")
        return version

    def has_version(self, version: int) -> bool:
        return self._fs.exists(f"{self.root}/v={version:06d}/{_MARKER}")

    def commit_version(self, version: int, frames: dict[str, DataFrame]) -> bool:
        """Write ``frames`` as exactly ``version`` unless it is already committed; True if written.

        Makes a replayed step (for example a micro-batch after a restart)
        idempotent: a half-written folder of an uncommitted version is replaced.
        """
        if self.has_version(version):
            return False
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(self.path(version, name))
        self._fs.touch(f"{self.root}/v={version:06d}/{_MARKER}")
        return True

    def commit(self, df: DataFrame, name: str = "data") -> DataFrame:
        """Write ``df`` as the next version and return that version read back."""
        version = self.commit_many({name: df})
        return self.read(name, version)


class AppendTable:
    """Tables made of deliveries, each table one folder partitioned by ``delivery``.

    Delivery ``batch`` writes its frames once into ``<name>/delivery=<batch>``
    and then drops a commit marker (with its high-water marks) under
    ``_commits``. Readers take only committed deliveries, by partition
    pruning, so a delivery that failed half-way is invisible and is simply
    written again; a committed one is never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def _commit_path(self, batch: int) -> str:
        return f"{self.root}/_commits/delivery={batch}"

    def batches(self) -> list[int]:
        out = []
        for name in self._fs.children(f"{self.root}/_commits"):
            if name.startswith("delivery=") and not name.endswith(".marks"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def has(self, batch: int) -> bool:
        return self._fs.exists(self._commit_path(batch))

    def append(self, frames: dict[str, DataFrame], batch: int, marks: dict[str, int] | None = None) -> bool:
        """Write delivery ``batch`` (and its high-water ``marks``) unless committed; True if written."""
        if self.has(batch):
            return False
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/delivery={batch}")
        text = "\n".join(f"{k}={int(v)}" for k, v in sorted((marks or {}).items()))
        self._fs.touch(f"{self._commit_path(batch)}.marks", text)
        self._fs.touch(self._commit_path(batch))
        return True

    def marks(self, batch: int) -> dict[str, int]:
        """High-water marks stored with ``batch`` (empty when there are none)."""
        path = f"{self._commit_path(batch)}.marks"
        if not self._fs.exists(path):
            return {}
        out = {}
        for line in self._fs.read_text(path).splitlines():
            if "=" in line:
                k, v = line.split("=", 1)
                out[k] = int(v)
        return out

    def read(self, name: str, batches: list[int] | None = None, with_batch: str | None = None) -> DataFrame | None:
        """Frame ``name`` of the committed deliveries (all, or those listed); None when there is none."""
        chosen = [b for b in self.batches() if batches is None or b in batches]
        present = {int(c.split("=", 1)[1]) for c in self._fs.children(f"{self.root}/{name}") if c.startswith("delivery=")}
        chosen = [b for b in chosen if b in present]
        if not chosen:
            return None
        df = (self.spark.read.option("basePath", f"{self.root}/{name}").parquet(f"{self.root}/{name}")
              .filter(F.col("delivery").isin(chosen)))
        if with_batch:
            delivery = F.col("delivery").cast("int")
            return df.withColumn("delivery", delivery) if with_batch == "delivery" else \
                df.withColumn(with_batch, delivery).drop("delivery")
        return df.drop("delivery")
