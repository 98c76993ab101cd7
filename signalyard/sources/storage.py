"""Layer tables on a shared file system, written so that reruns are safe.

Nothing is ever overwritten: every write goes to new ``version=<n>`` folders and
counts only once an empty marker file ``_versions/<n>`` exists, which is created
after Spark has finished writing.  A write that stops half-way leaves the table as
it was, and the next one takes a new number.  A marker can also name the batch of a
stream that was written; the same batch is then not written again.

* **Whole tables** (raw, marts, thresholds) are replaced as a whole; the newest
  version is current.
* **Tables in parts** have a folder per part, each with versions of its own, and a write
  touches only the parts that its rows belong to.  Dated history (quality snapshots,
  alerts) is kept by month of ``run_date``, as a part per day would be one tiny file;
  tables with a row per key (clean customers) by a hash of the key; appended rows
  (landed lines) by batch.

A large part is written by several tasks.  Writers are assumed to be one job at a
time per table, and a table is written in one of these ways only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.operators.merge import merge_rows, replace_rows

_VERSION_DIR = re.compile(r"^version=(\d+)$")
_MARKER = re.compile(r"^(\d+)(?:\.(.+))?$")
# Partition columns of tables in parts: the month of run_date as yyyy-MM, the number
# of a key's bucket (the label holds how many there are), the name of a batch.
MONTH = "run_month"
BUCKET = "bucket_of_"
BATCH = "batch"
# Folder name of rows without a run date.
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_FILE = 10_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_below(spark: SparkSession, folder: str, file_path: Column) -> Column:
    """Paths of files that Spark has read, relative to the ``folder`` they lie in."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    root = root.rstrip("/") + "/"
    # Spark states paths as URIs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, root) + len(root))


class _FileSystem:
    """Listing and existence checks through the Hadoop FileSystem API, so the
    same code works on local disk, HDFS and object stores."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(p.getFileSystem(self._conf).exists(p))

    def children(self, path: str) -> list[str]:
        p = self._path(path)
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def size(self, path: str) -> int:
        """Bytes of all files below a folder."""
        p = self._path(path)
        return p.getFileSystem(self._conf).getContentSummary(p).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file."""
        p = self._path(path)
        p.getFileSystem(self._conf).create(p, True).close()


class TableStore:
    """Named tables under ``root``.  New tables with a row per key get as many ``buckets``
    as the session has shuffle partitions unless a number is given."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._fs = _FileSystem(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _markers(self, name: str) -> dict[int, str | None]:
        """Committed versions with the batch that each holds."""
        found = map(_MARKER.match, self._fs.children(f"{self.path(name)}/_versions"))
        return {int(m.group(1)): m.group(2) for m in found if m}

    def committed_versions(self, name: str) -> list[int]:
        return sorted(self._markers(name))

    def has_batch(self, name: str, batch: str | None) -> bool:
        """Whether the batch was written to the table before."""
        return batch is not None and batch in self._markers(name).values()

    def _start(self, name: str) -> int:
        """A version number that no write has used, finished or not."""
        started = [int(v) for v in self._fs.children(f"{self.path(name)}/_started") if v.isdigit()]
        version = max([0, *started, *self._markers(name)]) + 1
        self._fs.touch(f"{self.path(name)}/_started/{version}")
        return version

    def _commit(self, name: str, version: int, batch: str | None = None) -> None:
        self._fs.touch(f"{self.path(name)}/_versions/{version}{'' if batch is None else f'.{batch}'}")

    # Whole tables ---------------------------------------------------------------

    def current_version(self, name: str) -> int | None:
        versions = self.committed_versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, schema: StructType | None = None, version: int | None = None) -> DataFrame:
        """Current (or the given) version of a whole table."""
        if version is None:
            version = self.current_version(name)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path(name)}/version={version}")

    def replace(self, name: str, df: DataFrame, batch: str | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and return its number.  A ``batch``
        that was written before is left as it is."""
        for version, written in self._markers(name).items():
            if batch is not None and written == batch:
                return version
        version = self._start(name)
        df.write.parquet(f"{self.path(name)}/version={version}")
        self._commit(name, version, batch)
        return version

    def ensure(self, name: str, schema: StructType) -> bool:
        """Create an empty table with ``schema`` unless one exists; TRUE if created."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schema))
        return True

    # Tables in parts ------------------------------------------------------------

    def _parts(self, name: str, label: str, values: Iterable[str] | None = None) -> dict[str, set[int]]:
        """Folders of all parts of a table, or of those with the given values, with the
        committed versions of each."""
        committed = set(self._markers(name))
        wanted = None if values is None else {f"{label}={value}" for value in values}
        found = {}
        for part in sorted(self._fs.children(self.path(name))):
            if part.startswith(f"{label}=") and (wanted is None or part in wanted):
                folders = map(_VERSION_DIR.match, self._fs.children(f"{self.path(name)}/{part}"))
                found[part] = committed.intersection(int(m.group(1)) for m in folders if m)
        return found

    def _read_newest(self, name: str, schema: StructType, parts: dict[str, set[int]]) -> DataFrame:
        """The newest of the given versions of each part."""
        paths = [f"{self.path(name)}/{part}/version={max(versions)}" for part, versions in parts.items() if versions]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _read_parts(self, name: str, schema: StructType, label: str, values: Iterable[str] | None = None) -> DataFrame:
        """All parts of a table, or those with the given values, at their newest versions."""
        return self._read_newest(name, schema, self._parts(name, label, values))

    def _write_parts(
        self, name: str, df: DataFrame, schema: StructType, label: str, value: Column, batch: str | None = None
    ) -> None:
        """Write the parts that ``df`` has rows of anew."""
        version = self._start(name)
        (
            df.select(*schema.names, value.alias(label), F.lit(version).alias("version"))
            # Rows of a part go together, but those of a large one to several tasks.
            .hint("rebalance", F.col(label))
            .write.mode("append")
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .partitionBy(label, "version")
            .parquet(self.path(name))
        )
        self._commit(name, version, batch)

    # Appended rows

    def append(self, name: str, df: DataFrame, schema: StructType, batch: str) -> None:
        """Add the rows of a batch, once."""
        if not self.has_batch(name, batch):
            self._write_parts(name, df, schema, BATCH, F.lit(batch), batch)

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        return self._read_parts(name, schema, BATCH)

    # Rows by key

    def _bucket(self, name: str, key: str) -> tuple[str, Column]:
        """Label and number of a key's bucket.  A table keeps the number of buckets that it
        began with."""
        labels = {c.split("=")[0] for c in self._fs.children(self.path(name)) if c.startswith(BUCKET)}
        label = labels.pop() if labels else f"{BUCKET}{self.buckets}"
        return label, F.pmod(F.xxhash64(key), F.lit(int(label.removeprefix(BUCKET)))).cast("string")

    def read_keyed(self, name: str, schema: StructType, key: str | None = None, touched: DataFrame | None = None) -> DataFrame:
        """A table with a row per key, or only the buckets that keys of ``touched`` fall into."""
        label, bucket = self._bucket(name, key or schema.names[0])
        numbers = None if touched is None else [r[0] for r in touched.select(bucket).distinct().collect()]  # one per bucket
        return self._read_parts(name, schema, label, numbers)

    def update_keyed(
        self, name: str, touched: DataFrame, merge: Callable[[DataFrame], DataFrame], schema: StructType,
        key: str | None = None, batch: str | None = None,
    ) -> None:
        """Replace the buckets that keys of ``touched`` fall into by what ``merge`` makes of
        their rows; all other buckets stay as they are."""
        if not self.has_batch(name, batch):
            label, bucket = self._bucket(name, key or schema.names[0])
            merged = merge(self.read_keyed(name, schema, key, touched))
            self._write_parts(name, merged, schema, label, bucket, batch)

    def keyed_change(self, name: str, schema: StructType, batch: str) -> tuple[DataFrame, DataFrame]:
        """The buckets that a written batch replaced, as they were before it and after it."""
        version = next(v for v, written in self._markers(name).items() if written == batch)
        label, _ = self._bucket(name, schema.names[0])
        parts = {part: versions for part, versions in self._parts(name, label).items() if version in versions}
        before = {part: {v for v in versions if v < version} for part, versions in parts.items()}
        return self._read_newest(name, schema, before), self._read_newest(name, schema, dict.fromkeys(parts, {version}))

    # Dated history

    def read_history(self, name: str, schema: StructType, months: Iterable[str] | None = None) -> DataFrame:
        """A dated table, or only its ``months`` (``yyyy-MM``), with columns in
        ``schema`` order; empty if missing."""
        return self._read_parts(name, schema, MONTH, months)

    def write_history(self, name: str, df: DataFrame, schema: StructType) -> None:
        """Write the rows' months anew; used to create the table."""
        self._write_parts(name, df, schema, MONTH, F.date_format("run_date", "yyyy-MM"))

    def upsert_history(
        self,
        name: str,
        source: DataFrame,
        keys: Sequence[str],
        schema: StructType,
        update_columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Merge ``source`` into the dated table; returns the merged rows of the
        touched dates.  Only the months of those dates are rewritten."""
        staged = source.checkpoint(eager=True)
        month = F.coalesce(F.date_format("run_date", "yyyy-MM"), F.lit(_NO_MONTH))
        months = [r[0] for r in staged.select(month).distinct().collect()]
        existing = self.read_history(name, schema, months)
        if update_columns is None:
            merged = replace_rows(existing, staged, keys)
        else:
            merged = merge_rows(existing, staged, keys, update_columns)
        merged = merged.select(*schema.names).checkpoint(eager=True)
        self.write_history(name, merged, schema)
        touched = staged.select(F.col("run_date").alias("_touched")).distinct()
        return merged.join(touched, F.col("run_date").eqNullSafe(F.col("_touched")), "left_semi")

    # What stopped writes left ---------------------------------------------------

    def unfinished_versions(self) -> DataFrame:
        """Folders that no reader will ever use, because their write stopped before its
        marker was set: table_name, version, folder, bytes, and the rows readable from them.

        A write that is still running looks the same, so look at the store while no job
        writes to it.  ``version`` is NULL for files that a stopped write to a table in parts
        had not yet moved to their versions.  Only reads the store.
        """
        found = []
        for name in self._fs.children(self.root):
            inside = self._fs.children(self.path(name))
            if "_started" not in inside:
                continue
            committed = set(self._markers(name))
            parts = [f"{name}/{part}" for part in inside if "=" in part and not _VERSION_DIR.match(part)]
            for parent in (name, *parts):
                for folder in inside if parent == name else self._fs.children(self.path(parent)):
                    version = _VERSION_DIR.match(folder)
                    if (version and int(version.group(1)) not in committed) or folder == "_temporary":
                        path = f"{parent}/{folder}"
                        found.append((name, int(version.group(1)) if version else None, path, self._fs.size(self.path(path))))
        folders = self.spark.createDataFrame(found, "table_name string, version bigint, _below string, bytes bigint")
        folders = folders.withColumn("folder", F.concat(F.lit(f"{self.root}/"), "_below"))
        paths = [self.path(path) for _, version, path, _ in found if version is not None]
        if not paths:
            return folders.select("table_name", "version", "folder", "bytes", F.lit(0).cast("bigint").alias("rows"))
        # Tables differ in their columns and files may be cut off, so only rows are counted.
        files = (
            self.spark.read.schema(StructType([]))
            .options(recursiveFileLookup=True, ignoreCorruptFiles=True)
            .parquet(*paths)
            .groupBy(F.col("_metadata.file_path").alias("_path"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .select(path_below(self.spark, self.root, F.col("_path")).alias("_file"), "_rows")
        )
        rows = files.groupBy(F.regexp_replace("_file", "/[^/]*$", "").alias("_below")).agg(F.sum("_rows").alias("rows"))
        return folders.join(rows, "_below", "left").select(
            "table_name", "version", "folder", "bytes", F.coalesce("rows", F.lit(0)).alias("rows")
        )
