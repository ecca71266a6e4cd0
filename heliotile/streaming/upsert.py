"""Keep the stored tile-year panel current as deliveries arrive, in batch or as a stream.

The merge rule is "latest valid delivery wins": per (tile, year) the row with
the greatest (ingested_at, source_file).  That rule is associative,
commutative and idempotent, so deliveries can be merged in any batching and
order, a repeated delivery changes nothing, and a correction that arrives
after a newer row never replaces it.

State lives in a folder the caller names (on the cluster's shared storage).
Rows are split into slots, one per year and hash of the tile, and every version
``v=<n>.<attempt>`` writes only the slots that its deliveries touch:

* ``rows/``       - the new content of those slots: all valid rows ever delivered
  (``kind=history``) and the current row of each tile-year (``kind=panel``);
* ``slots/``      - for every slot, the version that holds its content;
* ``applied/``    - the deliveries (or stream batches) that the version added, with
  their row count and content hash;
* ``quarantine/`` - invalid delivery rows with their reason.

A file delivered again with other rows is merged again and replaces all that it
delivered before.  As older rows are kept, a correction that is withdrawn or turns
out invalid brings back the row before it.

A version counts only once its ``applied`` entry is complete, and that entry is
written last.  A stop before that leaves folders that the next run ignores; it
writes new ones, so a restart neither loses nor duplicates rows.

A stream first sets its batches aside in ``waiting/`` and merges them together once
they are as many as those merged before, and at its end.  So stored rows are
rewritten about as often as their number doubles, not once per batch.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliotile.operators.ordering import with_position
from heliotile.plans.districts import latest_delivery
from heliotile.plans.panel import SNAPSHOT_COLUMNS, quarantine_reason
from heliotile.session import path_exists

KEYS = ["tile", "year"]
STORED_COLUMNS = ["tile", "year", *SNAPSHOT_COLUMNS, "source_file", "ingested_at"]
APPLIED_SCHEMA = "source_file string, version int, n_rows long, content string"
#: Slots of one year; stored rows are laid out by it, so a store keeps the value it began with.
SLOTS_PER_YEAR = 16


def slot() -> Column:
    """The part of the store that holds a tile-year."""
    part = F.pmod(F.xxhash64("tile"), F.lit(SLOTS_PER_YEAR))
    return F.concat(F.lit("y"), F.coalesce(F.col("year").cast("string"), F.lit("none")), F.lit("-"), part.cast("string"))


def from_files(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Rows whose source_file is (``left_semi``) or is not (``left_anti``) in ``files``; null is a name too."""
    names = files.select(F.col("source_file").alias("_name"))
    return rows.join(names, F.col("source_file").eqNullSafe(F.col("_name")), how)


class PanelStore:
    """The stored panel, the rows behind it and a log of applied deliveries, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, none if it does not exist."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()] if fs.exists(folder) else []

    def _commits(self) -> dict[int, str]:
        """The folder name of every complete version."""
        names = [n for n in self._folders(f"{self.root}/applied") if n.startswith("v=")]
        done = [n for n in names if path_exists(self.spark, f"{self.root}/applied/{n}")]
        return {int(n[2:].split(".")[0]): n for n in done}

    def committed_versions(self) -> list[int]:
        return sorted(self._commits())

    def applied(self) -> DataFrame:
        names = self._commits().values()
        if not names:
            return self.spark.createDataFrame([], APPLIED_SCHEMA)
        return self.spark.read.schema(APPLIED_SCHEMA).parquet(*[f"{self.root}/applied/{n}" for n in names])

    def slots(self) -> dict[str, str]:
        """The version folder of every slot: at most ``SLOTS_PER_YEAR`` entries a year."""
        commits = self._commits()
        if not commits:
            return {}
        return dict(map(tuple, self.spark.read.parquet(f"{self.root}/slots/{commits[max(commits)]}").collect()))

    def read(self, kind: str, schema: StructType, slots: dict[str, str]) -> DataFrame:
        """The ``history`` or ``panel`` rows of some slots."""
        if not slots:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/rows/{folder}/kind={kind}/slot={name}" for name, folder in slots.items()]
        )

    def merge(self, valid: DataFrame, added: DataFrame, replaced: DataFrame | None = None) -> None:
        """Store ``valid`` rows as a new version that logs ``added`` (source_file, n_rows, content).

        All stored rows of the ``replaced`` files are withdrawn first.  Only slots
        that gain or lose rows are read and written.
        """
        new = valid.select(*STORED_COLUMNS)
        slots = self.slots()
        changed = new.select(slot().alias("slot"))
        if replaced is not None:
            old = from_files(self.read("history", new.schema, slots), replaced, "left_semi")
            changed = changed.unionByName(old.select(slot().alias("slot")))
        touched = {r.slot for r in changed.distinct().collect()}
        rows = self.read("history", new.schema, {k: v for k, v in slots.items() if k in touched})
        if replaced is not None:
            rows = from_files(rows, replaced, "left_anti")
        rows = rows.unionByName(new).distinct()
        panel = latest_delivery(rows, KEYS, STORED_COLUMNS).select(*STORED_COLUMNS)

        version = max(self._commits(), default=-1) + 1
        taken = set(self._folders(f"{self.root}/rows"))
        name = next(n for n in (f"v={version}.{k}" for k in itertools.count()) if n not in taken)
        both = rows.withColumn("kind", F.lit("history")).unionByName(panel.withColumn("kind", F.lit("panel")))
        both.withColumn("slot", slot()).hint("rebalance", "kind", "slot").write.partitionBy("kind", "slot").parquet(
            f"{self.root}/rows/{name}"
        )
        written = [n.removeprefix("slot=") for n in self._folders(f"{self.root}/rows/{name}/kind=panel")]
        slots = {k: v for k, v in slots.items() if k not in touched} | dict.fromkeys(written, name)
        self.spark.createDataFrame(list(slots.items()), "slot string, folder string").coalesce(1).write.parquet(
            f"{self.root}/slots/{name}"
        )
        added.select("source_file", F.lit(version).alias("version"), "n_rows", "content").write.parquet(f"{self.root}/applied/{name}")


def read_panel(store: PanelStore, schema: StructType) -> DataFrame:
    """The latest valid row of every tile-year, with the stored columns of ``schema``."""
    stored = StructType([schema[c] for c in STORED_COLUMNS])
    return store.read("panel", stored, store.slots())


def delivery_contents(deliveries: DataFrame) -> DataFrame:
    """Earliest time, row count and content hash of each source_file, whatever the order of its rows."""
    columns = sorted(c for c in deliveries.columns if c != "source_file")
    # hashing skips nulls, so their places are hashed too
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(20,0)")
    return deliveries.groupBy("source_file").agg(
        F.min("ingested_at").alias("first"), F.count("*").alias("n_rows"), F.sum(row).cast("string").alias("content")
    )


def changed_deliveries(store: PanelStore, deliveries: DataFrame) -> DataFrame:
    """The source_files that are new or whose rows differ from those recorded last, and whether they are ``known``."""
    last = store.applied().groupBy("source_file").agg(F.max_by(F.struct("n_rows", "content"), "version").alias("last"))
    last = last.withColumnRenamed("source_file", "_name")
    found = delivery_contents(deliveries).join(last, F.col("source_file").eqNullSafe(F.col("_name")), "left")
    same = F.col("last.n_rows").eqNullSafe(F.col("n_rows")) & F.col("last.content").eqNullSafe(F.col("content"))
    return found.where(~same).select("source_file", "first", "n_rows", "content", F.col("last").isNotNull().alias("known")).checkpoint()


def _apply(store: PanelStore, deliveries: DataFrame, changed: DataFrame) -> None:
    """Merge the ``changed`` files' rows; invalid ones go to quarantine, once each."""
    new = from_files(deliveries, changed, "left_semi")
    reason = quarantine_reason(new)
    invalid = new.withColumn("reason", reason).where(F.col("reason").isNotNull())
    quarantine = f"{store.root}/quarantine"
    if path_exists(store.spark, quarantine):
        invalid = invalid.exceptAll(store.spark.read.schema(invalid.schema).parquet(quarantine))
    invalid.write.mode("append").parquet(quarantine)
    known = changed.where("known")
    store.merge(new.where(reason.isNull()), changed, None if known.isEmpty() else known)


def apply_deliveries(store: PanelStore, deliveries: DataFrame) -> DataFrame:
    """Merge every delivery (all rows of one source_file) that is new or has changed; returns the panel.

    A delivery whose rows are those recorded last under its name is skipped, so
    applying it twice is a no-op.  A changed one replaces all its earlier rows.
    """
    changed = changed_deliveries(store, deliveries)
    if not changed.isEmpty():
        _apply(store, deliveries, changed)
    return read_panel(store, deliveries.schema)


def panel_snapshot_upsert_into(spark: SparkSession, snapshots: DataFrame, root: str, batches: int = 3) -> DataFrame:
    """Apply all new or changed deliveries in order of their earliest row, in ``batches`` groups of consecutive files."""
    store = PanelStore(spark, root)
    changed = changed_deliveries(store, snapshots)
    count = changed.count()
    if count:
        size = -(-count // max(1, batches))
        placed = with_position(changed, [F.col("first").asc(), F.col("source_file").asc()])
        for start in range(0, count, size):
            _apply(store, snapshots, placed.where(F.col("position").between(start + 1, start + size)))
    return read_panel(store, snapshots.schema)


def panel_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel after merging every tile delivery, rerunnable without duplicates."""
    from heliotile.session import checkpoint_root, run_key
    from heliotile.sources.tables import read_table

    snaps = read_table(spark, data_dir, "tile_snapshots")
    root = f"{checkpoint_root(spark)}/heliotile-upsert/deliveries-{run_key(data_dir)}"
    return panel_snapshot_upsert_into(spark, snaps, root)


# ------------------------------------------------------------------ streaming
STREAM_COLUMNS = ["tile", "year", "panel_area_m2", "total_rooftops", "rooftops_without_solar", "ingested_at"]


def stream_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    root: str,
    max_files_per_trigger: int = 1,
    file_glob: str | None = None,
) -> DataFrame:
    """Run a Structured Streaming upsert of tile deliveries read from ``source_dir`` until all
    available files are processed, and return the stored panel.

    Micro-batches are set aside and merged into the versioned store several at once;
    their ids are recorded with the version, so a batch replayed after a restart is
    skipped, and one that still waited then is merged.  There is no watermark: late corrections are merged by ingested_at whatever their age.
    """
    store = PanelStore(spark, root)
    merged = {r.source_file for r in store.applied().select("source_file").collect()}
    waiting = [n for n in store._folders(f"{root}/waiting") if n not in merged and path_exists(spark, f"{root}/waiting/{n}")]

    def merge_waiting() -> None:
        rows = spark.read.schema(schema).parquet(*[f"{root}/waiting/{name}" for name in waiting])
        # files may arrive in several parts, so a batch adds rows and withdraws none
        store.merge(rows, spark.createDataFrame([(name, None, None) for name in waiting], "source_file string, n_rows long, content string"))
        merged.update(waiting)
        waiting.clear()

    def take_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if name not in merged and name not in waiting:
            reason = quarantine_reason(batch)
            quarantine = f"{root}/quarantine/batch={batch_id}"
            if not path_exists(spark, quarantine):  # a batch repeated after a stop has written its rows already
                batch.withColumn("reason", reason).where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine)
            # parts left by a stop may stay: rows that come twice count once
            batch.where(reason.isNull()).write.mode("append").parquet(f"{root}/waiting/{name}")
            waiting.append(name)
        if waiting and len(waiting) >= len(merged):
            merge_waiting()

    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)
    q = (
        stream.writeStream.foreachBatch(take_batch)
        .option("checkpointLocation", f"{root}/stream-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if waiting:
        merge_waiting()
    return read_panel(store, spark.createDataFrame([], schema).schema).select(*STREAM_COLUMNS)


def snapshot_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live panel after streaming every tile delivery through the upsert sink."""
    from heliotile.session import checkpoint_root, is_folder, run_key
    from heliotile.sources.tables import SCHEMAS

    schema = ", ".join(f"{c} {t}" for c, t in SCHEMAS["tile_snapshots"])
    root = f"{checkpoint_root(spark)}/heliotile-upsert/delivery-stream-{run_key(data_dir)}"
    table = f"{data_dir}/tile_snapshots.parquet"
    if is_folder(spark, table):  # a table of part files: each file is a delivery
        return stream_upsert(spark, table, schema, root)
    return stream_upsert(spark, data_dir, schema, root, file_glob="tile_snapshots*.parquet")
