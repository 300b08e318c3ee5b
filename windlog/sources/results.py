"""Result stores for windowed counts.

All stores of a deployment live in one Parquet dataset partitioned by
(generation, index_name, batch_block), a block being a run of consecutive
batch ids (1,000 by default), so a live job does not leave one folder per
10-second trigger:

- a micro-batch is merged into its block: the block's rows of other batches
  are kept, the batch's own rows are replaced, and the block is rewritten by
  dynamic partition overwrite; a retried batch therefore never duplicates
  rows, and an empty batch writes nothing;
- a reset starts a new generation instead of deleting anything; readers see
  only the newest generation, and the live job takes a fresh checkpoint
  folder per generation, since batch ids restart at 0;
- a rebuild from history is stored as the batch before the first live one,
  with the offsets it reached, so the live job neither overwrites nor repeats it;
- reading a store that was never written gives zero typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from windlog.schemas import count_doc_schema

GENERATION = "generation"
_DOC_FIELDS = ["batch_id", "window_start", "window_end", "service", "index_name"]
BLOCK = "batch_block"
#: Batch id of counts rebuilt from history; live batches start at 0.
REBUILT = -1


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _doc_schema(count_cols) -> StructType:
    cols = [count_cols] if isinstance(count_cols, str) else list(count_cols)
    base = count_doc_schema(cols[0])
    return StructType(base.fields + [StructField(c, LongType(), True) for c in cols[1:]])


def folder_values(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Values of the folders ``name=value`` in ``folder``."""
    fs, p = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [n.split("=", 1)[1] for n in names if n.startswith(name + "=")]


class CountStores:
    """The count stores under ``root``, plus their checkpoint folders."""

    def __init__(self, spark: SparkSession, root: str, block_size: int = 1000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.block_size = int(block_size)

    # Generations ------------------------------------------------------------------------
    def generations(self) -> list[int]:
        """Generations that have stored counts or a checkpoint."""
        return sorted({int(value) for folder in (self.root, f"{self.root}/_checkpoints")
                       for value in self._values(folder, GENERATION)})

    def _values(self, folder: str, name: str) -> list[str]:
        return folder_values(self.spark, folder, name)

    def _check_block_size(self) -> None:
        """Record the block size at the first write; refuse another one, which would overwrite blocks."""
        layout = f"{self.root}/_layout"
        stored = self._values(layout, "block_size")
        if not stored:
            fs, p = _fs(self.spark, f"{layout}/block_size={self.block_size}")
            fs.mkdirs(p)
        elif stored != [str(self.block_size)]:
            raise ValueError(f"{self.root} has blocks of {', '.join(stored)} batches, not {self.block_size}")

    def current_generation(self) -> int:
        gens = self.generations()
        return gens[-1] if gens else 0

    def reset(self) -> int:
        """Start an empty generation of every store and of the checkpoints; nothing is deleted.

        A root that holds no store yet is left as it is.
        """
        gens = self.generations()
        if not gens:
            return 0
        nxt = gens[-1] + 1
        fs, p = _fs(self.spark, f"{self.root}/{GENERATION}={nxt}")
        fs.mkdirs(p)
        return nxt

    def checkpoint_dir(self, query_name: str) -> str:
        """Checkpoint folder of one live query in the current generation."""
        return f"{self.root}/_checkpoints/{GENERATION}={self.current_generation()}/{query_name}"

    # Writing ----------------------------------------------------------------------------
    def write_batch(self, batch: DataFrame, batch_id: int, index_name: str) -> None:
        """Store one micro-batch of emitted counts under its batch id, replacing a retried one.

        An aggregate's update output has one row per key, so it is stored as is.
        """
        self.write_batches(batch.withColumn("index_name", F.lit(index_name))
                           .withColumn("batch_id", F.lit(int(batch_id)).cast("long")), dedupe=False)

    def write_batches(self, docs: DataFrame, dedupe: bool = True) -> None:
        """Store rows that carry index_name and batch_id; each (index_name, batch_id) is one batch.

        Exact repeats within a batch are stored once; rows already stored for
        the same batches are replaced. Only the blocks the batches fall in are
        read and rewritten (dynamic partition pruning on the semi join); with
        a block size of 1 a batch is its own partition and nothing is read.
        """
        self._check_block_size()
        gen = self.current_generation()
        count_cols = [c for c in docs.columns if c not in _DOC_FIELDS]
        new = docs.select(*_DOC_FIELDS[:-1], *count_cols, "index_name")
        new = (new.distinct() if dedupe else new)
        new = (new.withColumn(GENERATION, F.lit(gen))
               .withColumn(BLOCK, F.floor(F.col("batch_id") / F.lit(self.block_size)).cast("long")))
        parts = [GENERATION, "index_name", BLOCK]
        held = None
        if self.block_size > 1 and path_exists(self.spark, self.root) and self._has_data():
            # The new rows are used three times below; keep them instead of recomputing.
            new = held = new.persist()
            current = self._raw(count_cols).filter(F.col(GENERATION) == F.lit(gen))
            touched = new.select(*parts).distinct()
            written = new.select("index_name", "batch_id").distinct()
            kept = (current.join(touched, parts, "left_semi")
                    .join(written, ["index_name", "batch_id"], "left_anti"))
            out = kept.select(*new.columns).unionByName(new)
            # Cut lineage to the blocks being rewritten before overwriting them (reliable checkpoint).
            out = out.checkpoint(eager=True)
        else:
            out = new
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.root))
        if held is not None:
            held.unpersist()

    def write_rebuilt(self, docs: DataFrame, reached: DataFrame) -> None:
        """Store counts rebuilt from history, and the last offset they cover in each topic partition.

        The offsets (partition, offset) are written last: without them the live job starts from the beginning.
        """
        self.write_batches(docs.withColumn("batch_id", F.lit(REBUILT).cast("long")), dedupe=False)
        reached.select("partition", "offset").write.mode("overwrite").parquet(self._reached_path())

    def _reached_path(self) -> str:
        return f"{self.root}/_rebuilt/{GENERATION}={self.current_generation()}"

    def rebuilt_offsets(self) -> DataFrame | None:
        """Last offset per topic partition that the current generation's rebuild covers, if there was one."""
        path = self._reached_path()
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.schema("partition int, offset long").parquet(path)

    def with_rebuilt(self, batch: DataFrame, index_name: str) -> DataFrame:
        """Add the rebuilt counts to a live batch's running totals, which began at zero after the rebuild."""
        if self.rebuilt_offsets() is None:
            return batch
        counts = [c for c in batch.columns if c not in _DOC_FIELDS]
        first = batch.agg(F.min("window_start")).first()[0]
        rebuilt = self._raw(counts).filter(
            (F.col(GENERATION) == self.current_generation()) & (F.col("index_name") == index_name)
            & (F.col("batch_id") == REBUILT) & (F.col(BLOCK) == REBUILT // self.block_size) & (F.col("window_start") >= F.lit(first)))
        rebuilt = rebuilt.select(F.col("window_start").alias("_start"), F.col("service").alias("_service"),
                                 *[F.col(c).alias(f"_{c}") for c in counts])
        same = (F.col("window_start") == F.col("_start")) & F.col("service").eqNullSafe(F.col("_service"))
        total = {c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in counts}
        return batch.join(rebuilt, same, "left").withColumns(total).select(*batch.columns)

    def _full_schema(self, count_cols) -> StructType:
        schema = _doc_schema(count_cols)
        return StructType([f for f in schema.fields if f.name != "index_name"]
                          + [StructField(GENERATION, IntegerType(), True), schema["index_name"],
                             StructField(BLOCK, LongType(), True)])

    def _has_data(self) -> bool:
        fs, p = _fs(self.spark, self.root)
        return any(st.isDirectory() and st.getPath().getName().startswith(GENERATION + "=")
                   and len(fs.listStatus(st.getPath())) > 0 for st in fs.listStatus(p))

    def _raw(self, count_cols) -> DataFrame:
        return self.spark.read.schema(self._full_schema(count_cols)).option("basePath", self.root).parquet(self.root)

    # Reading ----------------------------------------------------------------------------
    def read(self, count_col, index_name: str | None = None, prefix: str | None = None) -> DataFrame:
        """The current generation's stored rows, typed; zero rows when nothing was stored.

        ``count_col`` names the count column, or a list of them for a store
        holding several counts per row.
        """
        schema = _doc_schema(count_col)
        if not path_exists(self.spark, self.root) or not self._has_data():
            return self.spark.createDataFrame([], schema)
        df = self._raw(count_col).filter(F.col(GENERATION) == F.lit(self.current_generation()))
        if index_name is not None:
            df = df.filter(F.col("index_name") == F.lit(index_name))
        if prefix is not None:
            df = df.filter(F.col("index_name").startswith(prefix))
        return df.select(*schema.fieldNames())


class LatestTable:
    """A keyed table of current counts, one row per (series, index_name, window_start, service).

    Each micro-batch of revisions is merged in: a key's row is replaced only
    by a row with a higher batch_id, so replaying or reordering batches
    leaves the table the same. The table is partitioned by series, store and
    event day; a merge rewrites only the days the batch touches.
    """

    KEY = ["series", "index_name", "window_start", "service"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        from windlog.schemas import LATEST_COUNT
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LATEST_COUNT)
        return self._stored().select(*LATEST_COUNT.fieldNames())

    def _stored(self) -> DataFrame:
        """The stored rows; a table that only got empty batches has none."""
        from windlog.schemas import LATEST_COUNT
        return self.spark.read.schema(StructType([*LATEST_COUNT.fields, StructField("day", DateType())])).parquet(self.path)

    def merge(self, revisions: DataFrame) -> None:
        """Merge revisions (series, index_name, window_start, window_end, service, count, batch_id)."""
        from windlog.operators.revisions import latest_revisions
        from windlog.schemas import LATEST_COUNT
        batch = revisions.select(*LATEST_COUNT.fieldNames()).withColumn("day", F.to_date("window_start"))
        if path_exists(self.spark, self.path):
            current = self._stored()
            touched = batch.select("series", "index_name", "day").distinct()
            # Only partitions the batch touches are read (dynamic partition pruning on the join).
            current = current.join(touched, ["series", "index_name", "day"], "left_semi")
            both = current.select(*batch.columns).unionByName(batch)
        else:
            both = batch
        merged = latest_revisions(both, "count", key=self.KEY).withColumn("day", F.to_date("window_start"))
        # Cut lineage to the table before overwriting its partitions (reliable checkpoint).
        merged = merged.checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("series", "index_name", "day").parquet(self.path))
