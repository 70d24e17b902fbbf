"""Continuous intake of upload lines and import-log rows as they land.

Two Structured Streaming queries read Parquet files as they arrive in two
folders, one for upload lines and one for import-log rows, and fold each
micro-batch into state tables under a state folder with `foreachBatch`:

* `lines/`: upload lines by batch; readers keep one row per (import_id, line_no), so a line
  delivered twice counts once.
* `imports/`: import-log rows by batch; readers keep one row per import id.
* `verdicts/` and `counts/`: the parsed and checked lines of each file, and how many there
  are by verdict.
* `daily/`: revenue totals per (tenant, file, sale date) of the file's valid lines.

The last three hold, by batch, all that is known of the files that the batch touched; of each file
readers take the newest batch. So a batch writes a few files, however many sales files it brings,
and costs what its own files cost. Which files apply, and which of them a later `replace`
empties, follows at any time from the counts and the import log, one row for each file, so files may
land in any order.

Every batch step is idempotent, so a batch replayed after a restart changes
nothing; progress lives in each query's checkpoint folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators import flat, ingest

ORG = "organization_id"

DAILY = f"{ORG} string, sale_date date, records long, revenue decimal(38,6), orders long, cancelled long"
LINES = (
    f"{ORG} string, import_id string, line_no int, order_date date, customer_name string, customer_region string, product_name string, "
    "quantity long, unit_price decimal(14,2), unit_cost decimal(14,2), line_revenue decimal(16,2)"
)

UPLOAD_SCHEMA = T.StructType(
    [T.StructField(ORG, T.StringType()), T.StructField("import_id", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in flat.DATA_COLUMNS]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


class LandingState:
    """State tables fed by the two intake streams."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.lines_path = f"{self.state_dir}/lines"
        self.imports_path = f"{self.state_dir}/imports"
        self.daily_path = f"{self.state_dir}/daily"
        self.verdicts_path = f"{self.state_dir}/verdicts"
        self.counts_path = f"{self.state_dir}/counts"

    def imports(self) -> DataFrame | None:
        raw = _read(self.spark, self.imports_path)
        if raw is None:
            return None
        # The newest version of an import counts, as its status and row counts change while it runs.
        version = F.struct("_batch", "processed_rows", "completed_at")
        newest = raw.groupBy("id").agg(F.max_by(F.struct(*raw.columns), version).alias("row"))
        return newest.select("row.*").drop("_batch")

    def daily(self) -> DataFrame | None:
        return self._newest(self.daily_path)

    def verdicts(self) -> DataFrame | None:
        return self._newest(self.verdicts_path)

    def counts(self) -> DataFrame | None:
        return self._newest(self.counts_path)

    def _newest(self, path: str) -> DataFrame | None:
        """Of each file the rows of the last batch that touched it; counts are written last and so tell which is complete."""
        counts = _read(self.spark, self.counts_path)
        if counts is None:
            return None
        last = counts.groupBy("import_id").agg(F.max("_batch").alias("_batch"))
        return self.spark.read.parquet(path).join(last, ["import_id", "_batch"]).drop("_batch")

    # -- batch steps: each rewrites only partitions named by its own batch id ----------

    def _write(self, rows: DataFrame, batch_id: int, path: str) -> None:
        rows.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "_batch"
        ).parquet(path)

    def add_lines(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        self._write(batch.select(*UPLOAD_SCHEMA.fieldNames()), batch_id, self.lines_path)
        touched = self._lines_of_batch(batch_id)
        # An import takes an empty measure for 0; for the daily totals it is missing.
        measured = reduce(Column.__and__, [F.coalesce(F.col(x) != "", F.lit(False)) for x in ("Revenue", "Orders", "Cancelled")])
        self._write(ingest.row_verdicts(touched.withColumn("_measured", measured)), batch_id, self.verdicts_path)
        fresh = self.spark.read.parquet(self.verdicts_path).where(F.col("_batch") == batch_id)
        self._write(self._daily(fresh), batch_id, self.daily_path)
        self._write(ingest.line_counts(fresh), batch_id, self.counts_path)

    def _lines_of_batch(self, batch_id: int) -> DataFrame:
        """All lines of the files in this batch, those of earlier batches too."""
        lines = self.spark.read.parquet(self.lines_path)
        new = lines.where(F.col("_batch") == batch_id)
        counts = _read(self.spark, self.counts_path)
        if counts is not None:
            files = new.select("import_id").distinct()
            # Only batches that brought lines of these files are read again.
            earlier = counts.where(F.col("_batch") != batch_id).join(files, "import_id", "left_semi").select("_batch").distinct()
            numbers = [row["_batch"] for row in earlier.collect()]
            if numbers:
                new = new.unionByName(lines.where(F.col("_batch").isin(numbers)).join(files, "import_id", "left_semi"))
        return new.drop("_batch")

    def _daily(self, verdicts: DataFrame) -> DataFrame:
        valid = verdicts.where("_measured").dropna(subset=["order_date", "revenue", "orders", "cancelled"])
        return valid.groupBy(ORG, "import_id", F.col("order_date").alias("sale_date")).agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("cancelled").cast("bigint").alias("cancelled"),
        )

    def add_imports(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, batch_id, self.imports_path)


def start_intake(
    spark: SparkSession,
    uploads_dir: str,
    imports_dir: str,
    state: LandingState,
    checkpoint_dir: str,
    imports_schema: T.StructType,
    available_now: bool = True,
) -> list:
    """Run (or start) the two intake queries.

    With `available_now` each query processes every file present, in batches,
    then stops; otherwise both keep running and the caller stops them.
    """

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")

    up = spark.readStream.schema(UPLOAD_SCHEMA).option("maxFilesPerTrigger", 64).parquet(uploads_dir)
    im = spark.readStream.schema(imports_schema).parquet(imports_dir)
    queries = []
    for stream, step, name in ((up, state.add_lines, "lines"), (im, state.add_imports, "imports")):
        w = stream.writeStream.foreachBatch(step).option("checkpointLocation", os.path.join(checkpoint_dir, name))
        q = trigger(w).start()
        if available_now:
            q.awaitTermination()
        queries.append(q)
    return queries


def daily_totals(state: LandingState) -> DataFrame:
    """Per tenant and sale date: totals over the lines of live files, as of the state now.

    A replace import retires earlier files through `active_imports`, so their
    totals drop out; lines that land late update their day on the next batch. Before anything has
    landed there are none.
    """
    daily, imports = state.daily(), state.imports()
    if daily is None or imports is None:
        return state.spark.createDataFrame([], DAILY)
    live = flat.active_imports(imports).select(ORG, "import_id")
    return (
        daily.join(live, [ORG, "import_id"], "left_semi")
        .groupBy(ORG, "sale_date")
        .agg(
            F.sum("records").cast("bigint").alias("records"),
            F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("cancelled").cast("bigint").alias("cancelled"),
        )
    )


def imported_lines(state: LandingState, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The order lines that the files landed so far leave, the same as those of a batch import.

    No file is parsed again: each was when it landed. Before anything has landed there are none.
    """
    verdicts, counts, imports = state.verdicts(), state.counts(), state.imports()
    if verdicts is None or imports is None:
        return state.spark.createDataFrame([], LINES)
    outcomes = ingest.import_outcomes(counts, imports, orders)
    return ingest.order_lines(verdicts, outcomes, customers, products, keep_live=True).select(*ingest.PUBLIC_LINE_COLUMNS)
