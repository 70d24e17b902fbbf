"""Versions of a set of tables in one folder, of which readers see the newest that is complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import Tables
from bizlens.operators import ingest
from bizlens.session import pin, store
from bizlens.sources.export import write_tables

ORG = "organization_id"


class TableVersions:
    """Tables that change together, in a folder that every executor reaches.

    Each version is a folder of its own. A small file in `published` names it once all its tables are
    written, so a run that fails changes nothing. Of two runs that publish the same version,
    the later one fails. Old versions stay until their folders are removed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/published/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The number of the newest version; 0 if there is none."""
        folder, system = self._path("")
        return max((int(x.getPath().getName()) for x in system.listStatus(folder)), default=0) if system.exists(folder) else 0

    def tables(self, version: int | None = None) -> Tables:
        """The tables of a version, the newest by default."""
        number = version or self.version()
        if not number:
            raise LookupError(f"no version is published in {self.root}")
        return Tables(self.spark, self.spark.read.text(f"{self.root}/published/{number:012}").first()[0])

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write a further version with these tables, and show it to readers once it is complete."""
        number = self.version() + 1
        folder = f"{self.root}/{number:012}-{uuid.uuid4().hex}"
        write_tables(tables, folder)
        path, system = self._path(f"{number:012}")
        # Creating the file without overwriting lets only one run have this number.
        file = system.create(path, False)
        file.write(bytearray(folder.encode()))
        file.close()
        return number


def apply_import(tables: dict[str, DataFrame], uploads: DataFrame, imports: DataFrame, versions: TableVersions) -> int:
    """Run every tenant's imports in order over the business `tables`, and publish the tables that are left.

    A `replace` that is applied removes all earlier rows of its tenant from every table. Orders, items,
    products, customers and a placeholder sales rep of the imported files are added. The version
    also holds `order_lines` (with the order each line became) and `import_log`. Returns its number.
    """
    verdicts = pin(ingest.screened_verdicts(uploads, imports))
    outcomes = pin(ingest.import_outcomes(ingest.line_counts(verdicts), imports, tables["sales_orders"]))
    lines = pin(ingest.order_lines(verdicts, outcomes, tables["customers"], tables["products"], keep_live=True))
    # Written so that Spark knows how few tenants these are, and shuffles no table to take their rows out.
    emptied = store(outcomes.where("not _base_survives").select(ORG).distinct(), "emptied-tenants")
    left = ingest.purge_tenants(tables, emptied)
    for name, records in ingest.complete_records(ingest.business_records(lines, tables["customers"], tables["products"]), F.current_timestamp()).items():
        if name in left:
            left[name] = left[name].unionByName(records, allowMissingColumns=True)
    log = ingest.import_log(outcomes)
    return versions.publish(left | {"order_lines": ingest.with_order_ids(lines), "import_log": log})
