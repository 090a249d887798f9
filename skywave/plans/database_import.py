"""Move a site's history from a database's CSV exports into a store.

All tables and the records that don't fit arrive as one delivery, so readers see the history whole
or not at all, an import that is repeated after a failure is stored once, and later ingests
and compactions go on with the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skywave import schemas
from skywave.operators.quality import ENVELOPE_FIELDS
from skywave.plans.store import Store
from skywave.sources.database_exports import read_export

MISFITS = StructType([StructField("table_name", StringType()), StructField("record", StringType())])

#: The five time series and the records set aside, which are dated by the day of their import.
TABLES = schemas.TIME_SERIES | {"export_misfits": (MISFITS, "table_name")}


def import_exports(spark: SparkSession, exports: dict[str, str], root: str, batch: str = "export") -> Store:
    """Import the CSV files at ``exports[table]`` into the store under ``root`` as delivery ``batch``."""
    store = Store(spark, root, TABLES)
    read = {name: read_export(spark, path, schemas.TABLES[name], ENVELOPE_FIELDS).persist(StorageLevel.DISK_ONLY)
            for name, path in exports.items()}
    misfits = [rows.where("misfit is not null").select(F.lit(name).alias("table_name"), F.col("misfit").alias("record"))
               for name, rows in read.items()]
    try:
        store.deliver(batch, {name: rows.where("misfit is null").drop("misfit") for name, rows in read.items()} | {
            "export_misfits": reduce(DataFrame.unionByName, misfits).withColumn("at_date", F.current_date())})
    finally:
        for rows in read.values():
            rows.unpersist()
    return store
