"""Read and write CSV files with headers: lossless exports and manually maintained seed files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candleworks.sources.files import HadoopFileSystem
from candleworks.sources.tables import Table

# Use RFC 4180 quoting, preserve whitespace, and fail if the header does not match the schema.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSS]",
}


class CsvExport:
    """A CSV dataset for external consumers. ``<path>/current`` contains only the latest export.

    Nulls are written as empty fields and empty strings as ``""``. Each export is written to a staging
    directory and renamed into place, so ``current`` is never partially written, although it is briefly
    missing during the swap. Previous exports are archived in ``<path>/_earlier``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)
        self.folder = f"{self._files.root}/current"

    def replace(self, df: DataFrame) -> int:
        """Replace the current export with ``df`` and return the number of rows written."""
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = df.to(self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.options(**CSV_OPTIONS).csv(
            f"{self._files.root}/{staging_dir}"
        )
        if self._files.exists("current"):
            archive_version = (
                max(map(int, self._files.names("_earlier")), default=0) + 1
            )
            self._files.rename("current", f"_earlier/{archive_version}")
        self._files.rename(staging_dir, "current")
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read the latest export."""
        # Spark reads empty fields and strings equal to nullValue as null. A random sentinel avoids matching real data.
        options = {**CSV_OPTIONS, "nullValue": uuid.uuid4().hex}
        return self.spark.read.schema(self.schema).options(**options).csv(self.folder)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file or directory whose header matches ``schema``. Empty fields are read as null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def load_seed(csv_path: str, lookup_table: Table) -> int:
    """Overwrite a lookup table from a manually maintained CSV seed file and return the row count."""
    return lookup_table.replace(
        read_csv(lookup_table.spark, csv_path, lookup_table.schema)
    )
