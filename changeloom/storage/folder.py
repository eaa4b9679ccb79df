"""A plain Parquet directory, for output that external tools read directly."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeloom.storage import files

# Ignored by Parquet readers. Preserves partition column types and the schema of an empty dataset.
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Folder:
    """A Parquet directory containing only the rows of its last completed write."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        schema_json = json.loads(
            files.read_text(self.spark, f"{self.path}/{SCHEMA_FILE}")
        )
        reader = self.spark.read.schema(StructType.fromJson(schema_json))
        return reader.parquet(files.literal_glob(self.path))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the data by writing to a staging directory and swapping it in.

        An interrupted write leaves the previous data in place. After the swap, that data is kept
        in the sibling `_earlier` directory, where it can be read or restored.
        """
        parent, name = posixpath.split(self.path)
        unique_name = f"{name}-{uuid.uuid4().hex}"
        staging_dir = f"{parent}/_staged/{unique_name}"
        rows.write.partitionBy(*self.partition_by).parquet(staging_dir)
        files.publish_text(
            self.spark, f"{staging_dir}/{SCHEMA_FILE}", rows.schema.json()
        )
        if files.exists(self.spark, self.path):
            files.move(self.spark, self.path, f"{parent}/_earlier/{unique_name}")
        files.move(self.spark, staging_dir, self.path)
