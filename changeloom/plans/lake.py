"""The lake pipeline: builds silver and gold folders from raw change files, without history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.functions.money import calculate_amount
from changeloom.marts.orders import aggregate_line_totals, with_line_totals
from changeloom.operators.latest import IS_WRITE, last_changes
from changeloom.schema import (
    CUSTOMERS,
    FEED_SCHEMAS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SourceTable,
)
from changeloom.session import run_concurrently
from changeloom.sources.lake import CONTROL_PREFIX, copy_to_lake, read_combined
from changeloom.storage import files
from changeloom.storage.folder import Folder

LAKE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# `Lake.run_catalogued` copies each of these from silver to the gold table named here.
CATALOG_GOLD = {
    CUSTOMERS: "dim_customers",
    PRODUCTS: "dim_products",
    ORDERS: "fct_orders",
}


def get_staging_name(table: SourceTable) -> str:
    return f"stg_{table.name.lower()}"


@dataclass(frozen=True)
class Lake:
    """A data lake folder with `raw`, `silver` and `gold` layers.

    Use either `build_silver` and `build_gold`, or `run_catalogued`: both write the same gold paths.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> Folder:
        """Return the plain Parquet folder for a table given as `layer/name`."""
        return Folder(self.spark, f"{self.root}/{name}")

    def ingest(self, source_path: str) -> int:
        """Copy new change files from the replication area and return the number copied."""
        return copy_to_lake(self.spark, source_path, f"{self.root}/raw")

    def build_silver(
        self, load_date: date, raw_paths: Mapping[SourceTable, str] | None = None
    ) -> None:
        """Overwrite the silver folders with the latest non-delete change per id.

        `raw_paths` specifies the change folders if they are outside the lake's own raw layer.
        """
        staged = {}
        for table in LAKE_TABLES:
            reader = self.spark.read.schema(FEED_SCHEMAS[table.feed])
            folder = raw_paths[table] if raw_paths else self._raw_folder(table)
            upserts = reader.parquet(folder, recursiveFileLookup=True).filter(IS_WRITE)
            df = last_changes(upserts, table.key).withColumn(
                "load_dt", F.lit(f"{load_date:%Y%m%d}")
            )
            if table is ORDER_ITEMS:
                df = df.withColumn(
                    "line_total", calculate_amount("quantity", "unit_price")
                )
            staged[get_staging_name(table)] = df
        self._replace("silver", staged)

    def silver(self, table: SourceTable) -> DataFrame:
        return self.table(f"silver/{get_staging_name(table)}").read()

    def build_gold(self) -> None:
        """Rebuild the customer and product dimensions and the order fact table from silver."""

        def build_dim(table: SourceTable) -> DataFrame:
            return self.silver(table).selectExpr(
                *table.columns, "commit_ts AS updated_at"
            )

        totals = aggregate_line_totals(self.silver(ORDER_ITEMS))
        fact = with_line_totals(self.silver(ORDERS), totals).selectExpr(
            "order_id",
            "customer_id",
            "status AS order_status",
            "order_date",
            "commit_ts AS order_updated_at",
            "total_quantity AS total_items",
            "gross_revenue",
        )
        dimensions = {
            "dim_customers": build_dim(CUSTOMERS),
            "dim_products": build_dim(PRODUCTS),
        }
        self._replace("gold", {**dimensions, "fct_orders": fact})

    def run_catalogued(self, source_path: str, database: str) -> None:
        """Ingest change files, deduplicate by id into silver, then copy silver to gold.

        Each layer's folders are registered as `<database>.<layer>_<name>` in the session catalog.
        Deletes are treated like any other change, and new source columns are propagated.
        """
        database_location = f"{files.qualify_path(self.spark, self.root)}/catalog"
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :home",
            {"name": database, "home": database_location},
        )

        self.ingest(source_path)
        raw = {}
        for name in files.list_names(self.spark, f"{self.root}/raw"):
            if not name.startswith(CONTROL_PREFIX):
                folder = f"{self.root}/raw/{name}"
                raw[name] = read_combined(self.spark, folder)
                self._register(f"{database}.raw_{name}", folder, raw[name].schema)

        ingested = {
            table.name.lower(): table
            for table in CATALOG_GOLD
            if table.name.lower() in raw
        }
        silver = {
            name: last_changes(raw[name], table.key) for name, table in ingested.items()
        }
        self._replace("silver", silver, database)
        gold = {
            CATALOG_GOLD[t]: self.table(f"silver/{name}").read()
            for name, t in ingested.items()
        }
        self._replace("gold", gold, database)

    def _raw_folder(self, table: SourceTable) -> str:
        return f"{self.root}/raw/{table.name.lower()}"

    def _replace(
        self, layer: str, dfs: Mapping[str, DataFrame], database: str | None = None
    ) -> None:
        def overwrite_table(name: str) -> None:
            table = self.table(f"{layer}/{name}")
            table.replace(dfs[name])
            if database:
                self._register(
                    f"{database}.{layer}_{name}", table.path, dfs[name].schema
                )

        run_concurrently(self.spark, (partial(overwrite_table, name) for name in dfs))

    def _register(self, name: str, folder: str, schema: StructType) -> None:
        """Create an external table, or update its location and add any missing columns."""
        spark = self.spark
        location = files.qualify_path(self.spark, folder)
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name, location, "parquet", schema, recursiveFileLookup="true"
            )
            return
        existing_columns = {column.lower() for column in spark.table(name).columns}
        if new_fields := [
            field for field in schema if field.name.lower() not in existing_columns
        ]:
            columns_ddl = StructType(new_fields).toNullable().toDDL()
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({columns_ddl})",
                {"name": name},
            )
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :to",
            {"name": name, "to": location},
        )
        spark.catalog.refreshTable(name)
