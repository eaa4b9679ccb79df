"""Feed monitoring metrics: load events, latest arrivals, ingestion lag and key churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeloom.functions.time import seconds_between, year_month
from changeloom.operators.joins import union_all
from changeloom.runs import Run
from changeloom.schema import (
    CHANGE_COLUMNS,
    CHANGE_FEEDS,
    ENVELOPED_TABLES,
    TYPED_TABLES,
)
from changeloom.sources.envelopes import VALID, route
from changeloom.sources.feeds import Feeds
from changeloom.storage.incremental import merge_changed
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse

LAG_PERCENTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
# Limits the rank error of each percentile to 1/10,000 of the group size.
PERCENTILE_ACCURACY = 10_000
# A HyperLogLog sketch with 2^14 registers counts distinct keys with a standard error of 0.8%.
SKETCH_BITS = 14


def read_arrivals(feeds: Feeds) -> DataFrame:
    """Read the CDC metadata of all feeds, tagging each row with its `feed` name."""
    return union_all(
        feeds.read(feed).selectExpr(f"'{feed}' AS feed", *CHANGE_COLUMNS)
        for feed in CHANGE_FEEDS
    )


def load_events(envelopes: DataFrame) -> DataFrame:
    """Summarize rows, bytes, rejects and status per source table, load time and load type."""
    is_valid = f"outcome = '{VALID}'"
    loads = (
        route(envelopes, ENVELOPED_TABLES)
        .selectExpr(
            "*",
            "loaded_at AS event_ts",
            "if(op IS NULL, 'FULL_LOAD', 'CDC') AS load_type",
        )
        .groupBy("source_table", "event_ts", "load_type")
        .agg(
            F.expr(f"count_if({is_valid}) AS row_count"),
            F.expr(f"sum(if({is_valid}, octet_length(payload), 0)) AS bytes_loaded"),
            F.expr(f"count_if(NOT {is_valid}) AS rejected_count"),
            F.expr(f"min(if({is_valid}, NULL, seqno)) AS first_rejected"),
        )
    )
    return loads.selectExpr(
        "source_table",
        "event_ts",
        "load_type",
        "CAST(event_ts AS date) AS event_date",
        "row_count",
        "bytes_loaded",
        "rejected_count",
        "if(rejected_count = 0, 'SUCCESS', if(row_count = 0, 'FAILED', 'PARTIAL')) AS status",
        "concat(rejected_count, ' with missing or unreadable fields, first at seqno ', "
        "first_rejected) AS error_msg",
        "md5(concat_ws('/', source_table, event_ts, load_type)) AS event_id",
    )


def log_loads(warehouse: Warehouse, envelopes: DataFrame, run: Run) -> Table:
    """Upsert load events into the date-partitioned load log, and return the log table.

    An existing event is replaced if more data has arrived for that load since it was logged.
    """
    log_table = warehouse.table(
        "audit/load_events", "event_id", partition_by=["event_date"]
    )
    merge_changed(
        log_table, load_events(envelopes).hint("rebalance", "event_date"), run
    )
    return log_table


def get_latest_arrivals(rows: DataFrame, limit: int) -> DataFrame:
    """Return the most recently loaded distinct changes, numbered from newest to oldest.

    They all belong to the latest `limit` loads. Filtering to those loads first avoids shuffling
    older rows during deduplication.
    """
    latest_loads = (
        rows.select("loaded_at").distinct().orderBy(F.desc("loaded_at")).limit(limit)
    )
    recent_rows = rows.filter(
        F.col("loaded_at") >= latest_loads.agg(F.min("loaded_at")).scalar()
    )
    order_by = (
        F.desc("loaded_at"),
        F.desc_nulls_last("commit_ts"),
        F.asc("feed"),
        F.desc("seqno"),
    )
    latest_changes = recent_rows.distinct().orderBy(*order_by).limit(limit)
    return latest_changes.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def compute_lag_percentiles(rows: DataFrame) -> DataFrame:
    """Compute commit-to-load lag percentiles in seconds per feed and month, excluding full loads."""
    changes = (
        rows.filter("op IS NOT NULL AND commit_ts IS NOT NULL").drop("op").distinct()
    )
    lags = changes.select(
        "feed",
        year_month("loaded_at").alias("load_month"),
        seconds_between("commit_ts", "loaded_at").alias("lag"),
    )
    lag_stats = lags.groupBy("feed", "load_month").agg(
        F.count("*").alias("change_count"),
        F.max("lag").alias("max_lag"),
        F.percentile_approx(
            "lag", [*LAG_PERCENTILES.values()], PERCENTILE_ACCURACY
        ).alias("at"),
    )
    percentile_exprs = (
        f"at[{index}] AS {name}" for index, name in enumerate(LAG_PERCENTILES)
    )
    return lag_stats.selectExpr("*", *percentile_exprs).drop("at")


def estimate_daily_key_churn(feeds: Feeds) -> DataFrame:
    """Estimate daily and cumulative distinct key counts per feed and load date.

    Map tasks emit only one small HLL sketch per day, and the cumulative count merges the sketches.
    """
    keys = union_all(
        feeds.changes(table).selectExpr(
            f"'{table.feed}' AS feed",
            "CAST(loaded_at AS date) AS load_date",
            f"{table.key} AS id",
        )
        for table in TYPED_TABLES
    )
    daily_sketches = keys.groupBy("feed", "load_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY feed ORDER BY load_date)"
    )
    # Union each sketch with itself: a merged sketch's estimate does not depend on row order.
    return daily_sketches.selectExpr(
        "feed",
        "load_date",
        "row_count",
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS approx_keys",
        f"hll_sketch_estimate({cumulative_sketch_sql}) AS approx_keys_to_date",
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return exact total, non-null and distinct counts for each column of a stored table.

    Columns of the same type are scanned and counted together, which avoids casting to string.
    """

    def profile_dtype(dtype: str) -> DataFrame:
        names = [name for name, column_dtype in rows.dtypes if column_dtype == dtype]
        unpivoted = rows.select(F.posexplode(F.array(*(rows[name] for name in names))))
        return (
            unpivoted.filter("col IS NOT NULL")
            .groupBy("pos", "col")
            .count()
            .groupBy(F.lit(names)[F.col("pos")].alias("column_name"))
            .agg(
                F.sum("count").alias("filled_rows"),
                F.count("*").alias("distinct_values"),
            )
        )

    total = rows.agg(F.count("*").alias("total_rows"))
    columns = total.select(
        F.explode(F.lit(rows.columns)).alias("column_name"), "total_rows"
    )
    dtypes = sorted({dtype for _, dtype in rows.dtypes})
    return columns.join(
        union_all(map(profile_dtype, dtypes)), "column_name", "left"
    ).fillna(0)
