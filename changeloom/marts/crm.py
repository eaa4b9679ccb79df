"""Opportunity and activity summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.time import timestamp_literal, year_month
from changeloom.operators.joins import lookup, union_all
from changeloom.schema import CRM_ACCOUNTS, CRM_CONTACTS, CRM_OPPORTUNITIES
from changeloom.sources.feeds import Tables

WIDE_DOLLARS = "decimal(38,2)"

# Maps an activity's entity_type to the table it references.
ENTITY_TABLES = {
    "ACCOUNT": CRM_ACCOUNTS,
    "CONTACT": CRM_CONTACTS,
    "OPPORTUNITY": CRM_OPPORTUNITIES,
}


def enrich_opportunities(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join the account name and region onto each opportunity."""
    account_lookup = accounts.selectExpr("account_id", "name AS account_name", "region")
    return lookup(opportunities, account_lookup, "account_id")


def compare_activity_as_of(activities: DataFrame, as_of: datetime) -> DataFrame:
    """Compare daily activity metrics as of a timestamp with their current values.

    The log is append-only, so a point-in-time snapshot is simply the rows loaded by then.
    """
    deduplicated = activities.select(
        "activity_id",
        F.col("activity_ts").cast("date").alias("activity_date"),
        "entity_type",
        "activity_type",
        "amount_changed",
        (F.col("loaded_at") <= timestamp_literal(as_of)).alias("was_recorded"),
    ).distinct()
    amount = F.col("amount_changed").cast(WIDE_DOLLARS)
    return deduplicated.groupBy("activity_date", "entity_type", "activity_type").agg(
        F.count_if("was_recorded").alias("count_as_of"),
        F.sum(F.when(F.col("was_recorded"), amount)).alias("amount_as_of"),
        F.count("*").alias("count_now"),
        F.sum(amount).alias("amount_now"),
    )


def monthly_account_activity(activities: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate activity by account and month, grouping unmatched rows under a null account."""
    entities = union_all(
        tables.current(table).selectExpr(
            f"'{entity_type}' AS entity_type", f"{table.key} AS entity_id", "account_id"
        )
        for entity_type, table in ENTITY_TABLES.items()
    )
    regions = tables.current(CRM_ACCOUNTS).select("account_id", "region")
    entity_accounts = lookup(entities, regions, "account_id", how="inner")
    deduplicated = activities.select(
        "activity_id",
        "activity_ts",
        "entity_type",
        "entity_id",
        "activity_type",
        "performed_by",
        "amount_changed",
    ).distinct()
    return (
        lookup(deduplicated, entity_accounts, "entity_id", "entity_type")
        .groupBy(
            "account_id", year_month("activity_ts").alias("activity_month"), "region"
        )
        .agg(
            F.count("*").alias("activity_count"),
            F.count_if(F.col("activity_type") == "STAGE_CHANGE").alias("stage_changes"),
            F.countDistinct("performed_by").alias("rep_count"),
            F.sum(F.col("amount_changed").cast(WIDE_DOLLARS)).alias("amount_changed"),
            F.max("activity_ts").alias("last_activity_ts"),
        )
    )
