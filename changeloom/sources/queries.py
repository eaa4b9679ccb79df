"""Predefined ingestion jobs that run on a directory of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.runs import REPORT_RUN
from changeloom.schema import ENVELOPES, SYNC_RECORDS
from changeloom.session import new_scratch_path
from changeloom.sources.envelopes import RoutedEnvelopes, route
from changeloom.sources.feeds import Feeds
from changeloom.sources.sync import load_syncs


def raw_route_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route envelopes to typed outputs or quarantine, and return the outcome of each change."""
    envelopes_df = Feeds(spark, data_dir).read(ENVELOPES).distinct()
    sink = RoutedEnvelopes(spark, new_scratch_path(spark, "routed"))
    routed_df = sink.store(route(envelopes_df), REPORT_RUN)
    return routed_df.select("seqno", "source_table", "outcome", "row_id", "bad_field")


def sync_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append periodic sync records to the history table and publish each row's latest record."""
    records_df = Feeds(spark, data_dir).read(SYNC_RECORDS)
    return load_syncs(records_df, new_scratch_path(spark, "sync"))
