"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from changeloom import schema
from changeloom.marts import orders
from changeloom.operators.joins import children_of, lookup
from changeloom.operators.latest import get_latest_per_key
from changeloom.session import materialize
from changeloom.sources.envelopes import route
from changeloom.warehouse import Warehouse
from tests.builders import at_hour, run_at

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_load_time_filter_pushdown_and_column_pruning(inbox, plan_of):
    recent_feeds = inbox.feeds.loaded_between(at_hour(1), None)
    plan = plan_of(orders.customer_order_totals(recent_feeds), "formatted")
    assert plan.count("GreaterThanOrEqual(loaded_at,") == 2
    assert "notes" not in "".join(re.findall("ReadSchema: .*", plan))


def test_changes_are_partially_deduplicated_before_single_shuffle(inbox, plan_of):
    _, pre_shuffle_plan = plan_of(inbox.feeds.current(schema.ORDERS)).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_envelopes_are_parsed_once_in_jvm_without_shuffle(inbox, plan_of):
    valid_df = route(inbox.feeds.read(schema.ENVELOPES)).filter("outcome = 'valid'")
    plan = plan_of(valid_df, "formatted")
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_reports_do_not_force_broadcast_joins(inbox, plan_of):
    plan = plan_of(orders.order_line_detail(inbox.feeds), "extended")
    assert not re.search("strategy=broadcast|Cartesian|NestedLoop", plan)


def test_line_total_precision_is_widened_only_after_joins(inbox, plan_of):
    post_join_plan, join_subplan = plan_of(orders.order_line_detail(inbox.feeds)).split(
        "Join", 1
    )
    assert "decimal(38,4)" in post_join_plan and "decimal(38,4)" not in join_subplan


def test_merged_table_is_read_with_single_file_scan(spark, inbox, warehouse, plan_of):
    for hour in (1, 2, 3):
        inbox.put(schema.ORDERS, 1, "U", hour)
        warehouse.replica(schema.ORDERS).merge(
            inbox.feeds.changes(schema.ORDERS), run_at(hour)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(Warehouse(session, warehouse.root).current(schema.ORDERS))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Join", plan)


def test_small_batch_lookup_does_not_shuffle_table(spark, warehouse, plan_of):
    table = warehouse.table("bronze/things", "id")
    table.merge(spark.range(1000), run_at(1).label)
    table.merge(spark.range(10), run_at(2).label)
    # Spark can only tell that this key set is small after it is materialized.
    keys_df = materialize(spark.range(5_000_000).filter("id % 1000000 = 0"))
    assert "Exchange hashpartitioning" not in plan_of(table.read(among=keys_df))


@pytest.mark.parametrize("join", [lookup, children_of])
def test_skew_join_optimization_applies_between_deduplication_and_aggregation(
    spark, plan_of, join
):
    session = spark.newSession()
    for name, value in AGGRESSIVE_SKEW_JOIN_CONF.items():
        session.conf.set(name, value)
    ids_df = session.range(90_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(CAST(id AS string), 256) AS text"
    )
    dimension_df = get_latest_per_key(
        ids_df.selectExpr("id DIV 2 AS key", "id"), ["key"], ["id"]
    )
    totals_df = (
        join(facts_df, dimension_df, "key")
        .groupBy("key")
        .agg({"text": "max", "*": "count"})
    )
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)
