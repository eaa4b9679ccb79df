"""Streaming job definitions: the source feed, batch handler and trigger interval of each job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from changeloom.runs import Run
from changeloom.schema import (
    ACTIVITIES,
    ENVELOPES,
    INV_SKU,
    INV_STOCK_MOVEMENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TYPED_TABLES,
)
from changeloom.streaming import audits, before_images, upkeep
from changeloom.streaming.runner import read_stream, run_stream
from changeloom.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over one feed. Results are independent of batching, order and restarts."""

    name: str
    feed: str
    handle: Callable[[Warehouse, DataFrame, Run], None]
    every: str = "1 minute"

    def run(
        self,
        path: str,
        warehouse: Warehouse,
        continuous: bool = False,
        files_per_batch: int | None = None,
    ) -> None:
        """Process new files under `path`, and keep polling for more if `continuous` is set."""
        run_stream(
            read_stream(warehouse.spark, self.feed, path, files_per_batch),
            warehouse.checkpoint(self.name),
            partial(self.handle, warehouse),
            self.every if continuous else None,
        )


STREAM_JOBS = {
    job.name: job
    for job in (
        *(
            StreamJob(
                f"bronze_{t.name.lower()}", t.feed, partial(upkeep.apply_changes, t)
            )
            for t in TYPED_TABLES
        ),
        StreamJob("bronze_envelopes", ENVELOPES, upkeep.apply_envelopes),
        StreamJob("orders_audit", ORDERS.feed, before_images.audit_orders),
        StreamJob("order_totals", ORDER_ITEMS.feed, upkeep.recalculate_totals),
        StreamJob("price_history", PRODUCTS.feed, before_images.record_prices),
        StreamJob("payroll_adjusted", ENVELOPES, upkeep.track_payroll_runs),
        StreamJob("inventory_position", INV_STOCK_MOVEMENTS.feed, upkeep.track_stock),
        StreamJob(audits.EMPLOYEE_AUDIT, ENVELOPES, audits.audit_employees),
        StreamJob(audits.CRM_AUDIT, ENVELOPES, audits.audit_crm),
        StreamJob(audits.COST_GUARD, INV_SKU.feed, audits.flag_negative_costs),
        StreamJob(
            audits.STOCK_AUDIT,
            INV_STOCK_MOVEMENTS.feed,
            audits.audit_movements,
            every="5 minutes",
        ),
        StreamJob("activity_log", ACTIVITIES, audits.log_activities),
    )
}
