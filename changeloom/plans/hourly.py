"""The hourly run: landing, concurrent domain jobs, and shared reports after the orders job."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.audit import failures_logged
from changeloom.operators.joins import union_all
from changeloom.operators.latest import IS_WRITE, get_latest_per_key
from changeloom.plans.domains import DOMAINS, ORDERS_DOMAIN, DomainJob
from changeloom.plans.shared_reports import build_shared_reports
from changeloom.runs import Run
from changeloom.schema import CHANGE_FEEDS
from changeloom.session import run_concurrently, create_literal_df
from changeloom.sources.feeds import Feeds
from changeloom.sources.landing import LandedFeeds, land_new_files, get_raw_table
from changeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

RETRIES, RETRY_WAIT_SECONDS = 2, 5.0
LANDING = "landing"
RUN_LOG = "audit/runs"
LAYERS = ("BRONZE", "SILVER", "GOLD")
# PARTIAL means that gold was written, but data tests of severity 'error' failed.
SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
FAILED = "FAILED"


def read_run_metadata(warehouse: Warehouse) -> DataFrame:
    """Return one row per run, domain and layer, omitting failures resolved by a restart."""
    attempts = warehouse.table(RUN_LOG).read()
    return get_latest_per_key(
        attempts, ["run_id", "domain_name", "layer"], [f"status != '{FAILED}'"]
    )


def get_landed_feeds(
    feeds: Feeds, warehouse: Warehouse, after: str | None = None
) -> LandedFeeds:
    """Return feeds backed by the warehouse's raw table, which the hourly runs populate."""
    raw_table = get_raw_table(warehouse.spark, f"{warehouse.root}/raw/changes")
    return LandedFeeds(feeds.spark, feeds.root, raw=raw_table, after=after)


@dataclass(frozen=True)
class HourlyRun:
    """One hourly pipeline run. Restarting with the same run completes any unfinished steps."""

    feeds: Feeds
    warehouse: Warehouse
    run: Run
    retry_wait_seconds: float = RETRY_WAIT_SECONDS

    def execute(self, domains: Sequence[DomainJob] = tuple(DOMAINS.values())) -> None:
        """Run the pipeline. If a domain fails, the others finish before its error is raised."""
        self._attempt(LANDING, self._land)
        run_concurrently(
            self.warehouse.spark, (partial(self._run_domain, job) for job in domains)
        )

    def _land(self) -> None:
        # Don't land new files on restart: if bronze already merged this run, it would skip them.
        if self.warehouse.has_finished(LANDING, self.run.label):
            return
        raw_table = get_landed_feeds(self.feeds, self.warehouse).raw
        source_paths = {feed: self.feeds.path(feed) for feed in CHANGE_FEEDS}
        land_new_files(source_paths, raw_table, self.warehouse.checkpoint(LANDING))
        self.warehouse.mark_finished(LANDING, self.run, raw_table.last_label() or "")

    def _run_domain(self, domain: DomainJob) -> None:
        warehouse, run = self.warehouse, self.run
        watermark = warehouse.position(
            LANDING, warehouse.finished_before(domain.name, run)
        )
        unmerged = get_landed_feeds(self.feeds, warehouse, after=watermark)
        steps = (
            partial(domain.load_bronze, unmerged),
            domain.load_silver,
            domain.load_gold,
        )

        statuses = dict.fromkeys(LAYERS, FAILED)
        try:
            for layer, step in zip(LAYERS, steps):
                self._attempt(
                    f"{domain.name}_{layer.lower()}", partial(step, warehouse, run)
                )
                statuses[layer] = SUCCESS
            statuses["GOLD"] = FAILED
            errors = self._attempt(
                f"{domain.name}_tests", partial(domain.verify, warehouse, run)
            )
            statuses["GOLD"] = PARTIAL if errors else SUCCESS
        finally:
            self._record(domain, statuses)
        warehouse.mark_finished(domain.name, run)
        if domain.name == ORDERS_DOMAIN.name:
            self._attempt(
                "shared_reports", partial(build_shared_reports, warehouse, run)
            )

    def _attempt(
        self, name: str, step: Callable[[], Result], retries: int = RETRIES
    ) -> Result:
        try:
            with failures_logged(self.warehouse, name, self.run):
                return step()
        except Exception as error:
            if not retries:
                raise
            log.warning("Step %s failed and will be tried again: %s", name, error)
        time.sleep(self.retry_wait_seconds)
        return self._attempt(name, step, retries - 1)

    def _record(self, domain: DomainJob, statuses: dict[str, str]) -> None:
        records = [
            {
                "domain_name": domain.name,
                "layer": layer,
                "run_id": self.run.label,
                "status": status,
            }
            for layer, status in statuses.items()
        ]
        schema = "domain_name string, layer string, run_id string, status string"
        status_df = create_literal_df(self.warehouse.spark, records, schema)
        written_df = union_all(
            [status_df.select("layer").limit(0), *self._written(domain)]
        )
        row_counts = written_df.groupBy("layer").agg(F.count("*").alias("rows_loaded"))
        audit_df = status_df.join(row_counts, "layer", "left").fillna(
            {"rows_loaded": 0}
        )
        label = self.run.step("-".join([domain.name, *statuses.values()])).label
        self.warehouse.table(RUN_LOG).append(
            audit_df.withColumn("run_at", self.run.time), label
        )

    def _written(self, domain: DomainJob) -> list[DataFrame]:
        """Return the rows this run inserted or updated, projected to a single `layer` column."""
        warehouse, label = self.warehouse, self.run.label
        tracked_tables = [table for table in domain.sources if table.tracked]
        targets = [
            *(("BRONZE", warehouse.replica(t).table, IS_WRITE) for t in domain.sources),
            *(
                ("SILVER", warehouse.history(t).table, "is_open")
                for t in tracked_tables
            ),
            ("GOLD", warehouse.table(domain.main_mart), "true"),
        ]
        return [
            table.written_by(label).filter(condition).selectExpr(f"'{layer}' AS layer")
            for layer, table, condition in targets
            if table.has(label)
        ]
