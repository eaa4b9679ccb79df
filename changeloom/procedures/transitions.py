"""State transition procedures for payroll runs and opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.operators.joins import lookup
from changeloom.operators.ordered import Ordering, max_before
from changeloom.procedures.effects import ProcedureResult, build_rejects, build_updates
from changeloom.procedures.requests import last_non_null, join_target_rows
from changeloom.schema import CRM_OPPORTUNITIES, ERP_PAYROLL_RUNS
from changeloom.session import materialize
from changeloom.sources.feeds import Tables


def close_runs(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Close payroll runs and report the status before each call."""
    first_calls = calls.groupBy("run_id").agg(F.min("call_id").alias("first_call"))
    targets = join_target_rows(first_calls, tables, ERP_PAYROLL_RUNS)
    report = lookup(calls.select("call_id", "run_id"), targets, "run_id").selectExpr(
        "call_id",
        "run_id",
        "if(status IS NULL, 'Not found', 'Closed') AS outcome",
        "if(call_id > first_call, 'Closed', status) AS old_status",
    )
    return ProcedureResult(
        report,
        {ERP_PAYROLL_RUNS: build_updates(targets, ERP_PAYROLL_RUNS, status="'Closed'")},
        rejects=build_rejects(report.filter("outcome != 'Closed'"), "'not_found'"),
    )


def update_stages(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Update opportunity stages in call order, rejecting any transition out of 'Won'.

    No loop over the calls is needed: every valid request succeeds until the terminal 'Won' stage is
    reached. Each call only needs the previous valid request and whether any earlier one was 'Won'.
    """
    requests = calls.select("call_id", "opp_id", "new_status")
    requests_with_prior = Ordering.of(requests, "opp_id", ["call_id"]).annotate(
        requests,
        asked=max_before(
            "if(new_status IS NOT NULL, struct(call_id, new_status), NULL)"
        ),
        asked_to_win=max_before("new_status = 'Won'"),
    )
    stage_before_sql = """CASE
        WHEN stage IS NULL THEN NULL
        WHEN stage = 'Won' OR asked_to_win THEN 'Won'
        ELSE coalesce(asked.new_status, stage) END"""
    outcome_sql = """CASE
        WHEN stage IS NULL THEN 'not_found'
        WHEN new_status IS NULL THEN 'invalid'
        WHEN stage_before = 'Won' AND new_status != 'Won' THEN 'won_is_final'
        ELSE 'updated' END"""
    opportunities = tables.current(CRM_OPPORTUNITIES, wanted=calls)
    report = materialize(
        lookup(requests_with_prior, opportunities.select("opp_id", "stage"), "opp_id")
        .selectExpr("*", f"{stage_before_sql} AS stage_before")
        .selectExpr("*", f"{outcome_sql} AS outcome")
        .selectExpr(
            "call_id",
            "opp_id",
            "outcome",
            "stage_before",
            "if(outcome = 'updated', new_status, stage_before) AS stage_after",
        )
    )
    accepted = report.filter("outcome = 'updated'")
    final_stages = accepted.groupBy("opp_id").agg(
        last_non_null("stage_after").alias("final_stage")
    )
    changes = build_updates(
        opportunities.join(final_stages, "opp_id"),
        CRM_OPPORTUNITIES,
        stage="final_stage",
    )
    return ProcedureResult(
        report,
        {CRM_OPPORTUNITIES: changes},
        rejects=build_rejects(report.filter("outcome != 'updated'"), "outcome"),
    )
