"""Transformations for the payroll journal and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.money import WIDE_MONEY, net_pay
from changeloom.operators.joins import lookup
from changeloom.schema import ERP_PAYROLL_LINES


def enrich_employees(
    employees: DataFrame, departments: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the department code, name and budget to each employee."""
    department_lookup = departments.selectExpr(
        "dept_id", "dept_code", "dept_name", "budget_usd AS dept_budget_usd"
    )
    return lookup(employees, department_lookup, "dept_id", how=how)


def enrich_payroll_lines(
    lines: DataFrame,
    payroll_runs: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Populate net pay and left-join payroll lines to their run, employee and department."""
    run_lookup = payroll_runs.selectExpr("run_id", "run_month", "status AS run_status")
    employee_lookup = enrich_employees(employees, departments).selectExpr(
        "employee_id",
        "emp_code",
        "full_name AS employee_name",
        "dept_id",
        "dept_code",
        "dept_name",
    )
    lines_with_net_pay = lines.select(*ERP_PAYROLL_LINES.columns).withColumn(
        "net_pay", net_pay()
    )
    return lookup(
        lookup(lines_with_net_pay, run_lookup, "run_id"), employee_lookup, "employee_id"
    )


def payroll_summary(journal: DataFrame) -> DataFrame:
    """Aggregate headcount, gross pay and net pay by month and department code."""
    return journal.groupBy("run_month", "dept_code").agg(
        F.max("dept_name").alias("dept_name"),
        F.countDistinct("employee_id").alias("employee_count"),
        F.sum(F.col("gross_pay").cast(WIDE_MONEY)).alias("total_gross_pay"),
        F.sum(F.col("net_pay").cast(WIDE_MONEY)).alias("total_net_pay"),
    )
