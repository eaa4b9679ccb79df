"""Intermediate views between silver and gold: open history versions joined to parent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeloom import schema
from changeloom.marts.crm import enrich_opportunities
from changeloom.marts.orders import enrich_orders
from changeloom.marts.payroll import enrich_employees
from changeloom.warehouse import Warehouse


def orders_in_force(warehouse: Warehouse) -> DataFrame:
    """Return open order versions with customer details, value tier and days to ship.

    Deleted orders are included.
    """
    customers = warehouse.history(schema.CUSTOMERS).open_versions()
    return enrich_orders(_get_effective_versions(warehouse, schema.ORDERS), customers)


def employees_in_force(warehouse: Warehouse) -> DataFrame:
    """Return open employee versions joined to current department details."""
    departments = warehouse.current(schema.ERP_DEPARTMENTS)
    return enrich_employees(
        _get_effective_versions(warehouse, schema.ERP_EMPLOYEES), departments
    )


def opportunities_in_force(warehouse: Warehouse) -> DataFrame:
    """Return open opportunity versions joined to open account versions, including deleted ones."""
    accounts = warehouse.history(schema.CRM_ACCOUNTS).open_versions()
    return enrich_opportunities(
        _get_effective_versions(warehouse, schema.CRM_OPPORTUNITIES), accounts
    )


def _get_effective_versions(
    warehouse: Warehouse, table: schema.SourceTable
) -> DataFrame:
    versions = warehouse.history(table).open_versions()
    return versions.selectExpr(*table.columns, "valid_from AS last_changed_at")
