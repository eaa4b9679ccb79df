"""Schema definitions for the 15 replicated source tables and their feeds.

Routing, merging, history and constraint checks are all driven by these declarations, so a new
source table needs an entry here and no new code.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

ID = "bigint"
INT = "int"
TEXT = "string"
FLAG = "boolean"
DATE = "date"
TIME = "timestamp_ntz"
MONEY = "decimal(18,4)"
DOLLARS = "decimal(18,2)"

CHANGE_TYPES = {"seqno": ID, "op": TEXT, "commit_ts": TIME, "loaded_at": TIME}
CHANGE_COLUMNS = tuple(CHANGE_TYPES)
CHANGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CHANGE_TYPES.items()
)

ENVELOPES = "raw_envelopes"
SYNC_RECORDS = "sync_records"
CALLS = "proc_calls"
ACTIVITIES = "crm_activities"


@dataclass(frozen=True)
class Field:
    """A source database column. Marker fields identify an envelope's source table."""

    source_name: str
    type: str
    optional: bool = False
    marker: bool = False

    @property
    def name(self) -> str:
        """The snake_case column name used in the warehouse."""
        return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", self.source_name).lower()


@dataclass(frozen=True, eq=False, repr=False)
class SourceTable:
    """A replicated source table. The first field is the primary key.

    Attributes:
        feed: Name of the feed that contains the table's rows.
        is_lookup: Whether the feed is a full snapshot rather than a change log.
        parents: Foreign key columns mapped to the tables they reference, all in the same domain.
        code: Business key column with a unique constraint in the source.
        checks: Check constraints enforced by the source, keyed by column.
        tracked: Columns whose changes create an SCD Type 2 version; empty if no history is kept.
        closes_on_delete: Whether a delete closes the current history version.
    """

    name: str
    domain: str
    feed: str
    fields: tuple[Field, ...]
    is_lookup: bool = False
    parents: Mapping[str, SourceTable] = field(default_factory=dict)
    code: str | None = None
    checks: Mapping[str, str] = field(default_factory=dict)
    tracked: tuple[str, ...] = ()
    closes_on_delete: bool = True

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    @property
    def is_enveloped(self) -> bool:
        """Whether the table's changes arrive as JSON envelopes in the shared multi-table feed."""
        return self.feed == ENVELOPES

    def __repr__(self) -> str:
        return self.name


CATEGORIES = SourceTable(
    "CATEGORIES",
    domain="orders",
    feed="categories",
    fields=(
        Field("CategoryId", ID),
        Field("CategoryName", TEXT),
        Field("Description", TEXT, optional=True),
        Field("ParentCategoryId", ID, optional=True),
    ),
    is_lookup=True,
)
CUSTOMERS = SourceTable(
    "CUSTOMERS",
    domain="orders",
    feed="cdc_customers",
    fields=(
        Field("CustomerId", ID),
        Field("CustomerCode", TEXT),
        Field("FullName", TEXT),
        Field("Email", TEXT, optional=True),
        Field("Country", TEXT),
        Field("CreatedAt", TIME),
    ),
    code="customer_code",
    tracked=("full_name", "email", "country"),
)
PRODUCTS = SourceTable(
    "PRODUCTS",
    domain="orders",
    feed="cdc_products",
    fields=(
        Field("ProductId", ID),
        Field("CategoryId", ID),
        Field("SKU", TEXT),
        Field("ProductName", TEXT),
        Field("ListPrice", MONEY),
        Field("IsActive", FLAG),
    ),
    parents={"category_id": CATEGORIES},
    code="sku",
    tracked=("product_name", "list_price", "is_active", "category_id"),
)
ORDERS = SourceTable(
    "ORDERS",
    domain="orders",
    feed="cdc_orders",
    fields=(
        Field("OrderId", ID),
        Field("CustomerId", ID),
        Field("OrderDate", DATE),
        Field("Status", TEXT),
        Field("TotalAmount", MONEY),
        Field("Notes", TEXT, optional=True),
    ),
    parents={"customer_id": CUSTOMERS},
    tracked=("status", "total_amount", "notes"),
    closes_on_delete=False,
)
ORDER_ITEMS = SourceTable(
    "ORDER_ITEMS",
    domain="orders",
    feed="cdc_order_items",
    fields=(
        Field("OrderItemId", ID),
        Field("OrderId", ID),
        Field("ProductId", ID),
        Field("Quantity", INT),
        Field("UnitPrice", MONEY),
        Field("LineTotal", MONEY, optional=True),
    ),
    parents={"order_id": ORDERS, "product_id": PRODUCTS},
    checks={"quantity": "quantity > 0"},
)

ERP_DEPARTMENTS = SourceTable(
    "ERP_DEPARTMENTS",
    domain="erp",
    feed=ENVELOPES,
    fields=(
        Field("DeptId", ID, marker=True),
        Field("DeptCode", TEXT, marker=True),
        Field("DeptName", TEXT),
        Field("BudgetUsd", DOLLARS),
    ),
    code="dept_code",
)
ERP_EMPLOYEES = SourceTable(
    "ERP_EMPLOYEES",
    domain="erp",
    feed=ENVELOPES,
    fields=(
        Field("EmployeeId", ID, marker=True),
        Field("DeptId", ID),
        Field("EmpCode", TEXT, marker=True),
        Field("FullName", TEXT),
        Field("HireDate", DATE),
        Field("Salary", MONEY),
    ),
    parents={"dept_id": ERP_DEPARTMENTS},
    code="emp_code",
    tracked=("full_name", "salary", "dept_id", "hire_date"),
)
ERP_PAYROLL_RUNS = SourceTable(
    "ERP_PAYROLL_RUNS",
    domain="erp",
    feed=ENVELOPES,
    fields=(
        Field("RunId", ID, marker=True),
        Field("RunMonth", TEXT, marker=True),
        Field("Status", TEXT),
        Field("CreatedAt", TIME, optional=True),
    ),
)
ERP_PAYROLL_LINES = SourceTable(
    "ERP_PAYROLL_LINES",
    domain="erp",
    feed=ENVELOPES,
    fields=(
        Field("LineId", ID, marker=True),
        Field("RunId", ID, marker=True),
        Field("EmployeeId", ID),
        Field("GrossPay", MONEY),
        Field("NetPay", MONEY, optional=True),
    ),
    parents={"run_id": ERP_PAYROLL_RUNS, "employee_id": ERP_EMPLOYEES},
)

CRM_ACCOUNTS = SourceTable(
    "CRM_ACCOUNTS",
    domain="crm",
    feed=ENVELOPES,
    fields=(
        Field("AccountId", ID, marker=True),
        Field("AccountCode", TEXT, marker=True),
        Field("Name", TEXT),
        Field("Region", TEXT),
        Field("CreatedAt", TIME, optional=True),
    ),
    code="account_code",
    tracked=("name", "region"),
)
CRM_CONTACTS = SourceTable(
    "CRM_CONTACTS",
    domain="crm",
    feed=ENVELOPES,
    fields=(
        Field("ContactId", ID, marker=True),
        Field("AccountId", ID, marker=True),
        Field("Email", TEXT, marker=True),
        Field("FullName", TEXT),
        Field("IsPrimary", FLAG),
    ),
    parents={"account_id": CRM_ACCOUNTS},
)
CRM_OPPORTUNITIES = SourceTable(
    "CRM_OPPORTUNITIES",
    domain="crm",
    feed=ENVELOPES,
    fields=(
        Field("OppId", ID, marker=True),
        Field("AccountId", ID, marker=True),
        Field("Title", TEXT),
        Field("Stage", TEXT),
        Field("AmountUsd", DOLLARS),
        Field("CloseDate", DATE, optional=True),
    ),
    parents={"account_id": CRM_ACCOUNTS},
    tracked=("stage", "amount_usd", "close_date"),
    closes_on_delete=False,
)

INV_WAREHOUSES = SourceTable(
    "INV_WAREHOUSES",
    domain="inventory",
    feed="warehouses",
    fields=(Field("WhId", ID), Field("WhCode", TEXT), Field("WhLocation", TEXT)),
    is_lookup=True,
    code="wh_code",
)
INV_SKU = SourceTable(
    "INV_SKU",
    domain="inventory",
    feed="cdc_skus",
    fields=(
        Field("SkuId", ID),
        Field("SkuCode", TEXT),
        Field("Descr", TEXT),
        Field("UnitCost", MONEY),
    ),
    code="sku_code",
    checks={"unit_cost": "unit_cost >= 0"},
    tracked=("descr", "unit_cost"),
)
INV_STOCK_MOVEMENTS = SourceTable(
    "INV_STOCK_MOVEMENTS",
    domain="inventory",
    feed="cdc_stock_movements",
    fields=(
        Field("MovId", ID),
        Field("WhId", ID),
        Field("SkuId", ID),
        Field("QtyChange", INT),
        Field("Reason", TEXT),
        Field("MovDate", TIME),
    ),
    parents={"wh_id": INV_WAREHOUSES, "sku_id": INV_SKU},
)

SOURCE_TABLES = (
    CATEGORIES,
    CUSTOMERS,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    ERP_DEPARTMENTS,
    ERP_EMPLOYEES,
    ERP_PAYROLL_RUNS,
    ERP_PAYROLL_LINES,
    CRM_ACCOUNTS,
    CRM_CONTACTS,
    CRM_OPPORTUNITIES,
    INV_WAREHOUSES,
    INV_SKU,
    INV_STOCK_MOVEMENTS,
)
ENVELOPED_TABLES = tuple(table for table in SOURCE_TABLES if table.is_enveloped)
TYPED_TABLES = tuple(t for t in SOURCE_TABLES if not t.is_enveloped and not t.is_lookup)
HISTORY_TABLES = tuple(table for table in SOURCE_TABLES if table.tracked)
CHANGE_FEEDS = (*(table.feed for table in TYPED_TABLES), ENVELOPES)

FEED_SCHEMAS = {
    **{table.feed: table.schema for table in SOURCE_TABLES if table.is_lookup},
    **{table.feed: f"{CHANGE_SCHEMA}, {table.schema}" for table in TYPED_TABLES},
    ENVELOPES: f"{CHANGE_SCHEMA}, payload string",
    SYNC_RECORDS: (
        f"record_id bigint, sync_id bigint, source_table string, emitted_at {TIME}, payload string"
    ),
    CALLS: (
        f"call_id bigint, proc_name string, called_at {TIME}, order_id bigint, product_id bigint, "
        "category_id bigint, sku_id bigint, wh_id bigint, run_id bigint, opp_id bigint, "
        f"new_status string, notes string, amount {MONEY}, pct_bump decimal(9,6), "
        "qty_change int, json_arg string"
    ),
    ACTIVITIES: (
        f"activity_id string, activity_ts {TIME}, loaded_at {TIME}, entity_type string, "
        "entity_id bigint, activity_type string, performed_by string, description string, "
        f"old_stage string, new_stage string, amount_changed {DOLLARS}"
    ),
}


def get_domain_tables(domain: str) -> tuple[SourceTable, ...]:
    """Return the source tables in a business domain."""
    return tuple(table for table in SOURCE_TABLES if table.domain == domain)


def group_by_dependency_level(tables: Iterable[SourceTable]) -> list[list[SourceTable]]:
    """Topologically sort tables into levels so that every table comes after its parents."""
    levels, pending = [], list(tables)
    while pending:
        ready = [
            t for t in pending if not any(p in pending for p in t.parents.values())
        ]
        levels.append(ready)
        pending = [table for table in pending if table not in ready]
    return levels
