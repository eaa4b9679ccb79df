"""JSON and XML documents per order, customer and warehouse.

To build documents for a subset of ids, pass `Chosen(tables, ids)`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from changeloom.functions.money import line_total
from changeloom.functions.xml import element, text_element
from changeloom.marts.inventory import stock_orders
from changeloom.operators.joins import lookup
from changeloom.operators.lists import (
    concat_text_blocks,
    collect_array_blocks,
    collect_text_blocks,
    concat_array_blocks,
)
from changeloom.operators.ordered import number_rows
from changeloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from changeloom.session import run_concurrently, materialize
from changeloom.sources.feeds import Tables


def build_json_line_blocks(tables: Tables, keep_nulls: bool = False) -> DataFrame:
    """Serialize order lines with a matching product as JSON objects, in text blocks per order."""
    products = tables.current(PRODUCTS).select("product_id", "sku")
    lines = lookup(tables.current(ORDER_ITEMS), products, "product_id", how="inner")
    line_struct = (
        "struct(order_item_id, product_id, quantity, unit_price, line_total, sku)"
    )
    line_json = f"to_json({line_struct}, map('ignoreNullFields', '{not keep_nulls}'))"
    return collect_text_blocks(lines, "order_id", "order_item_id", line_json, ",")


def order_json(tables: Tables, keep_nulls: bool = False) -> DataFrame:
    """Build a JSON array of each order's lines with a matching product, by ascending line id."""
    lines = concat_text_blocks(
        build_json_line_blocks(tables, keep_nulls), "order_id", ","
    )
    return (
        tables.current(ORDERS)
        .join(lines, "order_id", "left")
        .selectExpr(
            "order_id",
            "coalesce(entry_count, 0) AS line_count",
            "concat('[', coalesce(text, ''), ']') AS lines_json",
        )
    )


def build_xml_line_blocks(tables: Tables) -> DataFrame:
    """Serialize order lines with a matching product as Line elements, in text blocks per order."""
    line_xml = element(
        "Line",
        element("OrderItemId", "order_item_id"),
        element("Quantity", "quantity"),
        element("UnitPrice", "unit_price"),
        element("LineTotal", "line_total"),
        text_element("SKU", "sku"),
        text_element("ProductName", "product_name"),
    )
    products = tables.current(PRODUCTS).select("product_id", "sku", "product_name")
    items_with_totals = tables.current(ORDER_ITEMS).withColumn(
        "line_total", line_total()
    )
    lines = lookup(items_with_totals, products, "product_id", how="inner")
    return collect_text_blocks(lines, "order_id", "order_item_id", line_xml)


def build_xml_order_wrappers(tables: Tables) -> DataFrame:
    """Build each order's `opening` and `closing` XML, or an empty bundle if it has no customer."""
    customer_xml = element(
        "Customer",
        text_element("CustomerCode", "customer_code"),
        text_element("FullName", "full_name"),
        text_element("Country", "country"),
    )
    header = (
        "'<OrderBundle><Order>'",
        element("OrderId", "order_id"),
        element("OrderDate", "order_date"),
        text_element("Status", "status"),
        element("TotalAmount", "total_amount"),
        "customer_xml",
    )
    customers = tables.current(CUSTOMERS).selectExpr(
        "customer_id", f"{customer_xml} AS customer_xml"
    )
    return lookup(tables.current(ORDERS), customers, "customer_id").selectExpr(
        "order_id",
        "customer_xml IS NOT NULL AS has_customer",
        f"nvl2(customer_xml, concat({', '.join(header)}), '<OrderBundle/>') AS opening",
        "nvl2(customer_xml, '</Order></OrderBundle>', '') AS closing",
    )


def order_xml(tables: Tables) -> DataFrame:
    """Render each order, its customer and lines as XML, or an empty bundle if it has no customer."""
    return (
        build_xml_order_wrappers(tables)
        .join(
            concat_text_blocks(build_xml_line_blocks(tables), "order_id"),
            "order_id",
            "left",
        )
        .selectExpr(
            "order_id",
            "if(has_customer, coalesce(entry_count, 0), 0) AS line_count",
            "concat_ws('', opening, if(has_customer, text, NULL), closing) AS order_xml",
        )
    )


@dataclass(frozen=True)
class CustomerDocuments:
    """Components of the customer documents, with row sizes bounded even for large customers.

    Attributes:
        customers: One row per customer.
        orders: Each customer's orders, newest first, from `collect_array_blocks`.
        items: The lines of those orders by ascending id, from `collect_array_blocks`.
    """

    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> CustomerDocuments:
        orders = tables.current(ORDERS)
        items_with_totals = tables.current(ORDER_ITEMS).withColumn(
            "line_total", line_total()
        )
        lines = lookup(
            items_with_totals,
            orders.select("order_id", "customer_id"),
            "order_id",
            how="inner",
        )
        order_struct = "struct(order_id, order_date, status, total_amount)"
        item_struct = (
            "struct(order_item_id, order_id, product_id, quantity, line_total)"
        )
        customers = tables.current(CUSTOMERS)
        return cls(
            customers.select("customer_id", "customer_code", "full_name", "country"),
            collect_array_blocks(
                orders,
                "customer_id",
                ["-unix_date(order_date)", "order_id"],
                order_struct,
            ),
            collect_array_blocks(lines, "customer_id", ["order_item_id"], item_struct),
        )

    def materialized(self) -> CustomerDocuments:
        """Return a copy with each DataFrame materialized for reuse."""
        jobs = (
            partial(materialize, df) for df in (self.customers, self.orders, self.items)
        )
        return CustomerDocuments(*run_concurrently(self.customers.sparkSession, jobs))

    def profiles(self) -> DataFrame:
        """Return one nested row per customer, with `order_list` and `item_list`."""
        orders = concat_array_blocks(self.orders, "customer_id", "orders")
        items = concat_array_blocks(self.items, "customer_id", "items")
        return (
            self.customers.join(orders, "customer_id", "left")
            .join(items, "customer_id", "left")
            .selectExpr(
                *self.customers.columns,
                "coalesce(orders, array()) AS order_list",
                "coalesce(items, array()) AS item_list",
            )
        )


def build_warehouse_move_elements(tables: Tables) -> DataFrame:
    """Render stock movements as Move elements, numbered sequentially within each warehouse."""
    move_xml = element(
        "Move",
        text_element("WhCode", "wh_code"),
        text_element("SkuCode", "sku_code"),
        element("QtyChange", "qty_change"),
        text_element("Reason", "reason"),
    )
    moves = stock_orders(tables).select(
        "wh_id", "mov_id", "wh_code", "sku_code", "qty_change", "reason"
    )
    numbered_moves = number_rows(moves, ["mov_id"], "move_no", key="wh_id")
    return numbered_moves.selectExpr(
        "wh_id", "move_no", "mov_id", f"{move_xml} AS move_xml"
    )
