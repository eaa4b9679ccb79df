"""Whole batches of calls leave the stored tables as calls made one by one would."""

import json

import pytest

from changeloom import schema
from changeloom.procedures.catalog import apply_calls
from changeloom.procedures.effects import REJECTED_CALLS, execute
from changeloom.procedures.orders import ORDERS_ARCHIVE, refresh_totals
from changeloom.procedures.products import PRICE_HISTORY
from changeloom.warehouse import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.builders import call, make_change, make_df, collect_sorted_rows, run_at


def update_order(order, request):
    given = {"status": "new_status", "notes": "notes", "total_amount": "amount"}
    return order | {
        c: request[name] for c, name in given.items() if request[name] is not None
    }


def delete_order(order, _):
    return order if order["status"] == "Closed" else None


def stamp_notes(order, _):
    return order | {"notes": f"{order['notes'] or ''} [C] [B] [A]"}


def update_price(product, request):
    return (
        product
        if request["amount"] is None
        else product | {"list_price": request["amount"]}
    )


def update_cost(sku, request):
    amount = request["amount"]
    return sku if amount is None or amount < 0 else sku | {"unit_cost": amount}


def close_run(run, _):
    return run | {"status": "Closed"}


def update_stage(opportunity, request):
    refused = request["new_status"] is None or opportunity["stage"] == "Won"
    return opportunity if refused else opportunity | {"stage": request["new_status"]}


SINGLE_ROW_PROCEDURES = {
    update_order: schema.ORDERS,
    delete_order: schema.ORDERS,
    stamp_notes: schema.ORDERS,
    update_price: schema.PRODUCTS,
    update_cost: schema.INV_SKU,
    close_run: schema.ERP_PAYROLL_RUNS,
    update_stage: schema.CRM_OPPORTUNITIES,
}


def apply_procedure_calls(warehouse, *calls, at=1):
    requests = make_df(warehouse.spark, calls, schema.FEED_SCHEMAS[schema.CALLS])
    return apply_calls(calls[0]["proc_name"], warehouse, requests, run_at(at))


def rejects(warehouse):
    return collect_sorted_rows(
        warehouse.table(REJECTED_CALLS).read(), "call_id", "element_no", "reason"
    )


@pytest.mark.parametrize("step", SINGLE_ROW_PROCEDURES, ids=lambda step: step.__name__)
def test_a_batch_equals_its_calls_one_by_one(awkward, step):
    table = SINGLE_ROW_PROCEDURES[step]
    warehouse = Warehouse.loaded(awkward.feeds, [table])

    def stored():
        rows = warehouse.current(table).select(*table.columns).collect()
        return {row[0]: row.asDict() for row in rows}

    expected = stored()
    calls = [
        row
        for row in generate_edge_case_rows()[schema.CALLS]
        if row["proc_name"] == step.__name__
    ]
    for request in sorted(calls, key=lambda row: row["call_id"]):
        if expected.get(row_id := request[table.key]):
            expected[row_id] = step(expected[row_id], request)

    apply_procedure_calls(warehouse, *calls)
    apply_procedure_calls(warehouse, *calls)
    assert stored() == {row_id: row for row_id, row in expected.items() if row}


@pytest.mark.parametrize("stop", [ORDERS_ARCHIVE, "bronze/orders"])
def test_a_stop_while_archiving_loses_and_doubles_nothing(inbox, stopping_at, stop):
    inbox.add(
        schema.ORDERS,
        make_change(schema.ORDERS, 1),
        make_change(schema.ORDERS, 2, status="Closed"),
    )
    warehouse = Warehouse.loaded(inbox.feeds, [schema.ORDERS])
    calls = [
        call(no, "delete_order", order_id=i)
        for no, i in enumerate((1, 1, 2, None), start=1)
    ]
    with stopping_at(stop):
        apply_procedure_calls(warehouse, *calls)
    assert warehouse.current(schema.ORDERS).count() == 2

    apply_procedure_calls(warehouse, *calls)
    assert collect_sorted_rows(warehouse.current(schema.ORDERS), "order_id") == [(2,)]
    archive = warehouse.table(ORDERS_ARCHIVE).read()
    assert collect_sorted_rows(archive, "order_id", "archive_reason") == [
        (1, "soft delete")
    ]
    reasons = [reason for _, _, reason in rejects(warehouse)]
    assert reasons == ["not_found", "closed", "not_found"]


def test_lines_get_fresh_ids_and_refresh_their_order_despite_a_stop(inbox, stopping_at):
    inbox.put(schema.ORDERS, 1)
    inbox.add(
        schema.ORDER_ITEMS,
        make_change(schema.ORDER_ITEMS, 5),
        make_change(schema.ORDER_ITEMS, 9, "D"),
    )
    warehouse = Warehouse.loaded(inbox.feeds, [schema.ORDERS, schema.ORDER_ITEMS])
    lines = json.dumps(
        [{"ProductId": 1, "Quantity": n, "UnitPrice": 2} for n in (3, 0, None, 3)]
    )
    calls = [
        call(1, "append_lines", order_id=1, json_arg=lines),
        call(2, "append_lines", order_id=1, json_arg=lines[:-1]),
        call(3, "append_lines", order_id=7, json_arg="[{}]"),
    ]
    with stopping_at("bronze/orders"):
        apply_procedure_calls(warehouse, *calls)
    apply_procedure_calls(warehouse, *calls)

    assert collect_sorted_rows(
        warehouse.current(schema.ORDER_ITEMS), "order_item_id"
    ) == [(5,), (10,), (11,)]
    assert collect_sorted_rows(warehouse.current(schema.ORDERS), "total_amount") == [
        (22,)
    ]
    assert rejects(warehouse) == [
        (1, 2, "bad_quantity"),
        (1, 3, "invalid"),
        (2, None, "malformed"),
        (3, 1, "not_found"),
    ]


def test_an_upsert_finds_the_customer_that_an_earlier_one_added(inbox):
    inbox.put(schema.CUSTOMERS, 7)
    warehouse = Warehouse.loaded(inbox.feeds, [schema.CUSTOMERS])
    columns = ("customer_id", "full_name", "country")
    for at, (name, country) in enumerate((("first", "US"), ("second", None))):
        elements = json.dumps(
            [{"CustomerCode": "new", "FullName": name}, {"FullName": "no code"}]
        )
        apply_procedure_calls(
            warehouse, call(at, "upsert_customers", json_arg=elements), at=at
        )
        stored = collect_sorted_rows(warehouse.current(schema.CUSTOMERS), *columns)
        assert stored == [(7, "x", "x"), (8, name, country)]
    assert rejects(warehouse) == [(0, 2, "invalid"), (1, 2, "invalid")]


def test_procedures_of_one_run_build_on_each_other_until_the_source_overrides_them(
    inbox,
):
    inbox.put(schema.PRODUCTS, 1, list_price=100)
    warehouse = Warehouse.loaded(inbox.feeds, [schema.PRODUCTS])
    apply_procedure_calls(
        warehouse, call(1, "reprice_category", category_id=1, pct_bump=1)
    )
    apply_procedure_calls(warehouse, call(2, "update_price", product_id=1, amount=5))
    assert collect_sorted_rows(
        warehouse.table(PRICE_HISTORY).read(), "old_price", "new_price"
    ) == [(200, 5)]

    inbox.put(schema.PRODUCTS, 1, "U", 1, list_price=7)
    warehouse.replica(schema.PRODUCTS).merge(
        inbox.feeds.changes(schema.PRODUCTS), run_at(2)
    )
    assert collect_sorted_rows(warehouse.current(schema.PRODUCTS), "list_price") == [
        (7,)
    ]


def test_a_price_too_large_for_its_column_widens_the_column(inbox):
    inbox.put(schema.PRODUCTS, 1, list_price=9 * 10**13)
    warehouse = Warehouse.loaded(inbox.feeds, [schema.PRODUCTS])
    warehouse.update_history([schema.PRODUCTS], run_at(0))
    apply_procedure_calls(
        warehouse, call(1, "reprice_category", category_id=1, pct_bump=1)
    )
    warehouse.update_history([schema.PRODUCTS], run_at(2))
    history = warehouse.history(schema.PRODUCTS)
    for rows in (warehouse.current(schema.PRODUCTS), history.open_versions()):
        assert collect_sorted_rows(rows, "list_price") == [(18 * 10**13,)]


def test_an_oversized_total_is_stored_so_that_a_second_refresh_changes_nothing(inbox):
    inbox.put(schema.ORDERS, 1)
    inbox.put(schema.ORDER_ITEMS, 1, quantity=10, unit_price=9 * 10**13)
    warehouse = Warehouse.loaded(inbox.feeds, [schema.ORDERS, schema.ORDER_ITEMS])
    for at, changed in ((1, True), (2, False)):
        report = execute(refresh_totals, warehouse, None, run_at(at)).report
        assert collect_sorted_rows(report, "new_total", "changed") == [
            (9 * 10**14, changed)
        ]


def test_each_call_applies_once_across_run_times_and_a_stop(inbox, stopping_at):
    inbox.put(schema.PRODUCTS, 1, list_price=100)
    warehouse = Warehouse.loaded(inbox.feeds, [schema.PRODUCTS])
    doubling, tripling = (
        call(n, "reprice_category", category_id=1, pct_bump=n) for n in (1, 2)
    )
    with stopping_at("bronze/products"):
        apply_procedure_calls(warehouse, doubling, at=1)
    for at in (2, 3):
        apply_procedure_calls(warehouse, doubling, tripling, at=at)
        assert collect_sorted_rows(
            warehouse.current(schema.PRODUCTS), "list_price"
        ) == [(600,)]


def test_a_row_that_the_source_displaces_by_taking_its_id_is_logged(inbox):
    moves = schema.INV_STOCK_MOVEMENTS
    inbox.put(moves, 1)
    warehouse = Warehouse.loaded(inbox.feeds, [moves])
    apply_procedure_calls(
        warehouse, call(1, "insert_movement", wh_id=1, sku_id=1, qty_change=77)
    )
    inbox.add(
        moves, make_change(moves, 1, "U", 1), make_change(moves, 2, at=1, seqno=900)
    )
    for at in (2, 3):
        warehouse.replica(moves).merge(inbox.feeds.changes(moves), run_at(at))
    lost = warehouse.replica(moves).collisions.read()
    assert collect_sorted_rows(lost, "mov_id", "qty_change", "displaced_by") == [
        (2, 77, 900)
    ]


def test_totals_are_refreshed_for_chosen_orders_only(spark, inbox):
    inbox.add(
        schema.ORDERS,
        *(make_change(schema.ORDERS, n, total_amount=99) for n in (1, 2, 3)),
    )
    inbox.put(schema.ORDER_ITEMS, 1, order_id=1)
    chosen = make_df(spark, [[1], [1], [2]], "order_id bigint")
    for zero, empty_total in ((True, 0), (False, 99)):
        report = refresh_totals(inbox.feeds, chosen, zero_without_lines=zero).report
        assert collect_sorted_rows(report, "order_id", "new_total") == [
            (1, 10),
            (2, empty_total),
        ]
