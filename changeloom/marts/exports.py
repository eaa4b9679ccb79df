"""Write documents to files, using the same layout regardless of document size.

Blocks with a bounded number of entries are rendered in parallel. The task that writes a document
only sorts the rendered blocks and streams them to its file, so no full document is held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.marts import documents
from changeloom.operators.joins import children_of, lookup, union_all
from changeloom.operators.lists import collect_text_blocks
from changeloom.schema import ORDERS
from changeloom.sources.feeds import Tables

# True for the first row of each partition, and therefore of each output file.
IS_FIRST_ROW_IN_FILE = f"monotonically_increasing_id() % {2**33} = 0"


def write_customer_json(customer_docs: documents.CustomerDocuments, path: str) -> None:
    """Write one JSON line per customer, with fields `customer`, `orders` and `items`."""
    customer_json = f"to_json(struct({', '.join(customer_docs.customers.columns)}))"
    opening = f"""concat('{{"customer":', {customer_json}, ',"orders":[')"""
    wrappers = (opening, """'],"items":['""", "']}'")
    select_exprs = (
        "customer_id",
        "trim(BOTH '[]' FROM to_json(entries)) AS text",
        "block",
    )
    rendered = (
        blocks.selectExpr(*select_exprs)
        for blocks in (customer_docs.orders, customer_docs.items)
    )
    block_dfs = [_with_comma_separators(blocks, "customer_id") for blocks in rendered]
    _write_lines(
        _build_fragments(customer_docs.customers, "customer_id", wrappers, block_dfs),
        path,
        " ",
    )


def write_order_json(tables: Tables, path: str) -> None:
    """Write one JSON line per order, with fields `order_id` and `lines`."""
    wrappers = ("""concat('{"order_id":', order_id, ',"lines":[')""", "']}'")
    lines = _with_comma_separators(documents.build_json_line_blocks(tables), "order_id")
    _write_lines(
        _build_fragments(tables.current(ORDERS), "order_id", wrappers, [lines]),
        path,
        " ",
    )


def write_order_xml(tables: Tables, path: str) -> None:
    """Write each order's XML on one line, escaping line breaks as character references."""
    orders = documents.build_xml_order_wrappers(tables)
    lines = children_of(
        documents.build_xml_line_blocks(tables),
        orders.filter("has_customer"),
        "order_id",
    )
    fragments = _build_fragments(
        orders, "order_id", ("opening", "nullif(closing, '')"), [lines]
    )
    escaped_text = F.expr(r"replace(replace(text, '\n', '&#10;'), '\r', '&#13;')")
    _write_lines(
        _strip_closing_bracket(
            fragments.dropna(subset="text").withColumn("text", escaped_text)
        ),
        path,
        ">",
    )


def write_warehouse_xml(moves: DataFrame, warehouses: DataFrame, path: str) -> None:
    """Write `build_warehouse_move_elements` output as one XML file per `wh_id=N` partition."""
    blocks = collect_text_blocks(moves, "wh_id", "move_no", "move_xml")
    fragments = _build_fragments(
        warehouses, "wh_id", ("'<Warehouse>'", "'</Warehouse>'"), [blocks]
    )
    partitioned_df = (
        _strip_closing_bracket(fragments)
        .withColumnRenamed("key", "wh_id")
        .repartition("wh_id")
    )
    output_df = partitioned_df.sortWithinPartitions("wh_id", "section", "block").select(
        "wh_id", "text"
    )
    output_df.write.option("maxRecordsPerFile", 0).partitionBy("wh_id").text(
        path, lineSep=">"
    )


def _build_fragments(
    parents: DataFrame, key: str, wrappers: tuple[str, ...], block_dfs: list[DataFrame]
) -> DataFrame:
    """Build each parent's document fragments by interleaving `wrappers` with `block_dfs`."""
    stack_args = ", ".join(
        f"{2 * index}, {text}" for index, text in enumerate(wrappers)
    )
    fragments = [
        parents.selectExpr(
            key, f"stack({len(wrappers)}, {stack_args}) AS (section, text)"
        )
    ]
    for index, blocks in enumerate(block_dfs):
        matched_blocks = children_of(blocks, parents, key)
        fragments.append(
            matched_blocks.selectExpr(
                key, f"{2 * index + 1} AS section", "block", "text"
            )
        )
    return union_all(fragments).withColumnRenamed(key, "key")


def _with_comma_separators(blocks: DataFrame, key: str) -> DataFrame:
    first_blocks = blocks.groupBy(key).agg(F.min("block").alias("first_block"))
    text = F.expr("if(block = first_block, text, concat(',', text))")
    return lookup(blocks, first_blocks, key).withColumn("text", text)


def _strip_closing_bracket(fragments: DataFrame) -> DataFrame:
    """Strip each XML fragment's final '>', which Spark writes back as the required row separator."""
    return fragments.withColumn("text", F.expr("left(text, length(text) - 1)"))


def _write_lines(fragments: DataFrame, path: str, separator: str) -> None:
    sorted_df = fragments.repartition("key").sortWithinPartitions(
        "key", "section", "block"
    )
    flagged_df = sorted_df.withColumn("starts_file", F.expr(IS_FIRST_ROW_IN_FILE))
    output_df = flagged_df.selectExpr(
        r"if(section = 0 AND NOT starts_file, concat('\n', text), text)"
    )
    output_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=separator)
