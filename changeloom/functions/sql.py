"""SQL UDFs. They are defined in SQL, so Catalyst inlines them into the query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.money import format_money_sql

DEFAULT_SERIES_LENGTH = 1000


def register_functions(order_lines: DataFrame) -> None:
    """Register the SQL UDFs in the session of `order_lines`, which backs the line counts.

    `format_money(amount)` formats an amount as a string. `order_line_count(id)` returns the number
    of lines in an order, and `order_line_counts(id)` returns the same count as a one-row table.
    """
    order_lines.createOrReplaceTempView("order_lines")
    count_sql = "SELECT count(*) FROM order_lines WHERE order_id = id"
    for definition in (
        f"format_money(amount DECIMAL(38,10)) RETURNS STRING RETURN {format_money_sql('amount')}",
        f"order_line_count(id BIGINT) RETURNS BIGINT RETURN {count_sql}",
        f"order_line_counts(id BIGINT) RETURNS TABLE (line_count BIGINT) RETURN {count_sql}",
    ):
        order_lines.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}"
        )


def summarize_number_series(
    spark: SparkSession, length: int | None = None
) -> DataFrame:
    """Count and sum the integers from 1 to `length`, as a smoke test with a known result."""
    upper_bound = DEFAULT_SERIES_LENGTH if length is None else length
    numbers = spark.range(1, upper_bound + 1)
    return numbers.selectExpr("count(*) AS num_rows", "coalesce(sum(id), 0) AS sum_n")
