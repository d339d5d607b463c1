"""Order lines as a source of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotacast.sources.tables import Inputs


def read_order_revenue(inputs: Inputs) -> DataFrame:
    """Return each order line's series keys, ``revenue`` and ``revenue_date``, dropping lines with unmatched join keys.

    The customer's market segment maps to the business unit, and the part type maps to the product.
    """
    lines_df, orders_df, parts_df = inputs.tables("lineitem", "orders", "part")
    customers_df, nations_df, regions_df = inputs.tables("customer", "nation", "region")
    return (
        lines_df.join(parts_df, lines_df.l_partkey == parts_df.p_partkey)
        .join(orders_df, lines_df.l_orderkey == orders_df.o_orderkey)
        .join(customers_df, orders_df.o_custkey == customers_df.c_custkey)
        .join(nations_df, customers_df.c_nationkey == nations_df.n_nationkey)
        .join(regions_df, nations_df.n_regionkey == regions_df.r_regionkey)
        .selectExpr(
            "r_name AS region",
            "c_mktsegment AS bu",
            "c_custkey AS master_account_id",
            "p_type AS product",
            "l_extendedprice * (1 - l_discount) AS revenue",
            "o_orderdate AS revenue_date",
        )
    )
