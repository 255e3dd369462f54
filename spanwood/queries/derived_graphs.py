"""Spanning forests of graphs derived from sales fact tables and embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.functions.edges import is_number, canonical_endpoints
from spanwood.operators.embeddings import build_embedding_tree
from spanwood.operators.forest import build_forests_per_graph
from spanwood.operators.variants import bipartite_forest
from spanwood.plans.joins import lookup_join, lookup_endpoints
from spanwood.plans.scratch import materialize
from spanwood.queries.catalog import query
from spanwood.queries.common_sql import build_forest_ctes
from spanwood.sources.tables import read_table


@query
def supplier_part_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the minimum spanning forest of the bipartite supplier-part graph in ``lineitem``."""
    offers = read_table(spark, tables, "lineitem").selectExpr(
        "l_suppkey AS suppkey", "l_partkey AS partkey", "l_extendedprice AS weight"
    )
    return bipartite_forest(offers, "suppkey", "partkey")


_BIPARTITE_ID_EXPRS = "2 * suppkey::HUGEINT", "2 * partkey::HUGEINT + 1"
SUPPLIER_PART_FOREST_SQL = f"""
WITH RECURSIVE offers AS (
    SELECT l_suppkey AS suppkey, l_partkey AS partkey, min(l_extendedprice) AS weight
    FROM lineitem WHERE suppkey IS NOT NULL AND partkey IS NOT NULL AND NOT isnan(l_extendedprice)
    GROUP BY suppkey, partkey
),
{build_forest_ctes("offers", "weight, suppkey, partkey", ends=_BIPARTITE_ID_EXPRS)}
SELECT * FROM forest
"""


@query
def nation_trade_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Return minimum spanning forests of nation trades for ``graph_scope`` 'all' and 'region'."""
    trades = materialize(_get_min_trade_prices(spark, tables)).df
    nations = read_table(spark, tables, "nation")
    regions = nations.selectExpr("bigint(n_nationkey) AS id", "n_regionkey AS region")
    scopes_expr = "if(lo_region = hi_region, array('all', 'region'), array('all'))"
    scoped_trades = lookup_endpoints(
        trades, regions, ("lo", "hi"), nations.count()
    ).selectExpr(f"explode({scopes_expr}) AS graph_scope", "lo", "hi", "weight")
    return build_forests_per_graph(scoped_trades, "graph_scope")


def _get_min_trade_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the minimum sale price in either direction per pair of nation keys ``lo < hi``."""

    def with_nation(
        facts: DataFrame, dim_table: str, prefix: str, join_key: str, output_col: str
    ) -> DataFrame:
        dim_df = read_table(spark, tables, dim_table)
        nations = dim_df.selectExpr(
            f"{prefix}_{join_key}", f"bigint({prefix}_nationkey)"
        ).dropna()
        return lookup_join(
            facts, nations.toDF(join_key, output_col), join_key, dim_df.count()
        ).drop(join_key)

    sales = read_table(spark, tables, "lineitem").filter(is_number("l_extendedprice"))
    sales = sales.selectExpr(
        "l_orderkey AS orderkey", "l_suppkey AS suppkey", "l_extendedprice"
    )
    orders = read_table(spark, tables, "orders")
    orders = orders.selectExpr("o_orderkey AS orderkey", "o_custkey AS custkey")
    # Pre-aggregate to one row per order and supplier nation to avoid skew in the next join.
    order_prices = with_nation(sales, "supplier", "s", "suppkey", "src").groupBy(
        "orderkey", "src"
    )
    order_prices = order_prices.agg(F.min("l_extendedprice").alias("weight"))
    trades = order_prices.join(
        with_nation(orders, "customer", "c", "custkey", "dst"), "orderkey"
    )
    return (
        trades.filter("src != dst")
        .groupBy(*canonical_endpoints())
        .agg(F.min("weight").alias("weight"))
    )


@query
def approx_embedding_tree(
    spark: SparkSession, tables: str, slack: float = 0.1
) -> DataFrame:
    """Build a spanning tree of all embeddings with total length within ``slack`` of the minimum."""
    vectors = read_table(spark, tables, "embeddings")
    return build_embedding_tree(
        vectors.selectExpr("vec_id AS id", "embedding AS vector"), slack
    )
