"""Product analytics: catalog, pricing and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories, demand
from tillhouse.operators import baskets, products
from tillhouse.schemas import POS_TRANSACTIONS, PRODUCTS, TILL_TRANSACTIONS
from tillhouse.workspace import Source, open_workspace


def build_product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the product table with each product's latest name and category."""
    workspace = open_workspace(spark, source)
    return workspace.replace(
        PRODUCTS, products.product_catalog(workspace.read(POS_TRANSACTIONS))
    )


def product_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the codes of a recoded or renamed product to one entity to preserve its history."""
    return products.identity_groups(
        open_workspace(spark, source).read(POS_TRANSACTIONS)
    )


def predict_product_category(spark: SparkSession, source: Source) -> DataFrame:
    """Predict categories from product names to impute missing labels and flag suspect ones."""
    return categories.predict_categories(
        open_workspace(spark, source).read(POS_TRANSACTIONS)
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign products to ABC classes by cumulative share of chain-wide sales."""
    return products.abc_classes(open_workspace(spark, source).read(POS_TRANSACTIONS))


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute return rates to identify defective or poorly described products."""
    return products.return_rates(open_workspace(spark, source).read(POS_TRANSACTIONS))


def price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective period of each price per store and product."""
    return products.price_history(open_workspace(spark, source).read(TILL_TRANSACTIONS))


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each product's price elasticity from daily units sold in the report period."""
    workspace = open_workspace(spark, source)
    period = workspace.report_period
    return demand.price_elasticity(workspace.read(POS_TRANSACTIONS, period), period)


def product_pair_affinity(
    spark: SparkSession, source: Source, *, min_baskets: int = 3
) -> DataFrame:
    """Return co-purchased product pairs and their lift."""
    return baskets.pair_affinity(
        open_workspace(spark, source).read(POS_TRANSACTIONS), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, *, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of any size with a minimum support of 0.05% of baskets."""
    return baskets.frequent_itemsets(
        open_workspace(spark, source).read(POS_TRANSACTIONS), min_baskets
    )


def copurchase_product_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by centrality in the co-purchase graph to identify core products."""
    return baskets.copurchase_rank(open_workspace(spark, source).read(POS_TRANSACTIONS))
