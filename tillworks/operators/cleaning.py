"""Handle missing values, flag price outliers, and merge products with the supplier catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when

from tillworks.distributed.joins import join_group_stats
from tillworks.distributed.quantiles import exact_percentiles
from tillworks.functions.numeric import nan_to_null, is_iqr_outlier
from tillworks.sources.schemas import get_column_mapping

UNKNOWN = "Unknown"


def nans_to_nulls(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def impute_median(df: DataFrame, column: str = "age") -> DataFrame:
    """Fill nulls with the exact median of the column, and flag them in ``<column>_was_missing``."""
    median = (
        exact_percentiles(df, [column], [50])
        .select(get(f"{column}_percentiles", 0).cast("double"))
        .scalar()
    )
    value = col(column).cast("double")
    return df.withColumns(
        {column: coalesce(value, median), f"{column}_was_missing": value.isNull()}
    )


def fill_unknown(
    df: DataFrame, columns: Sequence[str] = ("city", "gender")
) -> DataFrame:
    return df.fillna(UNKNOWN, list(columns))


def clean_customers(customers: DataFrame) -> DataFrame:
    return fill_unknown(impute_median(customers))


def reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with non-null text for text analysis. Rating analyses use the full table."""
    return reviews.filter("review_text IS NOT NULL")


def flag_price_outliers(products: DataFrame, column: str = "unit_price") -> DataFrame:
    """Add a ``price_outlier`` flag for values strictly more than 1.5 IQR outside the quartiles. No rows are dropped."""
    quartiles = f"{column}_percentiles"
    price, q1, q3 = (
        value.cast("decimal(28,6)")
        for value in (col(column), get(quartiles, 0), get(quartiles, 1))
    )
    is_outlier = coalesce(is_iqr_outlier(price, q1, q3), lit(False))
    with_quartiles = join_group_stats(
        products, exact_percentiles(products, [column], [25, 75])
    )
    return with_quartiles.select(*products.columns, is_outlier.alias("price_outlier"))


def standardize_catalog(catalog: DataFrame) -> DataFrame:
    """Rename the supplier catalog's columns so it can be joined to the shop's products without name collisions."""
    return catalog.withColumnsRenamed(get_column_mapping("supplier_catalog"))


def merge_product_catalog(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Full outer join on product id, keeping both sides' values. ``merge_status`` indicates each row's source."""
    shop_side = products.withColumn("_in_shop", lit(True))
    supplier_side = standardize_catalog(catalog)
    status = when(col("_in_shop"), "both").otherwise("right_only")
    # Spark can split a skewed key in a left join but not a full outer join, and any SKU, especially null, may be hot.
    catalog_rows = supplier_side.join(shop_side, "product_id", "left").withColumn(
        "merge_status", status
    )
    shop_only = _products_without_sku(products, catalog).withColumn(
        "merge_status", lit("left_only")
    )
    columns = dict.fromkeys([*products.columns, *supplier_side.columns, "merge_status"])
    return catalog_rows.unionByName(shop_only, allowMissingColumns=True).select(
        *columns
    )


def _products_without_sku(products: DataFrame, catalog: DataFrame) -> DataFrame:
    return products.join(
        catalog.selectExpr("sku AS product_id").distinct(), "product_id", "left_anti"
    )


def catalog_mismatches(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return products missing from the supplier catalog, and catalog rows with no matching product."""
    shop_only = _products_without_sku(products, catalog).selectExpr(
        "'db_only' AS side",
        "product_id",
        "name",
        "category",
        "CAST(unit_price AS DOUBLE) AS price",
    )
    supplier_rows = catalog.selectExpr(
        "'catalog_only' AS side",
        "sku AS product_id",
        "item_name AS name",
        "dept AS category",
        "list_price_usd AS price",
    )
    return shop_only.unionByName(
        supplier_rows.join(products, "product_id", "left_anti")
    )
