"""Time-series analysis per run: production and price trends, and periods of water stress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.labels import capitalize, concat_labels
from landledger.functions.numbers import percent
from landledger.operators.aggregates import group_sum
from landledger.operators.series import year_window, fit_linear_trend, running_total
from landledger.plans import money
from landledger.plans.production import production_by_commodity
from landledger.plans.water import peak_shares
from landledger.sources.tables import Tables
from landledger.vocabulary import CROP, RUN_YEAR_KEY, THOUSAND, WATER_LIMIT_PCT

# A line always fits two points exactly, so measuring goodness of fit takes at least three.
MIN_TREND_YEARS = 3


def commodity_trends(
    spark: SparkSession, data_dir: str, years_ahead: int = 10
) -> DataFrame:
    """Fit a linear production trend per run and commodity, returning slope, forecast and RMSE."""
    production = production_by_commodity(spark, data_dir)
    trends = fit_linear_trend(production, ["run_id", "commodity"], "quantity_kt")
    return trends.where(F.col("n_years") >= MIN_TREND_YEARS).select(
        "run_id",
        "commodity",
        "n_years",
        F.col("slope").alias("slope_kt"),
        (F.col("last_year") + years_ahead).alias("forecast_year"),
        (F.col("level") + F.col("slope") * years_ahead).alias("forecast_kt"),
        F.col("rmse").alias("rmse_kt"),
    )


def implied_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's revenue per tonne or kilolitre, and index it to its first price.

    Prices are scenario model inputs that do not appear in its outputs. Deriving them helps explain
    a run's revenue and reveals mismatched money and quantity files. Every commodity that a run
    produces gets a row; the price is null where revenue is missing.
    """
    tables = Tables(spark, data_dir)
    cells = money.filter_kinds(tables.read("money_cells"), "revenue")
    fact = money.build_fact_from_feed(cells, tables.lookup("land_uses")).dropna(
        subset="amount"
    )

    # A crop maps to one commodity. Livestock maps to one per product, by full or short label.
    products = F.array(concat_labels("source", "money_type"), "source_type")
    names = F.when(F.col("money_type") == CROP, F.array("source")).otherwise(products)
    commodities = F.explode(F.array_distinct(F.transform(names, capitalize)))
    join_keys = [*RUN_YEAR_KEY, "commodity"]
    revenue = group_sum(fact.withColumn("commodity", commodities), join_keys, "amount")
    production = production_by_commodity(spark, data_dir).where(
        F.col("quantity_kt") > 0
    )

    price = F.col("amount") / (F.col("quantity_kt") * THOUSAND)
    first_price = F.first(price, ignorenulls=True).over(
        year_window("run_id", "commodity")
    )
    return production.join(revenue, join_keys, "left").select(
        *join_keys,
        price.alias("dollars_per_unit"),
        percent(price, first_price).alias("index_pct")
    )


def water_breach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive reported years in which a region exceeds its water limit."""
    region_keys = ("run_id", "region_name")
    year = F.col("model_year")
    share = F.col("share_pct")
    is_breach = share > WATER_LIMIT_PCT
    # Gaps and islands: years in the same breach period share a running count of compliant years.
    with_period_ids = peak_shares(Tables(spark, data_dir).read("water_rows")).select(
        "*",
        running_total((~is_breach).cast("int"), *region_keys).alias("spell"),
        F.lead(year).over(year_window(*region_keys)).isNull().alias("is_last"),
    )
    return (
        with_period_ids.where(is_breach)
        .groupBy(*region_keys, "spell")
        .agg(
            F.min(year).alias("start_year"),
            F.max(year).alias("end_year"),
            F.count("*").alias("n_years"),
            F.max(share).alias("peak_pct"),
            F.max_by(year, F.struct(share, -year)).alias("peak_year"),
            F.bool_or("is_last").alias("still_open"),
        )
        .drop("spell")
    )
