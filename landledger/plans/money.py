"""Revenue, cost and profit of the land uses in a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.labels import concat_labels, replace_text
from landledger.functions.numbers import negate, total
from landledger.operators import matrix
from landledger.operators.aggregates import sum_by_dimensions, pivot_aggregates
from landledger.operators.lookups import enrich_land_use
from landledger.operators.repeats import deduplicate
from landledger.sinks.fact_tables import overwrite_runs
from landledger.sources.tables import Tables
from landledger.vocabulary import BILLION, CROP, LIVESTOCK, MONEY_KINDS, RUN_YEAR_KEY

CELL_COLUMNS = (*RUN_YEAR_KEY, "money_kind", "source", "land_group", "amount")
HEADER_COLUMNS = ("irrigation", "money_type")
DIMENSIONS = ("irrigation", "source", "source_type", "type", "crop_lvstk")

# Charts use these constant columns to colour the revenue and cost series of the profit report.
LEGEND = {"rev_color": "Revenue", "cost_color": "Cost"}


def filter_kinds(cells: DataFrame, *kinds: str) -> DataFrame:
    """Filter cells by ``money_kind``: revenue, cost or both."""
    if unknown := [kind for kind in kinds if kind not in MONEY_KINDS]:
        raise ValueError(
            f"Unknown kinds of money {unknown}; choose from {list(MONEY_KINDS)}"
        )
    return cells.where(F.col("money_kind").isin(*kinds))


def drop_totals(money_cells: DataFrame) -> DataFrame:
    """Drop the totals in each file's last row and last column."""
    return matrix.with_extent(money_cells).where(matrix.in_body())


def with_sources(body_cells: DataFrame, land_uses: DataFrame) -> DataFrame:
    """Add ``land_group`` and ``source`` (the animal for livestock, otherwise the row label).

    Livestock is identified through the lookup because crop names can also contain a hyphen.
    """
    source = F.when(_is_livestock(), F.col("land_use")).otherwise(F.col("row_label"))
    return enrich_land_use(body_cells, "row_label", land_uses, "left").withColumn(
        "source", source
    )


def roll_up_livestock(
    cells: DataFrame, constant_headers: Sequence[str] = ()
) -> DataFrame:
    """Sum each animal's land types per file and column. Expects cells from :func:`with_sources`.

    An aggregated cell takes the row number and headers of its lowest-numbered row, and treats null
    amounts as 0. Each non-livestock cell forms its own group, so its null amount is preserved.

    ``constant_headers`` lists headers known to be constant within a column. They are used as
    grouping keys, which avoids the sort that ``min_by`` requires for strings.
    """
    non_livestock_row_no = F.when(~_is_livestock(), F.col("row_no")).alias("own_row")
    amount = F.coalesce("amount", F.when(_is_livestock(), 0.0))
    varying_headers = [
        name
        for name in HEADER_COLUMNS
        if name in cells.columns and name not in constant_headers
    ]
    header_aggregates = [
        F.min_by(name, "row_no").alias(name) for name in varying_headers
    ]
    column_key = ["file_id", "col_no", *constant_headers]
    return (
        cells.groupBy(
            *column_key,
            *RUN_YEAR_KEY,
            "money_kind",
            "source",
            "land_group",
            non_livestock_row_no,
        )
        .agg(
            *header_aggregates,
            F.min("row_no").alias("row_no"),
            F.sum(amount).alias("amount"),
        )
        .drop("own_row")
    )


def drop_zeros(cells: DataFrame) -> DataFrame:
    """Drop amounts of exactly 0. Nulls are kept because they represent unknown values."""
    return cells.where(~F.col("amount").eqNullSafe(0.0))


def build_money_fact(
    body_cells: DataFrame, land_uses: DataFrame, constant_headers: Sequence[str] = ()
) -> DataFrame:
    """Build the fact of non-zero dollar amounts, with livestock rolled up and report labels added.

    Anything not listed as a crop in the lookup is classified as livestock.
    """
    return _build_labelled_fact(
        _drop_non_livestock_zeros(with_sources(body_cells, land_uses)), constant_headers
    )


def build_fact_from_feed(money_cells: DataFrame, land_uses: DataFrame) -> DataFrame:
    """Build the money fact directly from the feed."""
    cells = _drop_non_livestock_zeros(with_sources(drop_totals(money_cells), land_uses))
    return _build_labelled_fact(
        deduplicate(cells, *CELL_COLUMNS, *HEADER_COLUMNS, feed=money_cells)
    )


def build_breakdown_report(fact: DataFrame) -> DataFrame:
    """Sum amounts in billions per run, year and kind, by each of the five dimensions."""
    renamed = fact.withColumnRenamed("money_type", "type")
    return sum_by_dimensions(
        renamed,
        [*RUN_YEAR_KEY, "money_kind"],
        DIMENSIONS,
        "amount",
        "billions",
        BILLION,
    )


def revenue_and_cost_by_source(fact: DataFrame) -> DataFrame:
    """Return ``revenue`` and ``cost`` per run, year and source, for sources that have both.

    A single conditional aggregation replaces two aggregations and an inner join.
    """
    amounts = pivot_aggregates(
        "money_kind", {kind: kind for kind in MONEY_KINDS}, "amount", total
    )
    has_revenue, has_cost = (
        F.bool_or(F.col("money_kind") == kind) for kind in MONEY_KINDS
    )
    return (
        fact.dropna(subset="source")
        .groupBy(*RUN_YEAR_KEY, "source")
        .agg(*amounts, (has_revenue & has_cost).alias("both"))
        .where("both")
        .drop("both")
    )


def build_profit_report(fact: DataFrame) -> DataFrame:
    """Compute revenue, cost and profit in billions per run and year.

    Cost is negated so that it plots below the axis.
    """
    revenue = F.sum("revenue") / BILLION
    cost = negate(F.sum("cost") / BILLION)
    return (
        revenue_and_cost_by_source(fact)
        .groupBy(*RUN_YEAR_KEY)
        .agg(revenue.alias("revenue_bn"), cost.alias("cost_bn"))
        .withColumn("profit_bn", F.col("revenue_bn") + F.col("cost_bn"))
    )


def yearly_profit(money_cells: DataFrame, land_uses: DataFrame) -> DataFrame:
    """Build the profit report directly from the feed, dropping unneeded headers and zeros."""
    cells = with_sources(drop_zeros(drop_totals(money_cells)), land_uses)
    deduplicated = deduplicate(cells, *CELL_COLUMNS, feed=money_cells)
    return build_profit_report(drop_zeros(roll_up_livestock(deduplicated)))


def fact_money(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Load the money fact into ``output``, optionally for one ``kind``, overwriting input runs."""
    tables = Tables(spark, data_dir)
    cells = tables.read("money_cells")
    kinds = MONEY_KINDS if kind is None else [kind]
    fact = build_fact_from_feed(filter_kinds(cells, *kinds), tables.lookup("land_uses"))
    return overwrite_runs(fact, cells, output, money_kind=kinds)


def revenue_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue in billions, broken down by each of ``DIMENSIONS``."""
    return _build_breakdowns(Tables(spark, data_dir), "revenue")


def cost_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly cost in billions, broken down by each of ``DIMENSIONS``."""
    return _build_breakdowns(Tables(spark, data_dir), "cost")


def revenue_cost_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue, negated cost and profit in billions.

    Only sources with both revenue and cost are included.
    """
    tables = Tables(spark, data_dir)
    profit = yearly_profit(tables.read("money_cells"), tables.lookup("land_uses"))
    return profit.withColumns({name: F.lit(label) for name, label in LEGEND.items()})


def _build_breakdowns(tables: Tables, kind: str) -> DataFrame:
    fact = build_fact_from_feed(
        filter_kinds(tables.read("money_cells"), kind), tables.lookup("land_uses")
    )
    return build_breakdown_report(fact).drop("money_kind")


def _drop_non_livestock_zeros(cells: DataFrame) -> DataFrame:
    """Drop zeros before the shuffle, except livestock zeros, which may supply roll-up headers."""
    return cells.where(~F.col("amount").eqNullSafe(0.0) | _is_livestock())


def _build_labelled_fact(
    cells: DataFrame, constant_headers: Sequence[str] = ()
) -> DataFrame:
    money_type = replace_text("money_type", "Revenue", "Crop")
    return drop_zeros(roll_up_livestock(cells, constant_headers)).select(
        "file_id",
        "row_no",
        "col_no",
        *RUN_YEAR_KEY,
        "money_kind",
        "source",
        "irrigation",
        money_type.alias("money_type"),
        replace_text(concat_labels("source", money_type), "Dairy Milk", "Dairy").alias(
            "source_type"
        ),
        F.when(F.col("land_group") == CROP, CROP)
        .otherwise(LIVESTOCK)
        .alias("crop_lvstk"),
        "amount",
    )


def _is_livestock() -> Column:
    return F.col("land_group").eqNullSafe(LIVESTOCK)
