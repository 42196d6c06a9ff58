"""Detect runs whose area, money, emission and water series are inconsistent with each other.

Each run is scored on three aspects, against distributions fitted to all runs. The ``level`` of a
series should be consistent with the other levels: more cropland earns more and emits more. Its
``course`` (trajectory), each year's value relative to that level, should track the other series:
grazing shrinks as plantings grow, and removals follow plantings. Its ``start``, the base-year value
before any scenario takes effect, should be similar to that of other runs.

The level check catches a wrong unit or sign and an all-zero or missing series. The other two catch
a duplicated or truncated file. A single missing year is left to the completeness audit.
"""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.functions.numbers import fill_missing
from landledger.models import departures
from landledger.operators import matrix
from landledger.operators.exports import AFTER
from landledger.operators.lookups import enrich_land_use
from landledger.operators.repeats import sum_deduplicated
from landledger.plans.area import select_latest_margin, filter_yearly_crosstabs
from landledger.plans.emission_totals import sector_totals
from landledger.plans.water import peak_shares
from landledger.sources.tables import Tables
from landledger.storage.editions import publish_table
from landledger.storage.scratch import checkpoint, new_scratch_path
from landledger.vocabulary import (
    AGRICULTURE,
    BASE_YEAR,
    CROP,
    LAND_USE_CROSSTAB,
    LIVESTOCK,
    MANAGEMENT,
    NON_AGRICULTURE,
    PLANTINGS,
    RUN_YEAR_KEY,
    TRANSITION_PENALTY,
    UNALLOCATED,
)

# Series name for each land group, money kind and sector. The None key is the fallback.
AREA_SERIES = {
    CROP: "crop_km2",
    LIVESTOCK: "livestock_km2",
    UNALLOCATED: "unallocated_km2",
    PLANTINGS: "planted_km2",
    None: "other_km2",
}
MONEY_SERIES = {
    "revenue": "revenue_dollars",
    "cost": "cost_dollars",
    None: "other_dollars",
}
EMISSION_SERIES = {
    AGRICULTURE: "agricultural_t",
    MANAGEMENT: "abated_t",
    NON_AGRICULTURE: "sequestered_t",
    TRANSITION_PENALTY: "transition_penalty_t",
    None: "other_t",
}
WATER_SERIES = "water_share_pct"
SERIES = (
    *AREA_SERIES.values(),
    *MONEY_SERIES.values(),
    *EMISSION_SERIES.values(),
    WATER_SERIES,
)

LEVEL = "level"
COURSE = "course"
START = "start"

# In standard deviations. Set high because a run has hundreds of values with heavy-tailed errors.
ANOMALY_THRESHOLD = 8.0

# A series with no values in a run counts as missing if at least this share of all runs have it.
USUAL_SHARE = 0.8


def build_yearly_series(tables: Tables) -> DataFrame:
    """Return the ``value`` of each ``series`` per run and year, omitting nulls."""
    crosstabs = filter_yearly_crosstabs(
        tables.read("crosstab_cells"), LAND_USE_CROSSTAB
    )
    closing_areas = matrix.drop_total_labels(
        select_latest_margin(crosstabs, AFTER), "label"
    )
    areas = enrich_land_use(closing_areas, "label", tables.lookup("land_uses"), "left")
    money = matrix.with_extent(tables.read("money_cells")).where(matrix.in_body())
    amounts = sum_deduplicated(money, [*RUN_YEAR_KEY, "money_kind"], "amount")
    emissions = sector_totals(tables.read("ghg_cells"))
    shares = peak_shares(tables.read("water_rows"))
    water = shares.groupBy(*RUN_YEAR_KEY).agg(F.avg("share_pct").alias("share_pct"))

    series_dfs = [
        areas.select(
            *RUN_YEAR_KEY, _series_name("land_group", AREA_SERIES), "area_km2"
        ),
        amounts.select(
            *RUN_YEAR_KEY, _series_name("money_kind", MONEY_SERIES), "amount"
        ),
        emissions.select(
            *RUN_YEAR_KEY, _series_name("sector", EMISSION_SERIES), "tonnes"
        ),
        water.select(*RUN_YEAR_KEY, F.lit(WATER_SERIES), "share_pct"),
    ]
    values = (
        reduce(DataFrame.union, series_dfs)
        .toDF(*RUN_YEAR_KEY, "series", "value")
        .dropna()
    )
    return values.groupBy(*RUN_YEAR_KEY, "series").agg(F.sum("value").alias("value"))


def build_observations(series: DataFrame) -> DataFrame:
    """Build the ``values`` and underlying ``levels`` arrays for each aspect, in ``SERIES`` order.

    A level is estimated from the series' trend at the midpoint of the run. A plain median would
    shift whenever one series lacks years that the others have. All values are compared on an asinh
    scale, which is logarithmic but preserves zero and sign. A run with no data after the base year
    has only a ``start``, and a series with a single year or a level of zero has no ``course``.
    """
    by_run = Window.partitionBy("run_id")
    by_series = Window.partitionBy("run_id", "series")
    year = F.col("model_year")
    aspect = F.col("aspect")
    midpoint = (F.min(year).over(by_run) + F.col("last_year")) / 2
    with_levels = (
        series.withColumn("last_year", F.max(year).over(by_run))
        .withColumn("slope", F.regr_slope("value", year).over(by_series))
        .withColumn(
            "at_middle", F.col("value") - fill_missing("slope") * (year - midpoint)
        )
        .withColumn("level", F.percentile("at_middle", 0.5).over(by_series))
        .withColumn(
            "levels",
            F.array(*[level.over(by_run) for level in _pivot_series(F.col("level"))]),
        )
    )
    aspects = F.array(
        F.when(F.col("last_year") > BASE_YEAR, LEVEL),
        F.when(F.isnotnull("slope"), COURSE),
        F.when(year <= BASE_YEAR, START),
    )
    scaled_value = _asinh(
        F.when(aspect == LEVEL, F.col("level"))
        .when(aspect == COURSE, F.try_divide("value", F.abs("level")))
        .otherwise(F.col("value"))
    )
    return (
        with_levels.withColumn("aspect", F.explode(F.array_compact(aspects)))
        .groupBy(
            "run_id",
            "aspect",
            F.when(aspect != LEVEL, year).alias("model_year"),
            "levels",
        )
        .agg(F.array(*_pivot_series(scaled_value)).alias("values"))
    )


def fill_missing_series(observations: DataFrame) -> DataFrame:
    """Impute zero for the level and start of a missing series, so that it is still scored."""
    shares = F.array(
        *[F.count(F.get("values", i)) / F.count("*") for i in range(len(SERIES))]
    )
    coverage = (
        observations.where(F.col("aspect") != COURSE)
        .groupBy("aspect")
        .agg(shares.alias("shares"))
    )

    def impute_zero(value: Column, index: Column) -> Column:
        is_missing = F.get("levels", index).isNull() & (
            F.get("shares", index) >= USUAL_SHARE
        )
        return F.when(is_missing, 0.0).otherwise(value)

    with_coverage = observations.join(F.broadcast(coverage), "aspect", "left")
    return with_coverage.withColumn("values", F.transform("values", impute_zero)).drop(
        "shares"
    )


def find_top_anomalies(residuals: DataFrame) -> DataFrame:
    """Return each run's highest ``score``, with its location and observed and expected values.

    ``observed`` is null for a missing series.
    """
    position = F.col("position")
    level = F.get("levels", position)
    value = F.get("values", position)

    def to_original_units(scaled: Column) -> Column:
        return F.sinh(scaled) * F.when(
            F.col("aspect") == COURSE, F.abs(level)
        ).otherwise(1.0)

    anomaly = F.struct(
        "score",
        "aspect",
        "model_year",
        F.get(F.lit(list(SERIES)), position).alias("series"),
        F.when(level.isNotNull(), to_original_units(value)).alias("observed"),
        to_original_units(value - F.col("residual")).alias("expected"),
    )
    top_anomalies = residuals.groupBy("run_id").agg(F.max(anomaly).alias("worst"))
    return top_anomalies.select("run_id", "worst.*")


def flag_anomalous_runs(
    runs: DataFrame,
    series: DataFrame,
    output: str,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Publish an anomaly flag for every run, with the fitted distributions in the snapshot's notes.

    ``flagged`` is null for a run that has no data to score.
    """
    observations = checkpoint(build_observations(series))
    models = departures.fit(observations, len(SERIES))
    top_anomalies = find_top_anomalies(
        departures.compute_residuals(
            fill_missing_series(observations), models, len(SERIES)
        )
    )
    results = (
        runs.select("run_id", "study")
        .join(top_anomalies, "run_id", "full")
        .withColumn("flagged", F.col("score") > threshold)
    )
    model_params = {aspect: asdict(model) for aspect, model in models.items()}
    return publish_table(results, output, series=SERIES, **model_params)


def implausible_run_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag the runs that need review before publication, with the series and year to check."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "plausibility")
    return flag_anomalous_runs(
        tables.read("scenario_runs"), build_yearly_series(tables), output
    )


def _asinh(value: Column) -> Column:
    """Compute a numerically stable asinh.

    Spark's built-in returns negative infinity for large negative values due to cancellation.
    """
    return F.signum(value) * F.asinh(F.abs(value))


def _series_name(label_col: str, mapping: dict[str | None, str]) -> Column:
    cases = [
        F.when(F.col(label_col) == key, name) for key, name in mapping.items() if key
    ]
    return F.coalesce(*cases, F.lit(mapping[None]))


def _pivot_series(value: Column) -> list[Column]:
    """Return aggregate expressions that pivot ``value`` into one column per entry of ``SERIES``."""
    return [F.max(F.when(F.col("series") == name, value)) for name in SERIES]
