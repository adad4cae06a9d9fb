"""Generic time-series operators over staged series.

All windows are partitioned by the entity (and series), so work spreads over the
cluster by entity and a window never gathers more than one series' history,
which is bounded by its number of periods. Lags and rolling means count rows,
not calendar periods: a gap in a series is spanned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.functions.numeric import percent_change
from macroseries.operators.staging import stg_ofw_remittances
from macroseries.schemas import ALL_DESTINATIONS

SERIES_KEY = ("country_code", "source", "series_code")


def select_series(staged: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Staged rows of every catalogued series that feeds a mart column, named by that column.
    """
    targets = catalogue.where(F.col("target_column").isNotNull()).select("source", "series_code", "target_column")
    return staged.join(targets, ["source", "series_code"]).select(
        "target_column", "country_code", "period_date", "period_year", "value"
    )


def side_by_side(staged: DataFrame, source: str, codes: Mapping[str, str], period: str) -> DataFrame:
    """Series of one ``source`` side by side: per entity and ``period`` (a column of ``staged``) every combination of
    their observations, each a struct of ``period_date`` and ``value`` under its name in ``codes``; null where a series
    has none.

    The rows are those of a full join of the series, but ``staged`` is read and shuffled once. An entity's period holds
    a few observations, so the lists stay short. Rows without a period match no other.
    """
    code = F.col("series_code")
    alone = F.when(F.col(period).isNull(), code).alias("_alone")
    lists = [F.collect_list(F.when(code == wanted, F.struct("period_date", "value"))).alias(name) for name, wanted in codes.items()]
    found = (staged.where((F.col("source") == source) & code.isin(*codes.values()))
             .groupBy("country_code", period, alone).agg(*lists).drop("_alone"))
    for name in codes:
        found = found.withColumn(name, F.explode_outer(name))
    return found


def select_annual_totals(stg_remittances: DataFrame) -> DataFrame:
    """Annual aggregate remittance rows of every source (destination ALL, frequency ANNUAL)."""
    return stg_remittances.where(
        (F.col("country_destination") == ALL_DESTINATIONS) & (F.col("frequency") == "ANNUAL")
    ).select(
        "country_code", "period_year", "period_date", "source", "remittance_usd",
        "remittance_usd_bn", "remittance_pct_gdp", "ofw_count",
    )


def select_annual_totals_from_raw(raw_remittances: DataFrame) -> DataFrame:
    stg = stg_ofw_remittances(raw_remittances)
    return select_annual_totals(stg)


def series_window(*order):
    return Window.partitionBy(*SERIES_KEY).orderBy(*order)


def series_growth(staged: DataFrame) -> DataFrame:
    """Row-over-row change and percent growth of every staged series."""
    prev = F.lag("value").over(series_window("period_date", "value"))
    with_prev = staged.select(*SERIES_KEY, "period_date", "value", prev.alias("prev_value"))
    change = (F.col("value") - F.col("prev_value")).cast("decimal(21,6)")
    return with_prev.select(
        *SERIES_KEY, "period_date", "value", "prev_value",
        change.alias("change"),
        percent_change(F.col("value") - F.col("prev_value"), F.col("prev_value")).alias("growth_pct"),
    )


def rolling_average(staged: DataFrame, rows: int = 3, places: int = 6) -> DataFrame:
    """Trailing mean of this row and up to ``rows - 1`` rows before it, per series."""
    frame = series_window("period_date", "value").rowsBetween(-(rows - 1), 0)
    mean = F.round(F.avg("value").over(frame), places).cast(f"decimal(20,{places})")
    return staged.select(*SERIES_KEY, "period_date", "value", mean.alias(f"rolling_mean_{rows}"))


def annual_average(staged: DataFrame) -> DataFrame:
    """Yearly mean of every monthly and quarterly series; partial years count like full ones."""
    return (
        staged.where(F.col("frequency").isin("MONTHLY", "QUARTERLY"))
        .groupBy("country_code", "source", "series_code", "period_year")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.round(F.avg("value"), 2).cast("decimal(20,2)").alias("mean_value"),
        )
    )


def latest_values(staged: DataFrame) -> DataFrame:
    """Per series, the latest observation, the one before it, their change and the row count.

    ``row_number() <= 2`` lets Spark keep only two rows per series before the shuffle
    (a window group limit), so a long history is never moved whole.
    """
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.col("period_date").desc(), F.col("value").desc())
    top2 = staged.select(*SERIES_KEY, "period_date", "value", F.row_number().over(newest_first).alias("rn")).where(
        F.col("rn") <= 2
    )

    def pick(rn, c):
        return F.max(F.when(F.col("rn") == rn, F.col(c)))

    heads = top2.groupBy(*SERIES_KEY).agg(
        pick(1, "period_date").alias("latest_period"),
        pick(1, "value").alias("latest_value"),
        pick(2, "period_date").alias("prev_period"),
        pick(2, "value").alias("prev_value"),
    )
    counts = staged.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return heads.join(counts, list(SERIES_KEY)).select(
        *SERIES_KEY, "latest_period", "latest_value", "prev_period", "prev_value",
        (F.col("latest_value") - F.col("prev_value")).cast("decimal(21,6)").alias("change"),
        "rows",
    )


# Step between consecutive periods of each frequency, in months.
FREQUENCY_MONTHS = {"MONTHLY": 1, "QUARTERLY": 3, "ANNUAL": 12}


def series_gaps(staged: DataFrame) -> DataFrame:
    """Per series and frequency, the periods missing between its first and last observation.

    Dates are aligned to the start of their period. The expected calendar of a series is
    generated from its own first and last period, so the work per series is bounded by its
    span, and a missing period is an expected one that no row observes.
    """
    step = F.create_map(*[x for k, v in FREQUENCY_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    months = step[F.col("frequency")]
    aligned = staged.where(F.col("frequency").isin(*FREQUENCY_MONTHS)).select(
        *SERIES_KEY, "frequency",
        F.when(F.col("frequency") == "ANNUAL", F.trunc("period_date", "year"))
        .when(F.col("frequency") == "QUARTERLY", F.trunc("period_date", "quarter"))
        .otherwise(F.trunc("period_date", "month")).alias("period"),
        months.alias("step"),
    )
    observed = aligned.select(*SERIES_KEY, "frequency", "period").distinct()
    spans = aligned.groupBy(*SERIES_KEY, "frequency").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.first("step").alias("step")
    )
    expected = spans.select(
        *SERIES_KEY, "frequency",
        F.explode(F.expr("sequence(first_period, last_period, make_ym_interval(0, step))")).alias("period"),
    )
    missing = expected.join(observed, [*SERIES_KEY, "frequency", "period"], "left_anti").groupBy(
        *SERIES_KEY, "frequency"
    ).agg(F.count(F.lit(1)).alias("missing_periods"), F.min("period").alias("first_missing"))
    counts = observed.groupBy(*SERIES_KEY, "frequency").agg(F.count(F.lit(1)).alias("observed_periods"))
    return (
        spans.join(counts, [*SERIES_KEY, "frequency"]).join(missing, [*SERIES_KEY, "frequency"], "left")
        .select(*SERIES_KEY, "frequency", "first_period", "last_period", "observed_periods",
                F.coalesce(F.col("missing_periods"), F.lit(0)).cast("bigint").alias("missing_periods"),
                "first_missing")
    )
