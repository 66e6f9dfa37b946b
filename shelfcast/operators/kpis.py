"""Summary KPIs for the weekly fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping, struct, when

from shelfcast.functions.numeric import safe_divide
from shelfcast.schemas import REVENUE_TOTAL


def weekly_totals(fact: DataFrame) -> DataFrame:
    """Sum revenue and units across all stores per retail week."""
    return fact.groupBy("wm_yr_wk").agg(
        F.sum("revenue").alias("weekly_revenue"),
        F.sum("units_sold").alias("weekly_units"),
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Compute totals, averages per fact row, and exact distinct counts of items and stores."""
    return _summary_kpis(fact, F.sum("week.revenue_rows"), F.sum("week.unit_rows"))


def kpi_summary_weekly(fact: DataFrame) -> DataFrame:
    """Compute ``kpi_summary`` with averages over weekly totals and nulls filled with 0."""
    return _summary_kpis(fact, count("week.revenue"), count("week.units")).fillna(0)


def _summary_kpis(
    fact: DataFrame, revenue_count: Column, unit_count: Column
) -> DataFrame:
    """Aggregate by week, item and store in one pass using grouping sets, then compute the KPIs."""
    dimensions = ["wm_yr_wk", "item_id", "store_id"]
    measures = struct(
        F.sum("revenue").alias("revenue"),
        count("revenue").alias("revenue_rows"),
        F.sum("units_sold").alias("units"),
        count("units_sold").alias("unit_rows"),
    )
    subtotals = fact.groupingSets([[name] for name in dimensions], *dimensions).agg(
        when(grouping("wm_yr_wk") == 0, measures).alias("week")
    )
    return subtotals.agg(
        F.sum("week.revenue").cast(REVENUE_TOTAL).alias("total_revenue"),
        F.sum("week.units").alias("total_units"),
        safe_divide(F.sum("week.revenue"), revenue_count).alias("avg_weekly_revenue"),
        safe_divide(F.sum("week.units"), unit_count).alias("avg_weekly_units"),
        count("item_id").alias("unique_items"),
        count("store_id").alias("unique_stores"),
    )
