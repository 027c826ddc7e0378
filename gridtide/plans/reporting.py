"""Build reporting datasets for dashboards and notebooks from the silver tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.plans import views
from gridtide.plans.processing import table_sizes
from gridtide.storage.lake import Lake
from gridtide.storage.merge import read_committed
from gridtide.storage.tables import Table

STATISTIC_LABELS = {
    "value_count": "count",
    "value_mean": "mean",
    "value_std": "std",
    "value_min": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "value_max": "max",
}


class Report(NamedTuple):
    """The datasets of a report. Each is stored in a directory named after its field."""

    table_sizes: DataFrame
    preview: DataFrame
    statistics: DataFrame
    daily_series: DataFrame
    level_distribution: DataFrame
    factor_ranking: DataFrame

    def headline(self) -> DataFrame:
        """Return table sizes, statistics and level counts across all series, one metric per row."""
        stats = self.statistics.select(
            *(
                F.col(name).cast("double").alias(label)
                for name, label in STATISTIC_LABELS.items()
            )
        )
        level_counts = self.level_distribution.groupBy("intensity_level").sum(
            "interval_count"
        )
        return (
            _build_section("rows", self.table_sizes.select("table_name", "row_count"))
            .union(
                _build_section("describe", stats.unpivot([], None, "label", "figure"))
            )
            .union(_build_section("levels", level_counts))
        )

    def chart_points(self) -> DataFrame:
        """Return the data points for all three charts, excluding null dates and null factors."""
        days = self.daily_series.filter(F.col("date").isNotNull())
        fuels = self.factor_ranking.filter(F.col("gco2_value").isNotNull())
        return (
            _build_chart_data("daily", days, "date", "intensity_mean")
            .union(
                _build_chart_data(
                    "levels",
                    self.level_distribution,
                    "intensity_level",
                    "interval_count",
                )
            )
            .union(_build_chart_data("factors", fuels, "fuel", "gco2_value"))
        )


def report(lake: Lake, output_dir: str) -> Report:
    """Run the reporting job: write the datasets under ``output_dir`` and read them back."""
    detail = read_committed(lake.silver_intensity)
    daily = read_committed(lake.silver_daily)
    catalogue = lake.silver_factors.read()
    datasets = Report(
        table_sizes(
            {"intensity": detail, "intensity_daily": daily, "factors": catalogue}
        ),
        views.preview(detail),
        views.describe_values(detail),
        views.daily_series(daily),
        views.level_distribution(detail),
        views.factor_ranking(catalogue),
    )

    def write_dataset(name: str, df: DataFrame) -> DataFrame:
        table = Table(
            lake.spark, f"{output_dir}/{name}", df.schema.toDDL(), format=lake.format
        )
        table.replace(df)
        return table.read()

    return Report(*(write_dataset(name, df) for name, df in datasets._asdict().items()))


def _build_section(name: str, df: DataFrame) -> DataFrame:
    metrics = df.toDF("label", "figure")
    return metrics.select(
        F.lit(name).alias("report"), "label", F.col("figure").cast("double")
    )


def _build_chart_data(
    name: str, points: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    return points.select(
        F.lit(name).alias("chart"),
        "series_id",
        "position",
        F.col(label_col).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("figure"),
    )
