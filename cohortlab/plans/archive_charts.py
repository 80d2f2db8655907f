"""Job that builds bar chart data for all archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import charts
from cohortlab.plans.archive_scores import read_counts
from cohortlab.sources.tables import read_table


def archive_chart_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar values and plot order for each archived run's seven summary charts."""
    counts, runs = read_counts(spark, data_dir)
    return charts.run_bars(counts, read_table(spark, data_dir, "model_weights"), runs)
