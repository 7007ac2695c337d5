"""Dashboard reports over the published star schema. Each report joins only the dimensions it needs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from homeward.operators import marts, reports
from homeward.operators.star import ANIMAL, BREED, TIME, Dimension
from homeward.plans.builds import read_star
from homeward.runtime import map_concurrently
from homeward.sources.warehouse import Warehouse

REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[Dimension, ...]]] = {
    "adoptions-by-month": (reports.count_adoptions_by_month, (TIME,)),
    "outcomes-by-animal": (reports.count_outcomes_by_animal, (ANIMAL,)),
    "top-breeds": (reports.get_top_breeds, (BREED,)),
    "avg-stay-by-animal": (reports.compute_mean_stay_by_animal, (ANIMAL,)),
    "outcome-cube": (marts.build_outcome_cube, (ANIMAL, TIME)),
}

# Reports rendered as charts, mapped to the SQL expressions for each data point's label, value and position.
CHARTS = {
    "adoptions-by-month": (
        "format_string('%d-%02d', outcome_year, outcome_month)",
        "total_adoptions",
        "row_position",
    ),
    "outcomes-by-animal": (
        "concat(animal_type, ': ', coalesce(outcome_type, 'no outcome'))",
        "total",
        "total_rank",
    ),
    "top-breeds": ("breed", "adoption_count", "row_position"),
    "avg-stay-by-animal": ("animal_type", "avg_stay_days", "stay_rank"),
}


def run_star_report(warehouse: Warehouse, name: str, **options) -> DataFrame:
    """Run the named report from ``REPORTS``. ``top-breeds`` accepts a ``limit`` option."""
    report_fn, dimensions = REPORTS[name]
    return report_fn(read_star(warehouse).joined(dimensions), **options)


def build_dashboard_feed(warehouse: Warehouse) -> DataFrame:
    """Return ``chart``, ``label``, ``value`` and ``position`` for all ``CHARTS`` from one star schema snapshot."""
    star = read_star(warehouse)

    def build_chart_points(chart: str) -> DataFrame:
        (report_fn, dimensions), (label, value, position) = (
            REPORTS[chart],
            CHARTS[chart],
        )
        return report_fn(star.joined(dimensions)).selectExpr(
            f"'{chart}' AS chart",
            f"{label} AS label",
            f"CAST({value} AS DOUBLE) AS value",
            f"{position} AS position",
        )

    return reduce(
        DataFrame.union, map_concurrently(warehouse.spark, build_chart_points, CHARTS)
    )
