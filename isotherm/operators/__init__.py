"""DataFrame-to-DataFrame operators of the station climate report."""

from isotherm.operators.aggregate import measure_sums, rollup_sums, weighted_mean
from isotherm.operators.catalog import (
    DEFAULT_COUNTRY,
    duplicate_catalog_stations,
    filter_stations,
    stations_without_readings,
    unmatched_reading_stations,
)
from isotherm.operators.dedup import last_line_not_latest, last_per_station, last_position_per_station
from isotherm.operators.join import join_readings
from isotherm.operators.measures import (
    cast_measures,
    rejected_readings,
    rejection_reason,
    with_month,
    with_year,
)
from isotherm.operators.report import report_lines, sort_report, with_month_name

__all__ = [
    "DEFAULT_COUNTRY",
    "cast_measures",
    "duplicate_catalog_stations",
    "filter_stations",
    "join_readings",
    "last_line_not_latest",
    "last_per_station",
    "last_position_per_station",
    "measure_sums",
    "rejected_readings",
    "rejection_reason",
    "report_lines",
    "rollup_sums",
    "sort_report",
    "stations_without_readings",
    "unmatched_reading_stations",
    "weighted_mean",
    "with_month",
    "with_month_name",
    "with_year",
]
