"""The raw station catalog as a typed table.

Lines are read as comma-separated text: a field in double quotes may hold
commas, and two quotes in it stand for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.numbers import parse_double
from isotherm.functions.text import WHITESPACE_CHARS, strip_trailing_whitespace
from isotherm.sources.parted_tables import PartedTables

# The lines' fields in their order.
FIELDS = ("station_id", "wban", "station_name", "country", "state", "call_sign", "lat", "lon", "elev_m", "first_date", "last_date")
CATALOG = (
    "station_id string, wban string, station_name string, country string, state string, call_sign string, "
    "lat double, lon double, elev_m double, first_date date, last_date date, line_no bigint"
)
HEADER_FIELD = "USAF"

_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'


def _value(field: Column) -> Column:
    """A field's text without its quotes and surrounding white space."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.btrim(F.when(field.startswith('"'), inner).otherwise(field), F.lit(WHITESPACE_CHARS))


def _date(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def typed_catalog(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog's stations, one row per id and wban, and the lines that can't be read.

    Of several lines for a station the last one counts, whole.
    """
    # With a comma before it, every field starts with one.
    text = F.concat(F.lit(","), strip_trailing_whitespace("line"))
    named = lines.select("line_no", "line", text.alias("_text")).where(F.coalesce(_value(F.regexp_extract("_text", rf"^,{_FIELD}(?=,|\z)", 1)), F.lit("")) != HEADER_FIELD)
    whole = F.coalesce(F.col("_text").rlike(rf"^(?:,{_FIELD}){{{len(FIELDS)}}}\z"), F.lit(False))
    fields = F.regexp_extract_all("_text", F.lit(f",{_FIELD}"), F.lit(1)).alias("_fields")
    values = named.where(whole).select("line_no", fields).select("line_no", *[_value(F.get("_fields", i)).alias(name) for i, name in enumerate(FIELDS)])
    typed = {c: F.upper(c) for c in ("country", "state")} | {c: parse_double(c) for c in ("lat", "lon", "elev_m")} | {c: _date(F.col(c)) for c in ("first_date", "last_date")}
    last = Window.partitionBy("station_id", "wban").orderBy(F.desc("line_no"))
    stations = values.withColumns(typed).withColumn("_place", F.row_number().over(last)).where("_place = 1")
    return stations.select(*FIELDS, "line_no"), named.where(~whole).select("line_no", "line")


def load_catalog(lines: DataFrame, folder: str) -> DataFrame:
    """Load a whole catalog under ``folder``, in place of the one loaded before, and return its stations."""
    stations, broken = typed_catalog(lines)
    tables = PartedTables(lines.sparkSession, folder)
    tables.replace({name: (rows.withColumn("part", F.lit("all")), ["all"]) for name, rows in (("stations", stations), ("quarantine", broken))})
    return loaded_catalog(lines.sparkSession, folder)


def loaded_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The stations that :func:`load_catalog` keeps under ``folder``."""
    return PartedTables(spark, folder).read("stations", CATALOG)


def quarantined_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog lines that :func:`load_catalog` could not read."""
    return PartedTables(spark, folder).read("quarantine", "line_no bigint, line string")
