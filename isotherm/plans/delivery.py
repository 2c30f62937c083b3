"""A raw readings delivery before it is used: is it complete, what would fail, and what can be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import MONTH_TEXTS, month_of
from isotherm.functions.numbers import parse_double
from isotherm.functions.text import whitespace_tokens
from isotherm.operators.catalog import filter_stations
from isotherm.operators.measures import rejection_reason
from isotherm.operators.numbering import number_rows
from isotherm.plans.checks import SALTS
from isotherm.session import kept
from isotherm.sources.parted_tables import PartedTables
from isotherm.sources.reading_lines import READING_FIELDS, drop_header_lines, reading_line_error


def delivery_completeness(notes: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Announced against received lines and bytes per readings file.

    An announced figure is the sum over the file's notes, unknown if any note lacks it.
    """
    whole = lambda c: F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
    announced = notes.groupBy("file_rank").agg(whole("n_lines").alias("announced_lines"), whole("n_bytes").alias("announced_bytes"))
    received = lines.groupBy("file_rank").agg(
        F.count(F.lit(1)).alias("received_lines"), F.sum(F.octet_length("line").cast("bigint") + 1).alias("received_bytes")
    )
    lines_equal = F.col("announced_lines") == F.col("received_lines")
    bytes_equal = F.col("announced_bytes") == F.col("received_bytes")
    both = announced.join(received, "file_rank", "full_outer").na.fill(0, ["received_lines", "received_bytes"])
    # Three-valued logic gives the verdict: any difference is false, anything unknown otherwise is null.
    return both.join(files.select("file_rank", "registered"), "file_rank", "left").select(
        "file_rank", "registered", "announced_lines", "received_lines", "announced_bytes", "received_bytes",
        (lines_equal & bytes_equal).alias("complete"),
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, and ``layout`` for what breaks the layout."""
    tokens = drop_header_lines(lines).withColumn("_tokens", whitespace_tokens("line", len(READING_FIELDS) + 1))
    fields = [F.get("_tokens", i).alias(name) for i, name in enumerate(READING_FIELDS)]
    return tokens.select("file_rank", "line_no", "line", *fields, reading_line_error("line").alias("layout"))


def _bad_month():
    return F.when(~month_of("date_raw").isin(*MONTH_TEXTS), F.lit("bad_month"))


def delivery_preflight(lines: DataFrame, stations: DataFrame, country: str = "US") -> DataFrame:
    """Lines of a delivery that would stop a report or be thrown away, and what each does to either report.

    The keep-last report only looks at a station's last line, so a bad
    measure or month on an earlier line has no effect there.
    """
    split = _split_lines(lines)
    usable = filter_stations(stations, country).select("station_id").distinct()
    broken = split.where(F.col("layout").isNotNull()).select("file_rank", "line_no", "line", F.col("layout").alias("reason"), F.lit(True).alias("last"))
    whole = split.where(F.col("layout").isNull())
    suspects = whole.withColumn("reason", F.coalesce(rejection_reason(), _bad_month())).where(F.col("reason").isNotNull())
    per_file = whole.groupBy("station_id", "file_rank").agg(F.max("line_no").alias("line_no"))
    final = per_file.groupBy("station_id").agg(F.max("file_rank").alias("last_file"), F.max_by("line_no", "file_rank").alias("last_line"))
    is_last = (F.col("file_rank") == F.col("last_file")) & (F.col("line_no") == F.col("last_line"))
    # A station's last line is repeated, so that its suspects spread over as many tasks.
    final = final.join(usable, "station_id", "left_semi").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = suspects.withColumn("_salt", F.pmod(F.hash("file_rank", "line_no"), F.lit(SALTS)))
    bad = dealt.join(final, ["station_id", "_salt"]).select("file_rank", "line_no", "line", "reason", is_last.alias("last"))
    effect = F.when(F.col("reason").isin("bad_temp", "bad_count"), F.lit("reject")).otherwise(F.lit("fail"))
    return broken.unionByName(bad).select(
        "file_rank", "line_no", "line", "reason", effect.alias("effect_all"), F.when(F.col("last"), effect).otherwise(F.lit("none")).alias("effect_last")
    )


LOADED = "station_id string, date_raw string, wban string, temp double, obs_count double, file_rank int, line_no bigint"
QUARANTINED = "file_rank int, line_no bigint, line string, reason string"


def _period() -> Column:
    """The part of the readings table that a date belongs to."""
    return F.when(F.col("date_raw").rlike("^[0-9]{6}"), F.substring("date_raw", 1, 6)).otherwise("other")


def _last(rows: DataFrame, *keys: str) -> DataFrame:
    """The last row in input order for each of ``keys``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("file_rank"), F.desc("line_no"))
    return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def load_readings(lines: DataFrame, folder: str) -> DataFrame:
    """Load the files in ``lines`` into the typed readings table under ``folder`` and return the whole table.

    The table has one reading per station and date: of all good lines of all
    files loaded so far, the last in input order.  Lines that can't be read
    are set aside with the reason (:func:`quarantined_lines`).  A file that
    comes again replaces what it gave before, so loading a delivery twice
    changes nothing, and a corrected file leaves what one load of all present
    lines would give.  Readings and quarantine change together or, after a
    stop, not at all.

    Each file's own last readings are kept beside the ones in use, since they
    count again when another file takes its correction back.  Only months
    that the delivery touches, before or now, are written anew.
    """
    tables = PartedTables(lines.sparkSession, folder)
    reason = F.coalesce("layout", _bad_month(), rejection_reason()).alias("reason")
    read = _split_lines(lines).select(
        "station_id", "date_raw", "wban", parse_double("temp_raw").alias("temp"), parse_double("count_raw").alias("obs_count"), "file_rank", "line_no", "line", reason
    )
    read = kept(read.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))
    columns = [c.split()[0] for c in LOADED.split(", ")]
    good = kept(_last(read.where("reason is null").select(*columns, _period().alias("part")), "station_id", "date_raw", "file_rank"))
    # One short row per file and per month.
    files = [r["file_rank"] for r in lines.select("file_rank").distinct().collect()]
    earlier = tables.read("readings", LOADED + ", in_use boolean").withColumn("part", _period())
    parts = good.select("part").union(earlier.where(F.col("file_rank").isin(files)).select("part")).distinct()
    touched = [r["part"] for r in parts.collect()]
    others = tables.read("readings", LOADED + ", in_use boolean", touched).where(~F.col("file_rank").isin(files))
    order = Window.partitionBy("station_id", "date_raw").orderBy(F.desc("file_rank"))
    merged = others.select(*columns, _period().alias("part")).unionByName(good).withColumn("in_use", F.row_number().over(order) == 1)
    bad = read.where("reason is not null").select("file_rank", "line_no", "line", "reason", F.col("file_rank").cast("string").alias("part"))
    tables.replace({"readings": (merged, touched), "quarantine": (bad, [str(f) for f in files])})
    return loaded_readings(lines.sparkSession, folder)


def loaded_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed readings table that :func:`load_readings` keeps under ``folder``."""
    return PartedTables(spark, folder).read("readings", LOADED + ", in_use boolean").where("in_use").drop("in_use")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that :func:`load_readings` could not read, each once, with the reason."""
    return PartedTables(spark, folder).read("quarantine", QUARANTINED)


def export_numbered(readings: DataFrame, folder: str) -> DataFrame:
    """Write ``readings`` to ``folder`` as one series by station, date and input order, numbered from 1 in ``seq``.

    Each file holds a range of ``seq``, in the order of the files' names.
    Rows at the same place of the same file are copies; one of them stays.
    """
    series = number_rows(readings.dropDuplicates(["file_rank", "line_pos"]), "station_id", "date_raw", "file_rank", "line_pos")
    series.write.mode("errorifexists").parquet(folder)
    return readings.sparkSession.read.schema(series.schema).parquet(folder)
