"""Dengue case reports: load, clean, quarantine.

Reports arrive as text: dates as ``yyyy-mm-dd``, counts as free text, and
district names in many spellings.  Cleaning is a single pass of native
expressions plus one de-duplication on ``report_id``.  Files of users may
write dates in another style, which all dates of a file choose together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DATE_STYLES, date_in_style, vote_date_styles
from ..functions.text import normalize_name
from .observations import read_table

CASE_COLUMNS = ["report_id", "facility_id", "source_date", "region_name", "region_name_key",
                "dengue_cases"]

_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_iso_date(text: Column) -> Column:
    """A valid calendar date written ``yyyy-mm-dd``; NULL for anything else."""
    return date_in_style(text, "iso")


def parse_count(text: Column) -> Column:
    """Case count text as a number: ``' 2 '`` is 2, ``'1.0'`` is 1; other text is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"case table lacks column(s) {missing}; found {df.columns}")


def clean_reports(raw: DataFrame, date_col: str = "date", cases_col: str = "dengue_cases",
                  region_col: str | None = "district",
                  parse_date: Callable[[Column], Column] = parse_iso_date) -> tuple[DataFrame, DataFrame]:
    """Cleaned cases and quarantined rows.

    One cleaned row per distinct ``report_id`` with a present, valid date.
    Rows whose date is present but malformed go to quarantine with a reason;
    rows with no date are left out.
    """
    needed = [date_col, cases_col] + ([region_col] if region_col else [])
    require_columns(raw, needed)
    # Rows sharing a report_id are copies, so distinct rows over the columns
    # used here are one per report; grouping on all of them keeps every
    # aggregation buffer empty (a hash aggregate with map-side reduction).
    return parse_reports(raw.select("report_id", "facility_id", *needed).distinct(), date_col, cases_col, region_col,
                         parse_date)


def parse_reports(df: DataFrame, date_col: str = "date", cases_col: str = "dengue_cases",
                  region_col: str | None = "district",
                  parse_date: Callable[[Column], Column] = parse_iso_date,
                  copies_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned and quarantined rows of reports that hold no copies.

    Reports that may hold copies name the columns that copies share in
    ``copies_by``; of such rows the first counts, whether its date is valid
    or not.
    """
    parsed = parse_date(F.col(date_col))
    region = F.col(region_col) if region_col else F.lit(None).cast("string")
    df = df.select(
        "report_id", "facility_id", F.col(date_col).alias("_date_text"),
        parsed.alias("source_date"), region.alias("region_name"),
        normalize_name(region).alias("region_name_key"),
        parse_count(F.col(cases_col)).alias("dengue_cases"))
    if copies_by:
        # After parsing, so that dates and numbers are shuffled instead of their longer texts.
        df = df.dropDuplicates(copies_by)
    clean = df.where(F.col("source_date").isNotNull()).select(*CASE_COLUMNS)
    quarantine = (df.where(F.col("_date_text").isNotNull() & F.col("source_date").isNull())
                    .select("report_id", "facility_id", F.col("_date_text").alias("date"),
                            "region_name", F.lit("malformed date").alias("reason")))
    return clean, quarantine


def load_reports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean_reports(read_table(spark, data_dir, "dengue_reports"))


@dataclass(frozen=True)
class CaseFile:
    """A user's case file and the names of its columns; without a region column it counts for all regions."""
    path: str
    date_column: str = "date"
    cases_column: str = "dengue_cases"
    region_column: str | None = None


def read_case_csv(spark: SparkSession, path: str, date_col: str = "date",
                  cases_col: str = "dengue_cases", region_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """A user's case file (CSV with a header), read as text and cleaned.

    Files carry no ``report_id``; one is made from the file position.  The
    date style is the one in which most dates of the file are valid; a file
    whose style stays open is an error.
    """
    raw = spark.read.option("header", True).csv(path)
    raw = raw.withColumn("report_id", F.monotonically_increasing_id()).withColumn(
        "facility_id", F.lit(None).cast("bigint"))
    require_columns(raw, [date_col])
    found = vote_date_styles(raw, [], date_col).first()
    if found["status"] != "loaded" and found["row_count"]:
        raise ValueError(f"the dates in {date_col!r} of {path} are {found['status']}; expected one of {list(DATE_STYLES)}")
    return clean_reports(raw, date_col, cases_col, region_col,
                         lambda text: date_in_style(text, found["date_style"] or "iso"))


def load_uploads(reports: DataFrame, upload: list[str],
                 store: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Case reports of many uploads, each with a date style of its own.

    ``upload`` names the columns that tell uploads apart; ``reports`` holds
    no copies.  Returns the uploads with their status, style, and loaded
    rows and cases; the loaded rows with ``source_date``; and all rows that
    were not loaded, with the reason.  All three are read from the rows
    joined with their upload's style; ``store`` may write these rows and
    return the written table, so that the join runs once and not three times.
    """
    styles = vote_date_styles(reports, upload, "date")
    parsed = F.coalesce(*[F.when(F.col("date_style") == s, date_in_style(F.col("date"), s)) for s in DATE_STYLES])
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in upload]
    rows = reports.alias("r").join(styles.alias("s"), same).select("r.*", "s.status", "s.date_style").select(
        "*", parsed.alias("source_date"), parse_count(F.col("dengue_cases")).alias("_cases"))
    if store:
        rows = store(rows)
    reason = (F.when(F.col("status") != "loaded", F.concat("status", F.lit(" upload")))
              .when(F.col("date").isNull(), "missing date").otherwise("unreadable date"))
    loaded = F.col("source_date").isNotNull()
    uploads = rows.groupBy(*upload, "status", "date_style").agg(
        F.count("*").alias("row_count"), F.count("source_date").alias("loaded_count"),
        F.coalesce(F.sum(F.when(loaded, F.col("_cases"))), F.lit(0.0)).alias("dengue_cases"))
    kept = rows.where(loaded).select(*reports.columns, "source_date")
    return uploads, kept, rows.where(~loaded).select(*reports.columns, reason.alias("reason"))
