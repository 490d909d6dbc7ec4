"""The batch cleaning job: raw table in, cleaned table out, with its report.

The cleaned rows lie in blocks of trip numbers, sorted by trip_id.  A new table takes
the old one's place in one step, when at least one row survived; otherwise the previous
output stays as it was and the report says that every row was filtered out.  The same
job brings newly landed rows into a table that exists, reading only what they touch.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.codec import utc_instant
from fareway.operators import cleaning, keying, reports
from fareway.plans.raw_trips import RAW_TABLE
from fareway.rules import DEFAULT_RULES, CleaningRules
from fareway.schema import DROPOFF_TEXT, PICKUP_TEXT, RAW_SCHEMA
from fareway.session import fresh_dir
from fareway.sources.tables import scan_parquet, table_path
from fareway.sources.versions import Version, latest, merge_blocks, read_version, switch, trip_block, write_blocks

log = logging.getLogger(__name__)

ARCHIVE_TABLE = "trip_archive"
# The two tables kept together: the raw row that counts for each trip, and the cleaned trips.
FIRST, CLEANED = "first", "cleaned"


@dataclass(frozen=True)
class CleaningReport:
    funnel: list[tuple[int, str, int]]
    original_rows: int
    cleaned_rows: int
    written: bool

    @property
    def removed_rows(self) -> int:
        return self.original_rows - self.cleaned_rows

    @property
    def removal_pct(self) -> float | None:
        if self.cleaned_rows == 0 or self.original_rows == 0:
            return None
        percent = Decimal(100 * self.removed_rows) / self.original_rows
        return float(percent.quantize(Decimal("0.01"), ROUND_HALF_UP))


def run_cleaning(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    now: _dt.datetime | None = None,
) -> CleaningReport:
    """Clean the raw table at `raw_path` into `out_path`; log and return the report.

    The new table replaces the old one only after it is written, and only if some row
    survives; otherwise the old one stays.
    """
    return bring_in(cleaning.drop_wire_columns(scan_parquet(spark, raw_path)), out_path, Version(), rules, now)


def bring_in(
    raw: DataFrame,
    out_path: str,
    version: Version,
    rules: CleaningRules = DEFAULT_RULES,
    now: _dt.datetime | None = None,
    facts: dict | None = None,
    pick: Callable[[DataFrame], DataFrame] = cleaning.dedupe_by_key,
) -> CleaningReport:
    """Clean the rows of `raw` together with those that `version` of the table was made from.

    Beside the cleaned trips the table keeps the raw row that counts for each trip.  Raw
    rows are deduplicated once, into those blocks; the rules then read only the blocks
    that changed.  Whether the time and payment rules apply depends on all trips: that is
    known from running counts, and only when it turns are all blocks cleaned again.
    `facts` are kept with the new version.
    """
    spark = raw.sparkSession
    came = raw.agg(F.count(F.lit(1)).alias("input"), F.count("trip_id").alias("key_not_null")).first().asDict()
    changed = merge_blocks(version, raw, out_path, pick, trip_block(), "trip_id", FIRST)
    first = Version({FIRST: version.blocks(FIRST) | changed})

    def count(state: Version) -> Counter[str]:
        touched = read_version(spark, state, raw.schema, FIRST, changed)
        return Counter(cleaning.rule_totals(touched, rules).first().asDict())

    totals = Counter(version.facts.get("totals", {}))
    totals.update(came)
    totals.update(count(first))
    if version.blocks(FIRST):
        totals.subtract(count(version))
    counts = dict(totals) | cleaning.settle_rules(spark.createDataFrame([dict(totals)])).first().asDict()
    conditions = [counts["time_rules"], counts["payment_rule"]]

    funnel = [(step, stage, int(counts[stage])) for step, stage in cleaning.FUNNEL_STAGES]
    survivors = funnel[-1][2]
    report = CleaningReport(funnel, funnel[0][2], survivors, written=survivors > 0 or bool(version.tables))
    for _, stage, rows in funnel:
        log.info("%s: %d rows left", stage, rows)
    if not report.written:
        log.warning("no row passed every rule; %s stays as it was", out_path)
        return report
    again = changed if version.facts.get("conditions") == conditions else first.blocks(FIRST)
    settled = read_version(spark, first, raw.schema, FIRST, again)
    cleaned = cleaning.finish_cleaned(cleaning.evaluate_rules(settled, rules, tuple(map(F.lit, conditions))), rules, now)
    kept = {block: folder for block, folder in version.blocks(CLEANED).items() if block not in again}
    written = write_blocks(cleaned, out_path, trip_block(), "trip_id", gathered=True) if again else {}
    known = {"totals": dict(totals), "conditions": conditions}
    switch(spark, out_path, Version({**first.tables, CLEANED: kept | written}, known | (facts or {})))
    log.info("removed %d of %d rows (%s%%)", report.removed_rows, report.original_rows, report.removal_pct)
    return report


def read_cleaned(spark: SparkSession, out_path: str) -> DataFrame:
    """The cleaned table at `out_path` as the last finished job left it."""
    folders = latest(spark, out_path).blocks(CLEANED)
    return scan_parquet(spark, *folders.values()) if folders else cleaning.clean_trips(spark.createDataFrame([], RAW_SCHEMA))


def cleaned_table(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Run the cleaning job into a new table and read it back; empty if no row survived."""
    if run_cleaning(spark, raw_path, out_path).written:
        return read_cleaned(spark, out_path)
    return cleaning.clean_trips(scan_parquet(spark, raw_path)).limit(0)


def clean_landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job over the raw table that the stream landed; the table it wrote."""
    return cleaned_table(spark, table_path(data_dir, RAW_TABLE), f"{fresh_dir(spark, 'clean')}/cleaned")


def archive_rows(spark: SparkSession, archive_path: str) -> DataFrame:
    """A monthly file in the raw table's layout, as far as it has the columns.

    Trips are numbered by file position, so repeated rows are trips of their own.
    The file's zoneless times are UTC, whatever the session's zone is.
    """
    numbered = keying.number_source(spark, archive_path)
    times = {"pickup_ts": PICKUP_TEXT, "dropoff_ts": DROPOFF_TEXT}
    return numbered.withColumns({new: utc_instant(F.col(old)) for new, old in times.items()}).drop(*times.values())


def clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """An older monthly file cleaned into a table of its own, without the ingest gate.

    Columns that such a file lacks stay absent: a missing charge adds nothing to the
    total, and without payment types their rule is skipped.  Numbers are unique, so
    there are no duplicates to remove.
    """
    rows = archive_rows(spark, table_path(data_dir, ARCHIVE_TABLE))
    out_path = f"{fresh_dir(spark, 'clean-archive')}/cleaned"
    if bring_in(rows, out_path, Version(), pick=lambda trips: trips).written:
        return read_cleaned(spark, out_path)
    return cleaning.finish_cleaned(cleaning.evaluate_rules(rows)).limit(0)


def quality_report(spark: SparkSession, cleaned_path: str):
    """Quality distribution and descriptive metrics of a written cleaned table."""
    cleaned = read_cleaned(spark, cleaned_path)
    return reports.quality_distribution(cleaned), reports.describe_metrics(cleaned)
