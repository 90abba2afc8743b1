"""Row validation and quarantine of invalid input.

Parsers never drop rows or fail on malformed data. They assign each row a ``status``: ``ok``, or the
name of its first failed check. The sinks in this module partition rows based on that status.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit import storage
from emberfit.functions.arrays import expand_struct_once
from emberfit.runtime import cached

log = logging.getLogger(__name__)

OK = "ok"

# Statuses for a corrupt frame, which makes the rest of its file unreadable.
TRUNCATED = "truncated"
BAD_LENGTH_CHECKSUM = "bad_length_checksum"
BAD_PAYLOAD_CHECKSUM = "bad_payload_checksum"
FILE_FAULTS = (TRUNCATED, BAD_LENGTH_CHECKSUM, BAD_PAYLOAD_CHECKSUM)

# Values of the ``outcome`` partition column.
ACCEPTED = "accepted"
REJECTED = "rejected"
DAMAGED = "damaged"

REJECTION_COLUMN = "rejection"


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first failed check, or ``ok``. A null result counts as a failure."""
    failures = (
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in checks.items()
    )
    return F.coalesce(*failures, F.lit(OK))


def is_ok() -> Column:
    """Return whether the row's ``status`` is ``ok``."""
    return F.col("status") == OK


def apply_checks(checked: DataFrame, **checks: Column) -> DataFrame:
    """Apply additional checks to rows whose status is still ``ok``."""
    status = F.when(is_ok(), first_failed_check(**checks)).otherwise(F.col("status"))
    return checked.withColumn("status", status)


def mask_columns_by_status(
    checked: DataFrame, parsed_columns: list[str], raw: str | None = None
) -> DataFrame:
    """Null out ``parsed_columns`` on invalid rows and the ``raw`` column on valid rows."""
    columns = {"status": F.col("status")} | {
        name: F.when(is_ok(), F.col(name)) for name in parsed_columns
    }
    if raw:
        columns[raw] = F.when(~is_ok(), F.col(raw))
    masked = expand_struct_once(
        F.struct(*(value.alias(name) for name, value in columns.items()))
    )
    passthrough = [name for name in checked.columns if name not in columns]
    return checked.select(*passthrough, masked).select(checked.columns)


def with_rejection(checked: DataFrame, *columns: str) -> DataFrame:
    """Add ``rejection``: a struct of ``columns`` for invalid rows, and null for valid rows.

    Defaults to all non-array columns, because Spark is very slow to transfer arrays to Python when
    they are null in many consecutive rows.
    """
    columns = columns or [
        name for name, dtype in checked.dtypes if not dtype.startswith("array")
    ]
    return checked.withColumn(REJECTION_COLUMN, F.when(~is_ok(), F.struct(*columns)))


def with_outcome(checked: DataFrame) -> DataFrame:
    """Add the ``outcome`` partition column, derived from ``status``."""
    outcome = F.when(is_ok(), ACCEPTED).when(
        F.col("status").isin(*FILE_FAULTS), DAMAGED
    )
    return checked.withColumn("outcome", outcome.otherwise(REJECTED))


@dataclass(frozen=True)
class ValidatedTable:
    """Stored rows with their validation status, partitioned by ``outcome``."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self._having(ACCEPTED).drop("status")

    @property
    def rejected(self) -> DataFrame:
        return self._having(REJECTED)

    @property
    def readable(self) -> DataFrame:
        """Both accepted and rejected rows."""
        return self._having(ACCEPTED, REJECTED)

    @property
    def damaged(self) -> DataFrame:
        """One row per corrupt file, identifying its first unreadable frame."""
        return self._having(DAMAGED)

    def _having(self, *outcomes: str) -> DataFrame:
        return self.rows.filter(F.col("outcome").isin(*outcomes)).drop("outcome")


def write_with_quarantine(
    checked: DataFrame, folder: str, options: dict | None = None
) -> ValidatedTable:
    """Write valid and quarantined rows in one pass. ``folder`` must not already exist."""
    spark = checked.sparkSession
    folder = storage.resolve_uri(spark, folder)
    rows = with_outcome(checked)
    rows.write.options(**(options or {})).partitionBy("outcome").parquet(folder)
    written = storage.list_folder(folder)
    location = storage.get_published_location(folder)
    for outcome, level in {REJECTED: logging.INFO, DAMAGED: logging.WARNING}.items():
        if f"outcome={outcome}" in written:
            log.log(
                level, "%s input is listed in %s/outcome=%s", outcome, location, outcome
            )
    return ValidatedTable(spark.read.schema(rows.schema).parquet(folder))


@contextmanager
def quarantined(checked: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Write invalid rows to ``folder`` and yield valid rows, caching to avoid parsing twice."""
    with cached(checked):
        write_with_quarantine(checked.filter(~is_ok()), folder)
        yield checked.filter(is_ok()).drop("status")
