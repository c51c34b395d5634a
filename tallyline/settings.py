"""Run configuration and the reporting dates derived from the run date."""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Literal

ONE_DAY = timedelta(days=1)

# A new month's owner snapshot takes effect on the third day of that month.
OWNER_LAG = timedelta(days=2)


@dataclass(frozen=True)
class Settings:
    """Run parameters. Jobs never read the system clock, so any date can be rerun or backfilled.

    Attributes:
        run_date: Logical date of the run. Reports are generated as of that morning.
        platforms: Platforms to report on. Order lines from other platforms are filtered out.
        site_owner_columns: Maps each reported ebay site to its owner column in the catalogue.
            Several sites may share a column.
        excluded_skus: SKUs to exclude because they are not real products.
        strict: Fail on an unparseable number or timestamp instead of converting it to null.
        clearance_miss: How to classify domestic and overseas lines while any clearance batch is active.
            ``"keep"`` preserves the class; ``"null"`` sets it to null, so only the three special classes are reported.
        output_dir: Root directory for output files and tables. If unset, each call writes to a new directory
            under ``spark.checkpoint.dir``, so incremental and streaming jobs start with no state.
        typed_dir: Path to the typed order lines written by ``typed_orders`` or ``ingest_order_files``.
            If set, batch jobs read from it instead of each re-parsing the raw input.
    """

    run_date: date
    platforms: tuple[str, ...] = ("amazon", "ebay", "wish", "shopee")
    site_owner_columns: Mapping[str, str] = field(
        default_factory=lambda: {"UK": "owner_uk", "US": "owner_us"}
    )
    excluded_skus: tuple[str, ...] = ("S3148030710", "TEST1")
    strict: bool = False
    clearance_miss: Literal["keep", "null"] = "keep"
    output_dir: str | None = None
    typed_dir: str | None = None

    def __post_init__(self) -> None:
        for name in ("platforms", "excluded_skus"):
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} must be a sequence of names, not one string")
        if not self.platforms:
            raise ValueError("at least one platform is needed")
        if self.clearance_miss not in ("keep", "null"):
            raise ValueError('clearance_miss must be "keep" or "null"')

    @property
    def selection(self) -> tuple:
        """The settings that filter order lines. Changing them invalidates stored results."""
        return (
            sorted(self.platforms),
            sorted(self.site_owner_columns.items()),
            sorted(self.excluded_skus),
        )

    @property
    def owner_month(self) -> str:
        """The month of the effective owner snapshot, as ``yyyyMM``."""
        return f"{self.run_date - OWNER_LAG:%Y%m}"

    @property
    def prior_cutoff(self) -> date:
        """The exclusive payment date cutoff for the prior month: the run date minus one calendar month and one day."""
        previous_month_end = self.run_date.replace(day=1) - ONE_DAY
        return (
            previous_month_end.replace(
                day=min(self.run_date.day, previous_month_end.day)
            )
            - ONE_DAY
        )

    @property
    def last_day(self) -> date:
        """The last complete day of sales."""
        return self.run_date - ONE_DAY

    @property
    def month_start(self) -> date:
        """The first day of the reporting month. A run on the 1st reports on the month that just ended."""
        return self.last_day.replace(day=1)

    @property
    def month_end(self) -> date:
        """The last day of the reporting month."""
        start = self.month_start
        return start.replace(day=calendar.monthrange(start.year, start.month)[1])

    @property
    def prior_month_start(self) -> date:
        """The first day of the month before the reporting month."""
        return (self.month_start - ONE_DAY).replace(day=1)


# Used when a job is called without settings. Scheduled runs pass their own run date.
DEFAULTS = Settings(run_date=date(2024, 2, 26))
