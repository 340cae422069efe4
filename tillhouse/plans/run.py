"""Run the pipeline end to end: extract, bronze, silver and gold, in that order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.bronze import BronzeLoadResult, load_bronze
from tillhouse.plans.extract import Extract, extract
from tillhouse.plans.gold import load_gold, read_star
from tillhouse.plans.silver import load_silver
from tillhouse.schemas import BUSINESS_COLUMNS, INT, LONG, schema_of
from tillhouse.session import scratch_folder, create_small_df
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

# Source cutoff time for each run of ``source_to_star_runs``; None reads the entire source.
RUN_TIMES = (datetime(2025, 7, 1, tzinfo=UTC), datetime(2025, 8, 17, tzinfo=UTC), None)


@dataclass
class RunReport:
    """Per-stage results of a pipeline run. A stage's result is None if it did not finish."""

    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    extract: Extract | None = None
    bronze: BronzeLoadResult | None = None
    silver: tuple[int, ...] | None = None
    gold: tuple[int, ...] | None = None
    error: Exception | None = None

    @property
    def failed_stage(self) -> str | None:
        stages = ("extract", "bronze", "silver", "gold")
        return next((stage for stage in stages if getattr(self, stage) is None), None)

    def summary(self) -> str:
        """Return a one-line summary for logs and notifications."""
        prefix = f"Load of {self.started_at:%Y-%m-%d %H:%M:%S} UTC"
        if self.failed_stage:
            return f"{prefix} failed in {self.failed_stage}: {self.error}"
        return (
            f"{prefix} succeeded: {self.extract.rows_landed} rows extracted, "
            f"{len(self.bronze.loaded)} files loaded, {len(self.bronze.failed)} files pending, "
            f"{len(self.silver)} batches cleansed, {len(self.gold)} batches added to the star"
        )


def run_load(
    store: Store,
    source: DataFrame,
    quarantine: bool = False,
    notify: Callable[[RunReport], None] | None = None,
) -> RunReport:
    """Bring every layer up to date with ``source``.

    Each stage reads its progress from the store, so call this again to resume an interrupted run.
    A stage failure aborts the run and is re-raised. The report is always logged and passed to
    ``notify``; an error in ``notify`` does not affect the outcome.
    """
    report = RunReport()
    try:
        report.extract = extract(store, source)
        report.bronze = load_bronze(store)
        report.silver = load_silver(store, quarantine=quarantine)
        report.gold = load_gold(store)
    except Exception as error:
        report.error = error
        raise
    finally:
        _send_notification(report, notify)
    return report


def _send_notification(
    report: RunReport, notify: Callable[[RunReport], None] | None
) -> None:
    log.log(
        logging.ERROR if report.failed_stage else logging.INFO, "%s", report.summary()
    )
    if notify:
        try:
            notify(report)
        except Exception:
            log.exception("The outcome of the load could not be sent.")


def source_to_star_runs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime | None] = RUN_TIMES
) -> DataFrame:
    """Run the pipeline for each cutoff time; return the gold rows with the run that loaded each."""
    root = scratch_folder(spark, "store")
    dataset = Dataset(spark, data_dir)
    batch_runs = [
        (batch_id, run_no)
        for run_no, cutoff in enumerate(run_times, start=1)
        for batch_id in run_load(Store(spark, root), dataset.source(before=cutoff)).gold
    ]
    runs = create_small_df(spark, batch_runs, schema_of(batch_id=LONG, run_no=INT))
    return (
        read_star(Store(spark, root))
        .join(runs, "batch_id")
        .select(*BUSINESS_COLUMNS, "run_no")
    )
