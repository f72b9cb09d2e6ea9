"""The monthly job: build a release, validate it, and publish it only if validation passes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.plans.build import BuildReport, build
from larder.plans.publish import ReleaseShelf
from larder.quality.validation import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    Validation,
    validate_stored,
)
from larder.sources.feeds import Feed

REPORT_FILE = "report.json"
SUMMARY_FILE = "summary.md"
REJECTED_FOLDER = "rejected"


@dataclass(frozen=True)
class MonthlyRun:
    """Result of a monthly run. ``folder`` contains its tables, report and summary, whether published or not."""

    version: str
    folder: str
    report: BuildReport
    validation: Validation

    @property
    def published(self) -> bool:
        return self.validation.passed

    def summary(self) -> str:
        """Return a short Markdown summary for a job log or release note."""
        counts = self.report.counts
        lines = [
            f"# Release {self.version}: {'published' if self.published else 'rejected'}",
            "",
            f"- Feed records: {counts['total_records']}",
            f"- Foods: {counts['foods']}",
            f"- Nutrients: {counts['nutrients']}",
            f"- Categories: {counts['categories']}",
            f"- Search indexes: {'written' if self.report.fts_enabled else 'missing'}",
            *(f"- Warning: {warning}" for warning in self.report.warnings),
            *(f"- Failed: {failure}" for failure in self.validation.failures),
        ]
        return "\n".join(lines) + "\n"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        status_columns = {
            "version": lit(self.version),
            "published": lit(self.published),
        }
        return self.validation.to_frame(spark).withColumns(status_columns)


def run_monthly(
    feed: Feed,
    releases_dir: str,
    run_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> MonthlyRun:
    """Build a release from a feed, and publish it under a dated version if it passes every check.

    A failed check is reported in the result rather than raised. The build is then quarantined under ``rejected/``,
    where it is hidden from readers but available to the data quality jobs. Earlier releases are never modified.
    """
    spark = feed.records.sparkSession
    store = ReleaseShelf(spark, releases_dir)
    rejected_store = ReleaseShelf(spark, store.path(REJECTED_FOLDER))
    with store.staging() as staging_dir:
        report = build(feed, staging_dir.path, (staging_dir / REPORT_FILE).path)
        validation = validate_stored(
            spark, staging_dir.path, thresholds, require_indexes=True
        )
        version = store.next_version(run_date)
        target_dir = (
            store.root / version
            if validation.passed
            else rejected_store.root / rejected_store.next_version(run_date)
        )
        run = MonthlyRun(version, target_dir.path, report, validation)
        (staging_dir / SUMMARY_FILE).write_text([run.summary()])
        if run.published:
            store.publish(staging_dir, version)
        else:
            rejected_store.root.make_folder()
            staging_dir.rename(target_dir)
    return run
