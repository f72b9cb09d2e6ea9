"""Streaming compliance checks for scanned package labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.catalog.amounts import get_code_amounts_long
from larder.changes.corrections import PAIR_KEY
from larder.operators.joins import filter_by_keys
from larder.quality.package_labels import (
    WEEKLY_KEYS,
    WEEKLY_COUNTS,
    weekly_counts,
    with_failure_rate,
)
from larder.sources.release import Release
from larder.sources.tables import write_table
from larder.streaming.job import StreamJob
from larder.streaming.tables import UpsertTable


class LabelCompliance(StreamJob):
    """Maintains counts, per maker and week, of labels that deviate from the values in a static release."""

    def __init__(self, release: Release, folder: str):
        super().__init__(release.spark, folder)
        counts_ddl = ", ".join(f"{column} bigint" for column in WEEKLY_COUNTS)
        schema = f"maker string, week_start date, {counts_ddl}"
        self.weeks = UpsertTable(
            self.folder / "weekly_compliance", schema, WEEKLY_KEYS, col("week_start")
        )
        self._amounts = write_table(
            get_code_amounts_long(release), None, "amounts", cluster_by=PAIR_KEY
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the weekly counts. The release may be far larger than a batch, so read only the batch's foods."""
        amounts = filter_by_keys(
            self._amounts, batch.select(col("food_code").alias("code"))
        )
        self.weeks.add(batch_id, weekly_counts(batch, amounts))

    def result(self) -> DataFrame:
        return with_failure_rate(self.weeks.read())
