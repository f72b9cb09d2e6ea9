"""Streaming jobs over the food diary: daily totals, sodium alerts and meal sessions. The release is static."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, to_date, when

from larder.diary.intake import (
    USER_DAY_KEY,
    build_amount_lookup,
    group_by_user_day,
    is_valid_entry,
    build_portion_aggregates,
)
from larder.diary.meals import preaggregate_meal_entries, merge_meals
from larder.diary.trends import DAILY_VALUES
from larder.functions.numbers import round_for_comparison, scale_to_portion
from larder.operators.joins import prepare_lookup_side, skew_join
from larder.operators.ordering import running_sum, sliced_window
from larder.operators.ranking import top_per_group
from larder.operators.sizing import estimate_partition_count
from larder.session import run_concurrently
from larder.sources.release import Release
from larder.sources.scratch import materialize
from larder.streaming.job import StreamJob
from larder.streaming.tables import AppendTable, PartitionedTable, UpsertTable
from larder.vocabulary import ENERGY, MAIN_NUTRIENTS, SODIUM

_ENTRY_SCHEMA = (
    "entry_id bigint, user_id bigint, eaten_at timestamp_ntz, received_at timestamp_ntz, "
    "food_code string, grams double"
)
_DAILY_ENTRY_SCHEMA = (
    "user_id bigint, eaten_on date, entry_id bigint, eaten_at timestamp_ntz"
)


class DailyTotals(StreamJob):
    """Maintains each user's daily totals. Entries delayed by more than ``late_after`` are counted but not summed."""

    def __init__(
        self, release: Release, folder: str, late_after: timedelta = timedelta(hours=48)
    ):
        super().__init__(release.spark, folder)
        nutrients_ddl = ", ".join(f"{column} double" for column in MAIN_NUTRIENTS)
        self.totals = UpsertTable(
            self.folder / "daily_totals",
            f"user_id bigint, eaten_on date, entries bigint, late_entries bigint, {nutrients_ddl}",
            USER_DAY_KEY,
            col("eaten_on"),
        )
        self.set_aside = AppendTable(
            self.folder / "set_aside", f"{_ENTRY_SCHEMA}, reason string"
        )
        self._entries = PartitionedTable(
            self.folder / "entries", _ENTRY_SCHEMA, to_date("received_at")
        )
        self._amounts = build_amount_lookup(release)
        self._late_after = late_after

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = self._entries.append_unseen(batch_id, batch, "entry_id")
        is_late = col("received_at") - col("eaten_at") > self._late_after
        reason = when(~is_valid_entry(), "unusable").when(is_late, "late")
        quarantined = batch.withColumn("reason", reason).dropna(subset="reason")
        entries = _filter_and_add_date(batch).withColumn(
            "grams", when(~is_late, col("grams"))
        )
        enriched = skew_join(entries, self._amounts, ["food_code"], "left")
        batch_totals = group_by_user_day(enriched, batch.count()).agg(
            count_if(~is_late).alias("entries"),
            count_if(is_late).alias("late_entries"),
            *build_portion_aggregates(MAIN_NUTRIENTS),
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.totals.add(batch_id, batch_totals),
                lambda: self.set_aside.append(batch_id, quarantined),
            ],
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class SodiumAlerts(StreamJob):
    """Maintains one alert per user and day, for the first entry whose running sodium total exceeds the limit.

    A late entry can move an alert, or retract it if the amount is negative. Per-entry contributions are therefore
    stored, and running totals are recomputed for the user-days in each batch.
    """

    def __init__(
        self, release: Release, folder: str, limit: float = DAILY_VALUES["sodium"]
    ):
        super().__init__(release.spark, folder)
        day = col("eaten_on")
        self.alerts = UpsertTable(
            self.folder / "alerts",
            f"{_DAILY_ENTRY_SCHEMA}, sodium_so_far double",
            USER_DAY_KEY,
            day,
        )
        self._contributions = PartitionedTable(
            self.folder / "contributions", f"{_DAILY_ENTRY_SCHEMA}, sodium double", day
        )
        self._amounts = build_amount_lookup(release, {"sodium": SODIUM}).dropna(
            subset="sodium"
        )
        self._limit = limit

    def process(self, batch: DataFrame, batch_id: int) -> None:
        enriched = skew_join(_filter_and_add_date(batch), self._amounts, ["food_code"])
        portions = enriched.withColumn(
            "sodium", scale_to_portion(col("sodium"), col("grams"))
        )
        new_entries = self._contributions.append_unseen(
            batch_id, portions, "entry_id", batch.count()
        )
        affected_days = prepare_lookup_side(
            new_entries.select(*USER_DAY_KEY).distinct()
        )

        stored_entries = self._contributions.read_near(batch_id, new_entries)
        entries = new_entries.unionByName(
            skew_join(stored_entries, affected_days, USER_DAY_KEY, "left_semi")
        )
        num_slices = estimate_partition_count(
            self.spark, new_entries.count() + stored_entries.count()
        )
        order_by = ["eaten_at", "entry_id"]
        running_totals = sliced_window(
            entries,
            USER_DAY_KEY,
            order_by,
            num_slices,
            sodium_so_far=running_sum("sodium"),
        )
        over_limit = running_totals.where(
            round_for_comparison(col("sodium_so_far")) > self._limit
        )
        self.alerts.replace(
            batch_id,
            old=self.alerts.read_near(batch_id, new_entries).join(
                affected_days, USER_DAY_KEY, "left_semi"
            ),
            new=top_per_group(over_limit, USER_DAY_KEY, order_by, 1),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class MealSessions(StreamJob):
    """Sessionizes each user's entries into meals, merging new entries with stored meals rather than past entries.

    Meals are split at midnight on write and merged on read, so a batch reads only its own date partitions.
    """

    def __init__(self, release: Release, folder: str):
        super().__init__(release.spark, folder)
        self.meals = UpsertTable(
            self.folder / "meals",
            "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "entries bigint, grams double, energy double",
            ["user_id", "started_at"],
            to_date("started_at"),
        )
        self._amounts = build_amount_lookup(release, {"energy": ENERGY})
        self._entries = PartitionedTable(
            self.folder / "entries", _ENTRY_SCHEMA, to_date("received_at")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = self._entries.append_unseen(
            batch_id, batch.where(is_valid_entry()), "entry_id"
        )
        partial_meals = materialize(
            preaggregate_meal_entries(batch, self._amounts, batch.count())
        )
        stored_meals = self.meals.read_near(batch_id, partial_meals).withColumn(
            "eaten_on", to_date("started_at")
        )
        affected_meals = materialize(
            stored_meals.join(
                _filter_and_add_date(batch).select(*USER_DAY_KEY).distinct(),
                USER_DAY_KEY,
            ).drop("eaten_on")
        )
        self.meals.replace(
            batch_id,
            old=affected_meals,
            new=merge_meals(
                partial_meals.unionByName(affected_meals), cut_at_midnight=True
            ),
        )

    def result(self) -> DataFrame:
        return merge_meals(self.meals.read(), row_count=self.meals.stored_rows())


def _filter_and_add_date(batch: DataFrame) -> DataFrame:
    return batch.where(is_valid_entry()).withColumn("eaten_on", to_date("eaten_at"))
