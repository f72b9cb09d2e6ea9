"""A release: five related tables in one folder.

    categories 1-n foods 1-n food_nutrients n-1 nutrients n-1 nutrient_categories

Ids are unique and non-null. No other constraints are enforced: any other column may be null, a foreign
key may be orphaned, and a food may have multiple measurements for the same nutrient.
"""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from larder.sources.filesystem import Location
from larder.sources.tables import read_table

RELEASE_TABLES = (
    "categories",
    "nutrient_categories",
    "foods",
    "nutrients",
    "food_nutrients",
)
_STATE_FILE = "_build.json"


class IncompleteReleaseError(RuntimeError):
    """Raised when the release build is still running or was interrupted."""


class Release:
    """The five release tables, persisted or not. Each is opened lazily, so a job lists only the files it needs."""

    categories: DataFrame
    nutrient_categories: DataFrame
    foods: DataFrame
    nutrients: DataFrame
    food_nutrients: DataFrame

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Release":
        return cls(tables["foods"].sparkSession, tables.__getitem__)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RELEASE_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def tables(self, names: Iterable[str] = RELEASE_TABLES) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def replace(self, **tables: DataFrame) -> "Release":
        """Return a copy of this release with the given tables replaced."""
        return Release(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )


@dataclass(frozen=True)
class BuildState:
    """Completion status of the latest build in a folder.

    Tables are replaced one at a time, so this flag prevents readers from joining new tables to old ones.
    """

    complete: bool = True

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BuildState":
        """Load the build state. A folder without a state file was written externally and is assumed complete."""
        state_file = Location(spark, folder) / _STATE_FILE
        return cls(state_file.read_json()["complete"]) if state_file.exists() else cls()

    def save(self, spark: SparkSession, folder: str) -> None:
        (Location(spark, folder) / _STATE_FILE).write_json(asdict(self))


def open_release(spark: SparkSession, folder: str) -> Release:
    """Open a stored release for reading. Raise if it is missing or incomplete."""
    Location(spark, folder).require("release")
    if not BuildState.load(spark, folder).complete:
        raise IncompleteReleaseError(f"the build into {folder} has not finished")
    return Release(spark, partial(read_table, spark, folder))
