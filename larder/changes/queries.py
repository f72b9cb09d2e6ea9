"""Change jobs over the release, ``feed_records`` and ``value_changes`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.changes import corrections, diff, impact
from larder.feed import normalize
from larder.sources.derived import fingerprint
from larder.sources.release import open_release
from larder.sources.scratch import scratch_path
from larder.sources.tables import read_table, write_table

_MEASUREMENT_TABLES = ("foods", "nutrients", "food_nutrients")


def apply_value_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all corrections into the release's measurements. Writes ``current_values`` and ``invalid_changes``.

    The measurements are written in full once per release. Later runs rewrite only buckets whose corrections changed.
    """
    output_dir = output_dir or scratch_path(spark, "corrections")
    changes = _read_value_changes(spark, data_dir)
    write_table(corrections.invalid_changes(changes), output_dir, "invalid_changes")
    base_values = corrections.get_release_values(open_release(spark, data_dir))
    base_fingerprint = fingerprint(spark, data_dir, *_MEASUREMENT_TABLES)
    table = corrections.current_values(spark, output_dir)
    table.update(
        base_values,
        base_fingerprint,
        changes.where(corrections.fault().isNull()),
        corrections.apply_changes,
    )
    return table.read()


def value_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every version of each corrected measurement, with its validity period. Writes ``value_history``."""
    base_values = corrections.get_release_values(open_release(spark, data_dir))
    return write_table(
        corrections.build_version_history(
            base_values, _read_value_changes(spark, data_dir)
        ),
        output_dir,
        "value_history",
    )


def diff_release_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the measurements that the feed adds, removes or changes. Writes ``value_differences``."""
    old = corrections.get_release_values(open_release(spark, data_dir))
    new = corrections.get_max_value_per_pair(
        normalize.measurements(read_table(spark, data_dir, "feed_records"))
    )
    return write_table(diff.diff_values(old, new), output_dir, "value_differences")


def diff_published_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_dir: str | None = None,
) -> DataFrame:
    """Return the measurements that differ from an older release. Writes ``release_differences``.

    The older release is read from ``old_dir`` if given, otherwise from the ``previous_*`` tables in ``data_dir``.
    """
    new = open_release(spark, data_dir)
    if old_dir:
        old = open_release(spark, old_dir)
    else:
        old = new.replace(
            **{
                name: read_table(spark, data_dir, f"previous_{name}")
                for name in _MEASUREMENT_TABLES
            }
        )
    differences = diff.diff_values(
        corrections.get_release_values(old), corrections.get_release_values(new)
    )
    return write_table(differences, output_dir, "release_differences")


def diff_release_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored id, feed id and changed attributes for each food code. Writes ``food_id_map``."""
    old = diff.normalize_foods_for_diff(open_release(spark, data_dir))
    new = normalize.assign_food_ids(read_table(spark, data_dir, "feed_records"))
    return write_table(diff.diff_foods(old, new), output_dir, "food_id_map")


def intake_energy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily energy using the value in effect when each food was eaten."""
    log = read_table(spark, data_dir, "intake_log")
    return impact.compute_point_in_time_energy(
        open_release(spark, data_dir), log, _read_value_changes(spark, data_dir)
    )


def recipe_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes affected by corrections, with their old and new energy totals."""
    recipe_lines = read_table(spark, data_dir, "recipe_items")
    return impact.find_affected_recipes(
        open_release(spark, data_dir),
        recipe_lines,
        _read_value_changes(spark, data_dir),
    )


def _read_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_changes")
