"""Tests that corrected and updated releases are complete and usable by all readers."""

from pyspark.sql.functions import col

from larder.catalog.browse import denormalize_measurements
from larder.changes.corrections import apply_changes_to_facts
from larder.changes.delta import compute_table_delta
from larder.feed.normalize import normalize
from larder.plans.queries import publish_corrected_release, update_release_from_feed
from larder.quality.validation import validate_stored
from larder.sources.lookups import look_up
from larder.sources.release import open_release
from larder.sources.tables import read_table
from tests.comparison import assert_same_rows


def test_corrected_release_returns_corrected_values(spark, awkward_dir, tmp_path):
    publish_corrected_release(spark, awkward_dir, str(tmp_path))
    release_dir = f"{tmp_path}/v20250701"
    corrected = open_release(spark, release_dir)
    assert (
        validate_stored(spark, release_dir, require_indexes=True).storage_faults == []
    )
    assert spark.read.parquet(f"{release_dir}/validation.parquet").count() == 14

    changed_id = (
        compute_table_delta(
            open_release(spark, awkward_dir).food_nutrients, corrected.food_nutrients
        )
        .first()
        .food_id
    )
    facts_df = corrected.food_nutrients
    lookup_df = look_up(spark, release_dir, "food_nutrients", "food_id", changed_id)
    assert_same_rows(lookup_df, facts_df.where(facts_df.food_id == changed_id))
    assert_same_rows(
        apply_changes_to_facts(
            corrected, read_table(spark, awkward_dir, "value_changes")
        ),
        facts_df,
    )
    reasons = {
        row.reason
        for row in spark.read.parquet(
            f"{release_dir}/unapplied_changes.parquet"
        ).collect()
    }
    assert "op is neither upsert nor delete" in reasons and any(
        reason.startswith("no ") for reason in reasons
    )


def test_updated_release_matches_full_rebuild_and_preserves_ids(
    spark, as_if_large, awkward_dir, tmp_path
):
    counts = update_release_from_feed(spark, awkward_dir, str(tmp_path)).collect()
    original = open_release(spark, awkward_dir)
    updated = open_release(spark, f"{tmp_path}/v20250601")
    rebuilt = normalize(read_table(spark, awkward_dir, "feed_records"))
    assert_same_rows(
        *(
            denormalize_measurements(release).drop("food_id", "nutrient_id")
            for release in (updated, rebuilt)
        )
    )
    for row in counts:
        assert row.row_count == rebuilt.table(row.table_name).count()
        assert (
            row.unchanged + row.updated + row.deleted
            == original.table(row.table_name).count()
        )

    matched_rows = updated.foods.join(
        original.foods.select("id", col("code").alias("stored_code")), "id"
    ).collect()
    assert matched_rows and all(
        row.code == row.stored_code and row.code is not None for row in matched_rows
    )
    assert (
        validate_stored(
            spark, f"{tmp_path}/v20250601", require_indexes=True
        ).storage_faults
        == []
    )
