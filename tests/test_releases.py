"""Tests for building, validating, publishing and reading releases, mostly through the CLI."""

import hashlib
import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkRuntimeError

from larder.cli import BAD_INPUT, CHECK_FAILED, SUCCESS, main
from larder.plans.build import NO_SEARCH_WARNING, build
from larder.plans.playground import ForbiddenQueryError, run_sql
from larder.plans.publish import ReleaseShelf
from larder.plans.queries import (
    build_release_from_files,
    package_release,
    run_monthly_release,
    write_lookup_tables,
)
from larder.quality.validation import Thresholds, validate_stored, validate_tables
from larder.search.index import load_indexes
from larder.search.phrase import search_foods, search_nutrient_names
from larder.sources.feeds import Feed
from larder.sources.lookups import LAYOUTS, look_up
from larder.sources.release import RELEASE_TABLES, IncompleteReleaseError, open_release
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
)
from tests.tables import (
    START,
    to_json_bytes,
    make_feed_record,
    make_release,
    make_valid_feed,
    table,
    write_tables,
    to_zip_bytes,
)

PASSING_THRESHOLDS = Thresholds(
    foods_above=2, categories=2, nutrient_categories=3, nutrients_above=5
)
PASSING_THRESHOLD_OPTIONS = [
    "--foods-above=2",
    "--categories=2",
    "--nutrient-categories=3",
    "--nutrients-above=5",
]


def larder(*args) -> int:
    return main([str(arg) for arg in args])


def stop(*_):
    raise PySparkRuntimeError("stopped by the test")


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> Path:
    landing_dir = tmp_path_factory.mktemp("landing")
    (landing_dir / "first.zip").write_bytes(
        to_zip_bytes({"feed.json": to_json_bytes(make_valid_feed()[:4])})
    )
    (landing_dir / "second.json").write_bytes(
        to_json_bytes(make_valid_feed()[4:], lines=True)
    )
    # Intentionally truncated JSON.
    (landing_dir / "third.json").write_bytes(b"[{")
    return landing_dir


@pytest.fixture(scope="module")
def built(spark, landing, tmp_path_factory) -> Path:
    release_dir = tmp_path_factory.mktemp("release")
    assert (
        larder("build", landing, release_dir, "--report", release_dir / "report.json")
        == SUCCESS
    )
    return release_dir


def test_build_report_matches_written_release(built, landing):
    assert json.loads((built / "report.json").read_text()) == {
        "input_file": str(landing),
        "counts": {
            "total_records": 7,
            "categories": 2,
            "nutrient_categories": 3,
            "foods": 3,
            "nutrients": 6,
            "food_nutrients": 9,
        },
        "pms_records_processed": 3,
        "fts_enabled": True,
        "warnings": ["files rejected: 1"],
    }


def test_build_output_is_independent_of_input_file_layout(spark, built, tmp_path):
    contents = {
        f"{i}.json": to_json_bytes([record])
        for i, record in enumerate(make_valid_feed())
    } | {"a.txt": b""}
    files = [
        {"file_name": name, "landed_at": START, "content": content}
        for name, content in contents.items()
    ]
    report_df = build_release_from_files(
        spark, write_tables(tmp_path / "in", feed_files=files), f"{tmp_path}/out"
    )
    assert_same_rows(report_df, [(7, 2, 3, 3, 6, 9, 3, True, 7, 1)])
    for name, df in open_release(spark, f"{tmp_path}/out").tables().items():
        assert_same_rows(df, open_release(spark, built).tables()[name])


def test_interrupted_rebuild_is_rejected_and_rerun_leaves_no_stale_data(
    spark, built, tmp_path, monkeypatch
):
    release_dir = str(shutil.copytree(built, tmp_path / "release"))
    feed = Feed(table(spark, "feed_records", [make_feed_record(name_zh="板豆腐乾")]))
    with monkeypatch.context() as patch, pytest.raises(PySparkRuntimeError):
        patch.setattr("larder.plans.build.write_layouts", stop)
        build(feed, release_dir)
    with pytest.raises(IncompleteReleaseError):
        open_release(spark, release_dir)

    monkeypatch.setattr("larder.plans.build.write_index", stop)
    report = build(feed, release_dir)
    assert (report.fts_enabled, report.warnings, report.counts["foods"]) == (
        False,
        [NO_SEARCH_WARNING],
        1,
    )
    assert load_indexes(spark, release_dir) == {}
    assert search_foods(spark, release_dir, "板豆腐").count() == 1


@pytest.mark.parametrize(
    "command", [("build", "absent", "out"), ("validate", "absent"), ("sql", "absent")]
)
def test_commands_fail_on_missing_input(spark, tmp_path, command):
    assert larder(command[0], *(tmp_path / name for name in command[1:])) == BAD_INPUT
    assert not list(tmp_path.iterdir())


def test_build_writes_nothing_without_readable_input(spark, landing, tmp_path):
    assert larder("build", landing / "third.json", tmp_path / "release") == BAD_INPUT
    assert not list(tmp_path.iterdir())


def test_validate_reports_all_failures_and_sets_exit_code(built, capsys):
    assert (
        larder("validate", built, "--require-indexes", *PASSING_THRESHOLD_OPTIONS)
        == SUCCESS
    )
    assert larder("validate", built) == CHECK_FAILED
    assert capsys.readouterr().out.count("FAILED") == 4


@pytest.mark.parametrize(
    ("left_out", "required", "faults"),
    [
        ("food_trigrams*", False, 1),
        ("*_trigrams*", False, 0),
        ("*_trigrams*", True, 2),
        ("lookups", True, 4),
    ],
)
def test_release_requires_both_indexes_or_neither(
    spark, built, tmp_path, left_out, required, faults
):
    path = shutil.copytree(
        built, tmp_path / "release", ignore=shutil.ignore_patterns(left_out)
    )
    assert (
        len(
            validate_stored(
                spark, str(path), PASSING_THRESHOLDS, require_indexes=required
            ).failures
        )
        == faults
    )


@pytest.mark.parametrize(("with_energy", "passes"), [(9, False), (10, True)])
def test_missing_energy_check_fails_at_exactly_ten_percent(spark, with_energy, passes):
    release = make_release(spark, [{}, *[{"amounts": {"熱量": 0.0}}] * with_energy])
    assert {check.name: check.passed for check in validate_tables(release).checks}[
        "missing_energy_pct"
    ] is passes


def test_monthly_run_publishes_valid_release(spark, landing, tmp_path):
    assert (
        larder(
            "monthly",
            landing,
            tmp_path,
            "--date=2031-02-01",
            *PASSING_THRESHOLD_OPTIONS,
        )
        == SUCCESS
    )
    assert [path.name for path in tmp_path.iterdir()] == ["v20310201"]
    assert ReleaseShelf(spark, str(tmp_path)).latest().foods.count() == 3

    release_dir = tmp_path / "v20310201"
    assert "v20310201: published" in (release_dir / "summary.md").read_text()
    files = [file for file in release_dir.rglob("*.parquet") if file.is_file()]
    expected = {
        f"{hashlib.sha256(file.read_bytes()).hexdigest()}  {file.relative_to(release_dir)}"
        for file in files
    }
    assert set((release_dir / "checksums.txt").read_text().splitlines()) == expected


def test_monthly_run_rejects_invalid_release(spark, small_dir, tmp_path):
    checks_df = run_monthly_release(spark, small_dir, str(tmp_path))
    assert_same_rows(
        checks_df.select("version", "published").distinct(), [("v20250601", False)]
    )
    assert ReleaseShelf(spark, str(tmp_path)).versions() == []

    rejected_dir = tmp_path / "rejected" / "v20250601"
    assert_matches_definition(
        checks_df.drop("version", "published"), "validate_release", rejected_dir
    )
    for name, df in open_release(spark, rejected_dir).tables().items():
        assert_same_rows(df, run_sql_definition(f"build_{name}", small_dir)[1])
    for name, index_df in load_indexes(spark, rejected_dir).items():
        assert_matches_definition(index_df, f"index_{name}", rejected_dir)


def test_packaging_copies_tables_unchanged(spark, awkward_dir, tmp_path):
    manifest_df = package_release(spark, awkward_dir, str(tmp_path)).drop(
        "file_count", "size_bytes"
    )
    source = open_release(spark, awkward_dir).tables()
    target = ReleaseShelf(spark, str(tmp_path)).latest().tables()
    assert_same_rows(
        manifest_df,
        [
            (n, "v20250501", t.count(), t.distinct().count(), True)
            for n, t in source.items()
        ],
    )
    for name in RELEASE_TABLES:
        assert_same_rows(target[name], source[name])


def test_publishing_is_atomic_and_never_overwrites(spark, built, tmp_path, monkeypatch):
    store = ReleaseShelf(spark, str(tmp_path))
    release = open_release(spark, built)
    release_date = date(2031, 2, 1)
    assert store.package(release, release_date)[0] == "v20310201"
    for step in ("write_checksums", "verify_checksums"):
        with monkeypatch.context() as patch, pytest.raises(PySparkRuntimeError):
            patch.setattr(f"larder.plans.publish.{step}", stop)
            store.package(release, release_date)
        assert store.versions() == ["v20310201"]
    assert store.package(release, release_date)[0] == "v20310201-2"
    assert store.versions() == ["v20310201", "v20310201-2"]
    assert larder("verify", store.path("v20310201")) == SUCCESS


def test_verify_detects_modified_and_missing_files(built, tmp_path, capsys):
    assert larder("package", built, tmp_path / "shelf", "--date=2031-02-01") == SUCCESS
    ignore = shutil.ignore_patterns("*.crc", "categories.parquet")
    copy_dir = shutil.copytree(
        tmp_path / "shelf" / "v20310201", tmp_path / "copy", ignore=ignore
    )
    next((copy_dir / "foods.parquet").glob("part-*")).write_bytes(b"altered")
    assert larder("verify", copy_dir) == CHECK_FAILED
    stdout = capsys.readouterr().out
    assert (
        "FAILED: foods" in stdout
        and "FAILED: categories" in stdout
        and "FAILED: nutrients" not in stdout
    )


def test_lookups_match_source_and_allow_data_skipping(
    spark, as_if_large, small_dir, tmp_path
):
    write_lookup_tables(spark, small_dir, str(tmp_path))
    source = open_release(spark, small_dir).tables()
    for layout in LAYOUTS:
        source_df = source[layout.table]
        value = source_df.dropna().first()[layout.column]
        for key in (value, None):
            result_df = look_up(spark, str(tmp_path), layout.table, layout.column, key)
            assert_same_rows(
                result_df, source_df.where(source_df[layout.column].eqNullSafe(key))
            )

        files = (tmp_path / f"{layout.stored_as}.parquet").glob("part-*")
        keys_per_file = [
            pq.read_table(file)[layout.column].drop_null().to_pylist() for file in files
        ]
        assert (
            len(keys_per_file) >= 4
            and sum(min(keys) <= value <= max(keys) for keys in keys_per_file if keys)
            <= 2
        )


def test_search_on_built_release(spark, built):
    assert [
        row.code for row in search_foods(spark, built, " SILKEN tofu ").collect()
    ] == ["K2"]
    assert [row.code for row in search_foods(spark, built, "青大豆").collect()] == [
        "K3"
    ]
    assert search_foods(spark, built, "豆").count() == 2
    assert search_foods(spark, built, "大豆").isEmpty()
    assert search_foods(spark, built, " ").isEmpty()
    assert [
        row.name for row in search_nutrient_names(spark, built, "生素c").collect()
    ] == ["維生素C"]


def test_sql_supports_subqueries_inline_tables_and_parameters(spark, built):
    query = """
        WITH portions AS (SELECT * FROM VALUES ('K1', 50), ('K2', 200) AS given(code, grams))
        SELECT sum(value_per_100g * grams / 100)
        FROM portions JOIN foods USING (code) JOIN food_nutrients ON food_id = id
        WHERE nutrient_id IN (SELECT id FROM nutrients WHERE name = :nutrient);
    """
    assert (
        run_sql(open_release(spark, built), query, {"nutrient": "熱量"}).first()[0]
        == 275
    )


@pytest.mark.parametrize(
    "text",
    [
        "SELEC 1",
        "SELECT nothing FROM foods",
        "DROP VIEW foods",
        "INSERT INTO categories VALUES (9, 'x')",
        "WITH row AS (SELECT 9, 'x') INSERT OVERWRITE categories SELECT * FROM row",
        "SELECT 1; DROP VIEW foods",
    ],
)
def test_sql_rejects_invalid_and_write_statements_without_side_effects(
    spark, built, text
):
    with pytest.raises(AnalysisException):
        run_sql(open_release(spark, built), text)
    assert run_sql(open_release(spark, built), "TABLE categories").count() == 2


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["sql"], "Silken Tofu"),
        (["search", "tofu"], "嫩豆腐"),
        (
            [
                "sql",
                "SELECT name_zh FROM search_foods('TOFU') JOIN foods USING (id); -- one hit",
            ],
            "嫩豆腐",
        ),
        (["screen", "豆類"], "毛豆仁"),
        (["screen", "豆類", "熱量=:100", "粗蛋白=4:"], "4.9"),
        (["lookup", "food_nutrients", "food_id", "3"], "120.0"),
        (["profile", "毛豆仁"], "維生素C"),
        (["profile", "3", "--by=id"], "維生素C"),
        (["recipe", "糙米=50", "嫩豆腐=200"], "275.0"),
        (["recipe", "K1=50", "K2=200", "--by=code"], "13.6"),
    ],
)
def test_query_commands(built, capsys, arguments, shown):
    assert larder(arguments[0], built, *arguments[1:]) == SUCCESS
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    "text",
    [
        "SELECT TRANSFORM(id) USING 'true' FROM categories",
        "WITH inner AS (SELECT TRANSFORM(id) USING 'true' FROM categories) TABLE inner",
        "SELECT 1 WHERE EXISTS (SELECT (SELECT `Reflect`('java.lang.Math', 'random')))",
        "SELECT rank() OVER w FROM foods WINDOW w AS (ORDER BY java_method('java.lang.Math', 'random'))",
        "SELECT transform(array(1), x -> try_reflect('java.lang.Math', 'random'))",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'random')",
        "SELECT IDENTIFIER('reflect')('java.lang.Math', 'random')",
        "SELECT * FROM foods WHERE code IN (SELECT value FROM text.`/some/file`)",
        "SELECT * FROM IDENTIFIER('text.`/some/file`')",
    ],
)
def test_sql_blocks_code_execution_and_external_file_access(spark, built, text):
    with pytest.raises(ForbiddenQueryError):
        run_sql(open_release(spark, built), text)


def test_sql_preserves_semicolon_in_string_literal(spark, built):
    assert (
        run_sql(open_release(spark, built), "SELECT '; -- a'; /* b */ -- c").first()[0]
        == "; -- a"
    )


def test_sql_search_supports_literals_and_lateral_joins(spark, built):
    def run_query(query: str) -> list:
        return run_sql(
            open_release(spark, built), query, indexes=load_indexes(spark, built)
        ).collect()

    assert_same_rows(run_query("SELECT id FROM search_foods('LKEN to')"), [(2,)])
    assert (
        run_query(
            "SELECT * FROM search_foods('豆腐') UNION ALL SELECT * FROM search_nutrients(NULL)"
        )
        == []
    )
    lateral_query = "SELECT p, id FROM VALUES ('青大豆'), ('tofu'), ('tofu silken') AS t(p), LATERAL search_foods(p)"
    assert_same_rows(run_query(lateral_query), [("青大豆", 3), ("tofu", 2)])


def test_run_command_passes_parameters_to_named_job(built, capsys):
    assert larder("run", "find_foods_by_name", built, "text=豆", "limit=1") == SUCCESS
    stdout = capsys.readouterr().out
    assert "嫩豆腐" in stdout and "毛豆仁" not in stdout
    assert larder("run", "find_foods_by_name", built, "colour=red") == BAD_INPUT


def test_recipe_warns_on_unknown_ingredient(built, capsys):
    assert larder("recipe", built, "糙米=100", "龍肉=50") == SUCCESS
    captured = capsys.readouterr()
    assert (
        "350.0" in captured.out
        and "龍肉" in captured.err
        and "糙米" not in captured.err
    )


def test_blank_sql_is_rejected(built):
    assert larder("sql", built, " ;\n") == BAD_INPUT


def test_output_option_writes_results_to_parquet(spark, built, small_dir, tmp_path):
    assert larder("run", "build_synonyms", built, "--output", tmp_path) == SUCCESS
    for name in ("synonyms", "build_synonyms_result"):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"),
            [("青大豆", 3, "毛豆仁", 1)],
        )
    assert larder("diff", small_dir, built, "--output", tmp_path) == SUCCESS
    assert (
        spark.read.parquet(f"{tmp_path}/diff_result.parquet")
        .where("change_type = 'added'")
        .count()
        == 9
    )


def test_corrections_and_updates_publish_new_versions(spark, built, landing, tmp_path):
    change = {
        "change_id": 1,
        "changed_at": START,
        "op": "upsert",
        "code": "K1",
        "nutrient_name": "熱量",
    }
    input_dir = write_tables(
        tmp_path / "in", value_changes=[change | {"value_per_100g": 360.0}]
    )
    store = ReleaseShelf(spark, f"{tmp_path}/shelf")
    assert (
        larder(
            "correct",
            built,
            f"{input_dir}/value_changes.parquet",
            store.root.path,
            "--date=2031-02-01",
        )
        == SUCCESS
    )
    assert store.latest().food_nutrients.where("value_per_100g = 360").count() == 1
    assert (
        larder(
            "update",
            store.path("v20310201"),
            landing,
            store.root.path,
            "--date=2031-03-01",
        )
        == SUCCESS
    )
    assert_same_rows(
        store.latest().food_nutrients, open_release(spark, built).food_nutrients
    )
