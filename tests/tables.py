"""Builders for small input tables. All foods, users, files and data corruption are synthetic."""

import io
import json
import math
import random
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.release import RELEASE_TABLES, Release
from larder.sources.schemas import FEED_KEYS, SCHEMAS
from larder.vocabulary import ASH, MAIN_NUTRIENTS, MINERALS, RATIO_COMPONENTS, WATER

INPUT_TABLES = (
    *RELEASE_TABLES,
    "feed_records",
    "feed_files",
    "value_changes",
    "intake_log",
    "recipe_items",
    "catalog_requests",
    "package_labels",
    "previous_foods",
    "previous_nutrients",
    "previous_food_nutrients",
)
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# The evening before daylight saving time starts in the United States.
START = datetime(2025, 3, 8, 22)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_release(spark: SparkSession, foods: Sequence[dict]) -> Release:
    return Release.of(
        **{
            name: table(spark, name, rows)
            for name, rows in make_release_rows(foods).items()
        }
    )


def make_release_rows(foods: Sequence[dict]) -> dict[str, list[dict]]:
    """Build rows for the five release tables from foods whose ``amounts`` map nutrient names to values."""
    foods = [
        {"id": food_id, "amounts": {}, **food} for food_id, food in enumerate(foods, 1)
    ]
    nutrient_names = sorted({name for food in foods for name in food["amounts"]})
    category_ids = {food.get("category_id") for food in foods} - {None}
    return {
        "categories": [
            {"id": category_id, "name": f"category {category_id}"}
            for category_id in category_ids
        ],
        "nutrient_categories": [],
        "foods": foods,
        "nutrients": [
            {"id": nutrient_id, "name": name, "unit": "g"}
            for nutrient_id, name in enumerate(nutrient_names)
        ],
        "food_nutrients": [
            {
                "food_id": food["id"],
                "nutrient_id": nutrient_names.index(name),
                "value_per_100g": value,
            }
            for food in foods
            for name, value in food["amounts"].items()
        ],
    }


def make_feed_record(**fields: str | None) -> dict:
    """Build a feed record from valid defaults and the given field overrides."""
    defaults = {
        "code": "K1",
        "name_zh": "糙米",
        "category": "穀物",
        "nutrient_category": "一般",
        "nutrient_name": "熱量",
    }
    return {
        **dict.fromkeys(FEED_KEYS),
        **defaults,
        "unit": "kcal",
        "value_raw": "350",
        **fields,
    }


def make_valid_feed() -> list[dict]:
    """Build a feed of three foods in two categories, with six nutrients in three nutrient categories."""
    tofu = {
        "code": "K2",
        "name_zh": "嫩豆腐",
        "name_en": "Silken Tofu",
        "category": "豆類",
        "waste_rate": "10%",
    }
    beans = {"code": "K3", "name_zh": "毛豆仁", "alias": "青大豆", "category": "豆類"}
    return [
        make_feed_record(),
        make_feed_record(nutrient_name="粗蛋白", unit="g", value_raw=" 7.5 "),
        make_feed_record(**tofu, value_raw="50"),
        make_feed_record(
            **tofu,
            nutrient_name="粗蛋白",
            unit="g",
            value_raw="4.9",
            sample_count="3",
            std_deviation="0.2",
        ),
        make_feed_record(
            **tofu,
            nutrient_category="脂肪酸",
            nutrient_name="P/M/S",
            unit=None,
            value_raw="3.5/1.4/1",
        ),
        make_feed_record(**beans, value_raw="120"),
        make_feed_record(
            **beans,
            nutrient_category="維生素",
            nutrient_name="維生素C",
            unit="mg",
            value_raw="22",
        ),
    ]


def to_json_bytes(
    records: Sequence[dict], *, lines: bool = False, **json_options
) -> bytes:
    objects = [
        {FEED_KEYS[field]: value for field, value in fields.items()}
        for fields in records
    ]
    return (
        "\n".join(map(json.dumps, objects))
        if lines
        else json.dumps(objects, **json_options)
    ).encode()


def to_zip_bytes(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables from small sets of edge-case values, so nulls, ties, duplicates and hot keys are common."""
    rng = random.Random(seed)

    def generate_rows(count: int, key_column: str | None = None, **pools) -> list[dict]:
        """Generate rows by sampling each column from a sequence or callable. Keys increment from -2."""
        return [
            {
                key_column: row_id,
                **{
                    name: pool() if callable(pool) else rng.choice(pool)
                    for name, pool in pools.items()
                },
            }
            for row_id in range(-2, count - 2)
        ]

    def make_array_sampler(pool: Sequence):
        return lambda: (
            rng.choices(pool, k=rng.randrange(4)) if rng.random() < 0.9 else None
        )

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    null_or_non_finite = [None, math.nan, math.inf, -math.inf]
    amounts = [
        *null_or_non_finite,
        -3.0,
        0.0,
        0.05,
        0.1,
        2.1,
        2.1,
        4.1,
        4.9,
        5.0,
        20.0,
        22.0,
        24.5,
        96.0,
        119.9,
        900.0,
        70000.0,
    ]
    grams = [
        *null_or_non_finite,
        -5.0,
        0.0,
        12.5,
        50.0,
        100.0,
        100.0,
        100.0,
        250.0,
        1000.0,
    ]
    codes = [
        None,
        "",
        " A1",
        "a1",
        "A1",
        "A1",
        "A1",
        *(f"B{number}" for number in range(12)),
    ]
    names = [
        *(
            None,
            "",
            " ",
            "雞",
            "白飯",
            "白飯",
            " 白飯",
            "雞腿排",
            "油炸雞腿排",
            "生鮮雞腿排",
            "生鮮水煮雞腿排",
        ),
        *(
            "𩸽魚𩸽魚乾",
            "𩸽魚乾",
            "ＸＬ雞排",
            "Σ系列 ω-3",
            "ΟΔΟΣ",
            "İzmir",
            "100%_果汁",
            "a\\b.c",
            "兩\n行字",
        ),
        *("abc bcd", "ABCDEFGHIJ", "abcdefghijk", "aaaaaa", "一二三四五六七八九十" * 3),
    ]
    terms = [
        *names,
        *(
            f"{IDEOGRAPHIC_SPACE}雞腿{NO_BREAK_SPACE}",
            "𩸽",
            "Ω",
            "ω",
            "A",
            "aB",
            "abcd",
            "οδος",
            "aaaa",
            "%",
            "_",
            "__%",
            "%雞%",
        ),
        *("_魚%", "%a%b%", "a\\%", "兩_行%", "100%", "%.%", "維生素", "維生素b", "b1"),
        *("油炸雞排", "鮮雞腿", "雞雞腿排排"),
        "一二三四五六七八九十" * 2 + "一二四五六七八九千",
    ]
    aliases = [
        None,
        "",
        "白飯",
        "香米,白飯、 香米 ",
        f"甲;乙，{IDEOGRAPHIC_SPACE}丙",
        "丙,丁",
        "、、",
    ]
    aliases += ["Chicken Leg", "雞腿排;腿"]
    nutrient_names = [*MAIN_NUTRIENTS.values(), WATER, ASH, *MINERALS[:2]]
    nutrient_names += ["熱量", "粗蛋白", "維生素B12", "維生素B2", None]
    requested_nutrients = [*nutrient_names, "鋰"]
    numeric_strings = [None, "", " 1.5 ", "2", "2.0", ".5", "5.", "-2.5", "1e2"]
    numeric_strings += ["1e999", "3d", "NaN", "1,250", "８", "\t7\n", "3e9"]
    timestamps = [None, *(START + timedelta(minutes=15 * step) for step in range(24))]
    timestamps += [
        START + timedelta(days=days) for days in (-9, -3, -2, -1, 1, 2, 3, 8)
    ]
    sub_recipe_ids = [*[None] * 70, *range(45)]
    limits = [None, None, math.nan, math.inf, 0.0, 2.1, 5.0, 22.0]

    feed_foods = generate_rows(
        25,
        code=codes,
        name_zh=names,
        name_en=[None, " ", "Rice", "RICE"],
        category=[None, " ", "穀物", f"穀物{NO_BREAK_SPACE}", "\t穀物", "𩸽", "ｚ"],
        alias=aliases,
        description=[None, "", "生鮮"],
        waste_rate=[*numeric_strings, "5%", "%", f"1{IDEOGRAPHIC_SPACE}0 %"],
        serving_size=[*numeric_strings, "100克"],
    )
    analytes = generate_rows(
        200,
        nutrient_category=[None, "", "a b", "a  b", "a   b", "a    b"],
        nutrient_name=[
            None,
            "",
            "熱量",
            " 熱量",
            "鈉",
            "P/M/S",
            " P/M/S",
            "p/m/s",
            RATIO_COMPONENTS[0],
        ],
        unit=[None, " ", "g"],
        value_raw=[
            *numeric_strings,
            "1/2",
            "1/2/3",
            f"1 /{IDEOGRAPHIC_SPACE}x/ 3/4",
            "//",
            "1／2／3",
        ],
        sample_count=numeric_strings,
        std_deviation=numeric_strings,
    )
    feed = [rng.choice(feed_foods) | analyte for analyte in analytes]
    feed_json = to_json_bytes(
        [{field: row[field] for field in FEED_KEYS} for row in feed[:9]]
    )
    file_contents = [
        feed_json,
        feed_json[:-5],
        b"",
        to_zip_bytes({"a.json": feed_json}),
        to_zip_bytes({"a.txt": b""}),
    ]
    return {
        "feed_records": add_duplicates_and_shuffle(feed),
        "feed_files": [
            {
                "file_name": f"{number}{suffix}",
                "landed_at": rng.choice(timestamps[1:]),
                "content": content,
            }
            for number, content in enumerate(file_contents * 2)
            for suffix in (".json", ".zip", ".JSON")
        ],
        "categories": generate_rows(5, "id", name=[None, "穀物", "豆類"]),
        "nutrient_categories": generate_rows(3, "id", name=[None, "一般"]),
        "nutrients": generate_rows(
            len(nutrient_names),
            "id",
            name=iter(nutrient_names).__next__,
            category_id=[None, 0, 9],
            unit=[None, "g"],
        ),
        "foods": generate_rows(
            70,
            "id",
            code=codes,
            name_zh=names,
            name_en=[None, "Rice", "abcd", "Chicken LEG"],
            category_id=[None, -1, 0, 0, 0, 1, 9],
            alias=aliases,
            description=[None, "生鮮", "清蒸後烘烤"],
            waste_rate=[*null_or_non_finite, -5.0, 10.0, 150.0],
            serving_size=[None, math.nan, 100.0],
        ),
        "food_nutrients": add_duplicates_and_shuffle(
            generate_rows(
                1200,
                food_id=range(-2, 72),
                nutrient_id=range(-3, len(nutrient_names) - 2),
                value_per_100g=amounts,
                sample_count=[None, 3],
                std_deviation=[None, math.nan, 0.1],
            )
        ),
        "value_changes": add_duplicates_and_shuffle(
            generate_rows(
                150,
                "change_id",
                changed_at=timestamps,
                received_at=timestamps[1:],
                op=[None, "UPSERT", "delete", "upsert", "upsert", "upsert"],
                code=[*codes, "new"],
                nutrient_name=[None, "熱量", "熱量", "熱量", "鈉", "鋰"],
                value_per_100g=amounts,
            )
        ),
        "intake_log": add_duplicates_and_shuffle(
            generate_rows(
                400,
                "entry_id",
                user_id=[1, 1, 1, *range(2, 9)],
                eaten_at=timestamps,
                received_at=timestamps[1:],
                food_code=[*codes, "new"],
                grams=grams,
                photo_id=[None, *range(30)],
                photo_label=terms,
            )
        ),
        "recipe_items": add_duplicates_and_shuffle(
            generate_rows(
                160,
                recipe_id=range(40),
                ingredient=[*names, "香米", "丙"],
                grams=grams,
                sub_recipe_id=sub_recipe_ids,
            )
        ),
        "catalog_requests": generate_rows(
            500,
            "request_id",
            kind=["search", "pattern", "lookup", "compare", "screen"],
            term=terms,
            nutrient_names=make_array_sampler(requested_nutrients),
            food_codes=make_array_sampler([*codes, "new"]),
            bounds=make_array_sampler(
                [
                    None,
                    *generate_rows(
                        25,
                        nutrient_name=requested_nutrients,
                        above=limits,
                        below=limits,
                    ),
                ]
            ),
        ),
        "package_labels": generate_rows(
            120,
            "label_id",
            scanned_at=timestamps,
            maker=[None, "", "甲廠", "甲廠"],
            food_code=codes,
            serving_grams=grams,
            declared=make_array_sampler(
                [
                    None,
                    *generate_rows(
                        40, nutrient_name=requested_nutrients, amount=amounts
                    ),
                ]
            ),
        ),
    }
