"""Explicit schemas for all tables, so that reads never rely on schema inference."""

# Maps the 14 string fields of the raw feed to their keys in the source JSON.
FEED_KEYS = {
    "code": "整合編號",
    "name_zh": "樣品名稱",
    "name_en": "樣品英文名稱",
    "category": "食品分類",
    "alias": "俗名",
    "description": "內容物描述",
    "waste_rate": "廢棄率",
    "serving_size": "每單位重",
    "nutrient_category": "分析項分類",
    "nutrient_name": "分析項",
    "unit": "含量單位",
    "value_raw": "每100克含量",
    "sample_count": "樣本數",
    "std_deviation": "標準差",
}

# Fields that are cast to numeric types during cleaning.
NUMERIC_FIELDS = {
    "waste_rate": "double",
    "serving_size": "double",
    "sample_count": "int",
    "std_deviation": "double",
}

SCHEMAS = {
    "feed_records": ", ".join(f"{field} string" for field in FEED_KEYS),
    "clean_records": ", ".join(
        f"{field} {NUMERIC_FIELDS.get(field, 'string')}" for field in FEED_KEYS
    ),
    "feed_files": "file_name string, landed_at timestamp_ntz, content binary",
    "categories": "id bigint, name string",
    "nutrient_categories": "id bigint, name string",
    "foods": (
        "id bigint, code string, name_zh string, name_en string, category_id bigint, alias string, "
        "description string, waste_rate double, serving_size double"
    ),
    "nutrients": "id bigint, category_id bigint, name string, unit string",
    "food_nutrients": (
        "food_id bigint, nutrient_id bigint, value_per_100g double, sample_count int, std_deviation double"
    ),
    "food_trigrams": "food_id bigint, field string, pos int, gram string",
    "nutrient_trigrams": "nutrient_id bigint, pos int, gram string",
    "value_changes": (
        "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, op string, code string, "
        "nutrient_name string, value_per_100g double"
    ),
    "intake_log": (
        "entry_id bigint, user_id bigint, eaten_at timestamp_ntz, received_at timestamp_ntz, "
        "food_code string, grams double, photo_id bigint, photo_label string"
    ),
    "recipe_items": "recipe_id bigint, ingredient string, grams double, sub_recipe_id bigint",
    "catalog_requests": (
        "request_id bigint, kind string, term string, nutrient_names array<string>, "
        "food_codes array<string>, bounds array<struct<nutrient_name: string, above: double, below: double>>"
    ),
    "package_labels": (
        "label_id bigint, scanned_at timestamp_ntz, maker string, food_code string, serving_grams double, "
        "declared array<struct<nutrient_name: string, amount: double>>"
    ),
}
SCHEMAS |= {
    f"previous_{name}": SCHEMAS[name]
    for name in ("foods", "nutrients", "food_nutrients")
}
