"""Laboratory-reported names of the nutrients that jobs reference directly."""

ENERGY = "熱量"
PROTEIN = "粗蛋白"
FAT = "粗脂肪"
CARBOHYDRATE = "總碳水化合物"
WATER = "水分"
ASH = "灰分"
SODIUM = "鈉"
VITAMIN = "維生素"

# Potassium, calcium, magnesium and phosphorus.
MINERALS = ("鉀", "鈣", "鎂", "磷")

# The fatty acid ratio is reported as one analyte, "p/m/s", and stored as three nutrients in that order.
RATIO_ANALYTE = "P/M/S"
RATIO_PREFIX = "脂肪酸比例"
RATIO_COMPONENTS = (
    "脂肪酸比例-多元不飽和(P)",
    "脂肪酸比例-單元不飽和(M)",
    "脂肪酸比例-飽和(S)",
)

# Maps output column names to nutrient names.
MACROS = {"protein": PROTEIN, "fat": FAT, "carbohydrate": CARBOHYDRATE}
ENERGY_AND_MACROS = {"energy": ENERGY, **MACROS}
MAIN_NUTRIENTS = {**ENERGY_AND_MACROS, "sodium": SODIUM}

# The general Atwater factors.
KCAL_PER_GRAM = {"protein": 4.0, "fat": 9.0, "carbohydrate": 4.0}
