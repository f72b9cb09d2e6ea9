"""Recipe nutrient totals from line items with ``recipe_id``, ``ingredient``, ``grams`` and ``sub_recipe_id``."""
