"""Release diffs and incremental corrections applied between releases.

Surrogate ids change with every build, so this package uses food code and nutrient name as natural keys.
"""
