"""Queries over the foods in a release: browsing, rankings, dietary screens, comparisons and substitutes."""
