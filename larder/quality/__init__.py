"""Data quality: release validation, detailed reports of failing records, and package label verification."""
