"""Cleans and normalizes the raw, flat feed of laboratory measurements into the five release tables."""
