"""Intake analytics based on users' food diaries and meal photos."""
