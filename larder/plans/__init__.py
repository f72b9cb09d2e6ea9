"""End-to-end jobs: build, publish, the monthly run, and ad-hoc SQL."""
