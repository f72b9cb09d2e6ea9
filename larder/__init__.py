"""Food-composition data on Spark: build, validate, publish, search and analyse releases."""

from larder.session import create_session
from larder.sources.release import Release, open_release

__all__ = ["Release", "create_session", "open_release"]
