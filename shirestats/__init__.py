"""County, district, state and national economic indicators on Spark."""

from shirestats.settings import Settings
from shirestats.sources.inputs import Inputs

__all__ = ["Inputs", "Settings"]
