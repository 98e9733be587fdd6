"""Registry of all jobs, keyed by name."""

from shirestats import streaming
from shirestats.plans import (
    analysis,
    estimates,
    indicators,
    loading,
    marts,
    quality,
    reshaping,
)

PACKAGES = (
    marts,
    indicators,
    loading,
    reshaping,
    quality,
    analysis,
    estimates,
    streaming,
)
JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
