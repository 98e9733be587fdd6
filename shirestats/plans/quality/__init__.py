"""Data quality checks on the inputs. Problems are returned as rows and never fail the job."""

from shirestats.plans.quality.consistency import county_consistency_audit
from shirestats.plans.quality.figures import (
    gdp_revision_impact,
    panel_coverage_gaps,
    series_spike_check,
    source_key_audit,
    state_county_reconciliation,
)
from shirestats.plans.quality.names import (
    crosswalk_audit,
    crosswalk_name_suggestions,
    geography_name_audit,
)

__all__ = [
    "county_consistency_audit",
    "crosswalk_audit",
    "crosswalk_name_suggestions",
    "gdp_revision_impact",
    "geography_name_audit",
    "panel_coverage_gaps",
    "series_spike_check",
    "source_key_audit",
    "state_county_reconciliation",
]
