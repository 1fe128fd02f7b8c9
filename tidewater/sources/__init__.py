"""Readers and writers of the landed inputs and published tables."""

from tidewater.sources.readers import (
    read_county_codes,
    read_controls,
    read_county_projections,
    read_decennial_extracts,
    read_flood_curve,
    read_grid_cells,
    read_scenarios,
    read_survey_extracts,
    read_table,
    read_zone_counts,
    scan_decennial,
    scan_survey,
)
from tidewater.sources.writers import replace_table, write_estimates

__all__ = [
    "read_county_codes",
    "read_controls",
    "read_county_projections",
    "read_decennial_extracts",
    "read_flood_curve",
    "read_grid_cells",
    "read_scenarios",
    "read_survey_extracts",
    "read_table",
    "read_zone_counts",
    "scan_decennial",
    "scan_survey",
    "replace_table",
    "write_estimates",
]
