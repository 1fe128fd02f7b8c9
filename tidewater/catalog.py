"""Where the inputs live and how each cleaned input is derived from them.

A :class:`Tables` object names a folder holding one parquet dataset per landed table
(``county_codes.parquet``, ``decennial_raw.parquet`` ...). Its methods return lazy
DataFrames; nothing is read until a job runs an action.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidewater import sources
from tidewater.plans import census, counties, survey


@dataclass(frozen=True)
class Tables:
    """Landed inputs under ``root``; ``frames`` replaces any raw input by a DataFrame of
    the same schema (used to run the jobs on inputs built elsewhere)."""

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    _memo: dict[str, DataFrame] = field(default_factory=dict, compare=False, repr=False)

    def _once(self, key: str, build) -> DataFrame:
        """Build each input once per Tables: the same DataFrame object is reused, so its
        files are listed and its plan analysed a single time."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def _raw(self, name: str, reader) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return self._once(name, lambda: reader(self.spark, self.path(name)))

    # raw inputs ---------------------------------------------------------------------
    def county_codes_raw(self) -> DataFrame:
        return self._raw("county_codes", sources.read_county_codes)

    def county_history(self) -> DataFrame:
        return self._raw("county_history", sources.read_controls)

    def decennial_raw(self) -> DataFrame:
        return self._raw("decennial_raw", sources.read_decennial_extracts)

    def survey_raw(self) -> DataFrame:
        return self._raw("survey_raw", sources.read_survey_extracts)

    def projections(self) -> DataFrame:
        return self._raw("county_projections", sources.read_county_projections)

    def zone_counts(self) -> DataFrame:
        return self._raw("zone_counts", sources.read_zone_counts)

    def grid_cells(self) -> DataFrame:
        return self._raw("grid_cells", sources.read_grid_cells)

    def flood_curve(self) -> DataFrame:
        return self._raw("flood_curve", sources.read_flood_curve)

    def scenarios(self) -> DataFrame:
        return self._raw("slr_scenarios", sources.read_scenarios)

    # cleaned inputs -----------------------------------------------------------------
    def counties(self) -> DataFrame:
        return self._once("counties", lambda: counties.load_county_codes(self.county_codes_raw()))

    def county_keys(self) -> DataFrame:
        return self._once("county_keys", lambda: counties.county_keys(self.county_codes_raw()))

    def controls(self) -> DataFrame:
        return self._once("controls", lambda: counties.load_county_controls(self.county_history()))

    def decennial(self) -> DataFrame:
        return self._once("decennial", lambda: census.ingest_decennial(self.decennial_raw(), self.county_keys()))

    def survey(self) -> DataFrame:
        return self._once("survey", lambda: survey.ingest_survey(self.survey_raw(), self.county_keys()))

    def census_zones(self) -> DataFrame:
        return self._once("census_zones", lambda: census.census_zones(self.decennial()))

    def vintages(self) -> DataFrame:
        return self._once("vintages", lambda: survey.survey_vintages(self.survey()))
