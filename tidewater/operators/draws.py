"""Repeatable random draws of surveyed housing, and what they make of zone populations.

A zone's draws depend on its key alone, so that any task can repeat them instead of passing
them on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

#: Margins of error are stated at 90%.
MARGIN_DEVIATIONS = 1.645


def weighted_stock(zone: dict, years: list[int], draws: int) -> np.ndarray:
    """Drawn cumulative stock times the zone's relative household size, per year and draw. A
    missing estimate or margin voids its year and all later ones."""
    mean = np.array([zone[f"e{y}"] for y in years], dtype=float)[:, None]
    margin = np.array([zone[f"m{y}"] for y in years], dtype=float)[:, None]
    noise = np.random.default_rng(int.from_bytes(zone["geoid"].encode())).standard_normal((len(years), draws))
    return np.cumsum(np.maximum(mean + noise * (margin / MARGIN_DEVIATIONS), 0), axis=0) * zone["ratio"]


def bucket_sums(years: list[int], draws: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sums over the zones of one bucket: a row per year with an entry for each draw."""
    def add_up(zones: pd.DataFrame) -> pd.DataFrame:
        total = sum(weighted_stock(zone, years, draws) for zone in zones.to_dict("records"))
        return pd.DataFrame({"fips": zones["fips"].iloc[0], "year": years, "total": list(total)})
    return add_up


def county_sums(parts: pd.DataFrame) -> pd.DataFrame:
    """Sums of one county and year over its buckets."""
    return parts.iloc[:1].assign(total=[np.sum(parts["total"].tolist(), axis=0)])


def bucket_ranges(years: list[int], draws: int, tail: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The range of each zone's population, per year, between the ``tail`` and ``1 - tail`` points
    of its outcomes. Both are outcomes themselves; draws that leave a county without people to
    share are undefined and don't count."""
    def ranges(zones: pd.DataFrame, counties: pd.DataFrame) -> pd.DataFrame:
        by_year = counties.set_index("year")
        total = np.stack([by_year["total"][y] for y in years])
        total[total == 0] = np.nan
        counted = np.array([by_year["counted"][y] for y in years], dtype=float)[:, None]
        found = []
        for zone in zones.to_dict("records"):
            outcomes = np.sort(weighted_stock(zone, years, draws) * counted / total, axis=1)  # undefined ones come last
            last = np.maximum((~np.isnan(outcomes)).sum(axis=1) - 1, 0)
            low, high = (outcomes[np.arange(len(years)), np.rint(last * at).astype(int)] for at in (tail, 1 - tail))
            found.append(pd.DataFrame({"geoid": zone["geoid"], "year": years, "low": low, "high": high}))
        return pd.concat(found) if found else pd.DataFrame(columns=["geoid", "year", "low", "high"])
    return ranges
