"""Connected parts of the dry land of one tile of cells, at all water levels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd


def merge(parent: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Join the components of both ends of every edge.

    ``parent`` maps each node to its component's smallest node, before and after.
    """
    while True:
        low, high = np.minimum(parent[u], parent[v]), np.maximum(parent[u], parent[v])
        apart = low < high
        if not apart.any():
            return parent
        u, v = u[apart], v[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while not np.array_equal(parent, above := parent[parent]):
            parent = above


def _pairs(cells: pd.DataFrame, dx: int, dy: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all cells and their neighbours one step on."""
    here = pd.DataFrame({"x": cells["grid_x"] + dx, "y": cells["grid_y"] + dy, "u": np.arange(len(cells))})
    there = pd.DataFrame({"x": cells["grid_x"], "y": cells["grid_y"], "v": np.arange(len(cells))})
    found = here.merge(there, on=["x", "y"])
    return found["u"].to_numpy(), found["v"].to_numpy()


def tile_parts(cells: pd.DataFrame, tile: int) -> pd.DataFrame:
    """Parts of one tile, named by their smallest cell id, as one list per row with an entry for
    each level at which the land is dry. Rows with a position are cells on the tile's border;
    the others hold the area of a zone's land that shares all its parts."""
    cells = cells.sort_values("cell_id", ignore_index=True)
    dry, ids = cells["dry"].to_numpy(), cells["cell_id"].to_numpy()
    u, v = map(np.concatenate, zip(_pairs(cells, 1, 0), _pairs(cells, 0, 1)))
    both_dry = np.minimum(dry[u], dry[v])
    part = np.arange(len(cells))
    at_level = np.empty((int(dry.max(initial=0)), len(cells)), dtype=np.int64)
    for level in reversed(range(len(at_level))):
        new = both_dry == level + 1
        part = merge(part, u[new], v[new])
        at_level[level] = ids[part]
    # the part at the highest dry level lies in one part of every lower level
    cells["last"] = at_level[dry - 1, np.arange(len(cells))]
    cells["nth"] = np.arange(len(cells))
    summed = cells.groupby(["dry", "last", "geoid"], dropna=False, sort=False).agg(area_m2=("area_m2", "sum"), nth=("nth", "first"))
    summed = summed.reset_index()
    border = cells[(cells["grid_x"] % tile).isin([0, tile - 1]) | (cells["grid_y"] % tile).isin([0, tile - 1])]
    rows = pd.concat([summed.assign(x=None, y=None), border.assign(area_m2=0.0, x=border["grid_x"], y=border["grid_y"])])
    rows["parts"] = [at_level[:n, i].tolist() for n, i in zip(rows["dry"], rows["nth"])]
    return rows[["parts", "geoid", "area_m2", "x", "y"]].astype({"x": "Int64", "y": "Int64"})


def part_finder(tile: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(cells: pd.DataFrame) -> pd.DataFrame:
        return tile_parts(cells, tile)
    return find
