"""Per-group kernels of the sea-reach solver (bottleneck paths on a grid).

The quantity solved is the minimax ("bottleneck") distance from the sea: for a node v,
the least L such that some path from the sea to v uses only edges of weight at most L.
On the cell grid an edge between neighbouring cells weighs the higher of their
elevations and the edge from the sea to a cell next to it weighs the cell's elevation,
so the distance of a cell is the lowest water level at which the sea reaches it.

Two kernels run inside Spark tasks on one group (a tile of cells, or a group of tiles):

* :func:`compress` keeps the bottleneck distances between the group's *terminals*
  (nodes with edges leaving the group, and the sea) and drops everything else. It runs
  Kruskal's algorithm and emits an edge whenever two components that both hold a
  terminal merge; the emitted forest has, for every pair of terminals, the same
  bottleneck value as the group's graph.
* :func:`solve` runs a multi-source minimax Dijkstra from seeds with known distances
  (the sea at minus infinity, and terminals whose exact distance came from the level
  above).

The Spark side (:mod:`tidewater.plans.elevation`) compresses tiles, then groups of tiles,
until the remaining border graph spans one group, solves it, and seeds the levels back
down to the cells.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd

SEA = -1  # node id of the sea

EDGE_COLUMNS = ["u", "ux", "uy", "v", "vx", "vy", "w"]


def compress(n: int, eu: np.ndarray, ev: np.ndarray, ew: np.ndarray,
             terminal: np.ndarray) -> list[tuple[int, int, float]]:
    """Kruskal compression of a graph on local nodes ``0..n-1`` to its terminals.

    Returns edges ``(a, b, w)`` between terminal local indices preserving every
    terminal-to-terminal bottleneck distance.
    """
    parent = list(range(n))
    size = [1] * n
    rep = [i if terminal[i] else -1 for i in range(n)]
    out: list[tuple[int, int, float]] = []
    # components holding a terminal; once one is left no later merge can emit an edge
    holding = int(np.count_nonzero(terminal))
    order = np.argsort(ew, kind="stable")
    us, vs, ws = eu[order].tolist(), ev[order].tolist(), ew[order].tolist()

    def find(x: int) -> int:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for a, b, w in zip(us, vs, ws):
        ra, rb = find(a), find(b)
        if ra == rb:
            continue
        ta, tb = rep[ra], rep[rb]
        if ta >= 0 and tb >= 0:
            out.append((ta, tb, w))
            holding -= 1
            if holding <= 1:
                break
        if size[ra] < size[rb]:
            ra, rb = rb, ra
        parent[rb] = ra
        size[ra] += size[rb]
        rep[ra] = ta if ta >= 0 else tb
    return out


def solve(n: int, eu: np.ndarray, ev: np.ndarray, ew: np.ndarray,
          seeds: dict[int, float]) -> np.ndarray:
    """Minimax distances from ``seeds`` over an undirected graph; unreachable is +inf."""
    src = np.concatenate([eu, ev])
    dst = np.concatenate([ev, eu])
    wt = np.concatenate([ew, ew])
    order = np.argsort(src, kind="stable")
    dst_l, wt_l = dst[order].tolist(), wt[order].tolist()
    indptr = np.concatenate([[0], np.cumsum(np.bincount(src, minlength=n))]).tolist()
    dist = [math.inf] * n
    heap: list[tuple[float, int]] = []
    for node, d in seeds.items():
        if d < dist[node]:
            dist[node] = d
            heap.append((d, node))
    heapq.heapify(heap)
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for j in range(indptr[u], indptr[u + 1]):
            nd = wt_l[j] if wt_l[j] > d else d
            v = dst_l[j]
            if nd < dist[v]:
                dist[v] = nd
                heapq.heappush(heap, (nd, v))
    return np.asarray(dist, dtype="float64")


# ---------------------------------------------------------------------------------------
# Level 1: a tile of cells with a one-cell halo taken from the neighbouring tiles.

def _pos_key(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x.astype("int64") << 32) | (y.astype("int64") & 0xFFFFFFFF)


class TileGraph:
    """The cell graph of one tile.

    Nodes are the tile's own non-sea cells with an elevation (local indices ``0..n-1``;
    the sea is local index ``n``). Internal edges join neighbouring own nodes; sea edges
    join own nodes next to a sea cell (own or halo); cross edges join own nodes to halo
    nodes of the neighbouring tiles.
    """

    def __init__(self, pdf: pd.DataFrame):
        pdf = pdf.drop_duplicates("cell_id")
        own = ~pdf["halo"].to_numpy(bool)
        sea = pdf["sea"].to_numpy(bool)
        elev = pdf["elevation_m"].to_numpy("float64")
        has_elev = ~np.isnan(elev)
        is_node = ~sea & has_elev
        self.cells = pdf[own & ~sea]
        nodes = pdf[own & is_node]
        self.node_id = nodes["cell_id"].to_numpy("int64")
        self.node_x = nodes["grid_x"].to_numpy("int64")
        self.node_y = nodes["grid_y"].to_numpy("int64")
        self.node_e = nodes["elevation_m"].to_numpy("float64")
        n = len(nodes)
        self.n = n
        local = pd.Series(np.arange(n), index=self.node_id)

        everyone = pd.DataFrame({
            "key": _pos_key(pdf["grid_x"].to_numpy(), pdf["grid_y"].to_numpy()),
            "cell_id": pdf["cell_id"].to_numpy("int64"),
            "own": own, "sea": sea, "node": is_node, "e": elev})
        base = pd.DataFrame({"i": np.arange(n), "x": self.node_x, "y": self.node_y,
                             "e_i": self.node_e})
        int_u, int_v, int_w = [], [], []
        sea_i = []
        cross_i, cross_j, cross_w = [], [], []
        xj, yj = [], []
        for dx, dy in ((1, 0), (0, 1), (-1, 0), (0, -1)):
            probe = base.assign(key=_pos_key(base["x"].to_numpy() + dx, base["y"].to_numpy() + dy))
            m = probe.merge(everyone, on="key", how="inner")
            sea_i.append(m.loc[m["sea"], "i"].to_numpy())
            land = m[m["node"]]
            w = np.maximum(land["e_i"].to_numpy(), land["e"].to_numpy())
            inner = land["own"].to_numpy(bool)
            if (dx, dy) in ((1, 0), (0, 1)):
                int_u.append(land["i"].to_numpy()[inner])
                int_v.append(local.reindex(land["cell_id"].to_numpy()[inner]).to_numpy())
                int_w.append(w[inner])
            halo_rows = land[~inner]
            cross_i.append(halo_rows["i"].to_numpy())
            cross_j.append(halo_rows["cell_id"].to_numpy())
            cross_w.append(w[~inner])
            xj.append(halo_rows["x"].to_numpy() + dx)
            yj.append(halo_rows["y"].to_numpy() + dy)
        seas = np.unique(np.concatenate(sea_i).astype("int64"))
        self.eu = np.concatenate(int_u + [seas]).astype("int64")
        self.ev = np.concatenate(int_v + [np.full(len(seas), n)]).astype("int64")
        self.ew = np.concatenate(int_w + [self.node_e[seas]]).astype("float64")
        self.cross_i = np.concatenate(cross_i).astype("int64")
        self.cross_j = np.concatenate(cross_j).astype("int64")
        self.cross_w = np.concatenate(cross_w).astype("float64")
        self.cross_jx = np.concatenate(xj).astype("int64")
        self.cross_jy = np.concatenate(yj).astype("int64")


def tile_compress(pdf: pd.DataFrame) -> pd.DataFrame:
    """Compressed tile graph plus the tile's outgoing cross edges (each emitted once,
    by the tile holding the left or upper endpoint)."""
    g = TileGraph(pdf)
    n = g.n
    terminal = np.zeros(n + 1, dtype=bool)
    terminal[n] = True
    terminal[g.cross_i] = True
    ids = np.concatenate([g.node_id, [SEA]])
    xs = np.concatenate([g.node_x, [0]])
    ys = np.concatenate([g.node_y, [0]])
    comp = compress(n + 1, g.eu, g.ev, g.ew, terminal)
    rows = []
    for a, b, w in comp:
        if b == n:
            a, b = b, a
        rows.append((ids[a], xs[a], ys[a], ids[b], xs[b], ys[b], w))
    out = pd.DataFrame(rows, columns=EDGE_COLUMNS)
    # cross edges toward +x / +y only, so each is emitted by exactly one tile
    fwd = (g.cross_jx > g.node_x[g.cross_i]) | (g.cross_jy > g.node_y[g.cross_i])
    ci = g.cross_i[fwd]
    cross = pd.DataFrame({"u": g.node_id[ci], "ux": g.node_x[ci], "uy": g.node_y[ci],
                          "v": g.cross_j[fwd], "vx": g.cross_jx[fwd], "vy": g.cross_jy[fwd],
                          "w": g.cross_w[fwd]})
    out = pd.concat([out, cross], ignore_index=True)
    sea_rows = out["u"] == SEA
    out.loc[sea_rows, ["ux", "uy"]] = 0
    return out.astype({"u": "int64", "ux": "int64", "uy": "int64", "v": "int64",
                       "vx": "int64", "vy": "int64", "w": "float64"})


def tile_solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Reach of every own non-sea cell of a tile, given exact distances of its terminals.

    Seed rows carry ``seed`` = True and the terminal's distance in ``elevation_m``.
    """
    is_seed = pdf["seed"].to_numpy(bool)
    seeds_pdf = pdf[is_seed]
    g = TileGraph(pdf[~is_seed])
    n = g.n
    local = pd.Series(np.arange(n), index=g.node_id)
    seeds: dict[int, float] = {n: -math.inf}
    if len(seeds_pdf):
        idx = local.reindex(seeds_pdf["cell_id"].to_numpy()).to_numpy()
        for i, d in zip(idx, seeds_pdf["elevation_m"].to_numpy("float64")):
            if not np.isnan(i) and not np.isnan(d):
                seeds[int(i)] = float(d)
    dist = solve(n + 1, g.eu, g.ev, g.ew, seeds)[:n]
    reach = pd.Series(np.where(np.isinf(dist), np.nan, dist), index=g.node_id)
    cells = g.cells
    return pd.DataFrame({
        "cell_id": cells["cell_id"].to_numpy("int64"),
        "geoid": cells["geoid"].to_numpy(object),
        "elevation_m": cells["elevation_m"].to_numpy("float64"),
        "reach_m": reach.reindex(cells["cell_id"].to_numpy()).to_numpy("float64"),
        "area_m2": cells["area_m2"].to_numpy("float64"),
        "grid_x": cells["grid_x"].to_numpy("int64"),
        "grid_y": cells["grid_y"].to_numpy("int64"),
    })


# ---------------------------------------------------------------------------------------
# Levels above the tiles: explicit edge lists between border cells.

def _local_index(pdf: pd.DataFrame) -> tuple[pd.Series, np.ndarray, np.ndarray, np.ndarray]:
    ids = np.concatenate([pdf["u"].to_numpy("int64"), pdf["v"].to_numpy("int64")])
    xs = np.concatenate([pdf["ux"].to_numpy("int64"), pdf["vx"].to_numpy("int64")])
    ys = np.concatenate([pdf["uy"].to_numpy("int64"), pdf["vy"].to_numpy("int64")])
    uniq, first = np.unique(ids, return_index=True)
    return pd.Series(np.arange(len(uniq)), index=uniq), uniq, xs[first], ys[first]


def group_compress(pdf: pd.DataFrame) -> pd.DataFrame:
    """Compress one group's internal edges to its terminals (rows with role ``term``)."""
    edges = pdf[pdf["role"] == "edge"]
    terms = pdf[pdf["role"] == "term"]["u"].to_numpy("int64")
    local, ids, xs, ys = _local_index(pd.concat([edges, pdf[pdf["role"] == "term"]]))
    n = len(ids)
    eu = local.reindex(edges["u"].to_numpy()).to_numpy("int64")
    ev = local.reindex(edges["v"].to_numpy()).to_numpy("int64")
    terminal = np.zeros(n, dtype=bool)
    terminal[local.reindex(terms).to_numpy("int64")] = True
    if SEA in local.index:
        terminal[local[SEA]] = True
    comp = compress(n, eu, ev, edges["w"].to_numpy("float64"), terminal)
    rows = []
    for a, b, w in comp:
        if ids[b] == SEA:
            a, b = b, a
        rows.append((ids[a], xs[a], ys[a], ids[b], xs[b], ys[b], w))
    return pd.DataFrame(rows, columns=EDGE_COLUMNS).astype(
        {"u": "int64", "ux": "int64", "uy": "int64", "v": "int64", "vx": "int64",
         "vy": "int64", "w": "float64"})


def group_solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Distances of every node of one group from its seeds (role ``seed``, distance in
    ``w``) and the sea, over the group's internal edges (role ``edge``)."""
    edges = pdf[pdf["role"] == "edge"]
    seeds_pdf = pdf[pdf["role"] == "seed"]
    local, ids, xs, ys = _local_index(pdf)
    n = len(ids)
    eu = local.reindex(edges["u"].to_numpy()).to_numpy("int64")
    ev = local.reindex(edges["v"].to_numpy()).to_numpy("int64")
    seeds: dict[int, float] = {}
    if SEA in local.index:
        seeds[int(local[SEA])] = -math.inf
    for node, d in zip(seeds_pdf["u"].to_numpy("int64"), seeds_pdf["w"].to_numpy("float64")):
        if not np.isnan(d):
            seeds[int(local[node])] = float(d)
    dist = solve(n, eu, ev, edges["w"].to_numpy("float64"), seeds)
    keep = ids != SEA
    return pd.DataFrame({"u": ids[keep], "ux": xs[keep], "uy": ys[keep],
                         "dist": np.where(np.isinf(dist[keep]), np.nan, dist[keep])})


def ship_by_value() -> None:
    """Pickle these kernels by value, so executors need numpy and pandas but not this
    package on their Python path."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
