"""Brute-force statements of the spatial jobs, in NumPy over the whole tables.

They follow the definitions directly: every cell centre is tested against every
hex ring whose bounding box holds it, and zone overlaps are measured by
clipping each zone ring against each hex with Sutherland-Hodgman in Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def ring_xy(ring) -> np.ndarray:
    return np.array([[p["x"], p["y"]] for p in ring], dtype=float)


def points_in_ring(ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(inside or on the boundary, on the boundary) for arrays of points."""
    inside = np.zeros(len(x), dtype=bool)
    on = np.zeros(len(x), dtype=bool)
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        on |= (cross == 0) & (x >= min(ax, bx)) & (x <= max(ax, bx)) & (y >= min(ay, by)) & (y <= max(ay, by))
        straddle = (ay > y) != (by > y)
        with np.errstate(divide="ignore", invalid="ignore"):
            xi = ax + (y - ay) * (bx - ax) / (by - ay)
        inside ^= straddle & (x < xi)
    return inside | on, on


def assign_cells(cells: pd.DataFrame, hexes: pd.DataFrame) -> pd.DataFrame:
    """``px, py, HEXID``: the hex holding each cell centre, ties to the smaller id."""
    cx = cells["px"].to_numpy(dtype=float) + 0.5
    cy = cells["py"].to_numpy(dtype=float) + 0.5
    best = np.full(len(cells), None, dtype=object)
    for hexid, rings in zip(hexes["HEXID"], hexes["rings"]):
        r = ring_xy(rings[0])
        box = (cx >= r[:, 0].min()) & (cx <= r[:, 0].max()) & (cy >= r[:, 1].min()) & (cy <= r[:, 1].max())
        idx = np.nonzero(box)[0]
        if len(idx) == 0:
            continue
        hit, _ = points_in_ring(r, cx[idx], cy[idx])
        for i in idx[hit]:
            if best[i] is None or hexid < best[i]:
                best[i] = hexid
    out = cells.assign(HEXID=best)
    return out[out["HEXID"].notna()]


def _clip(subject: list, a, b, sign: float) -> list:
    out = []
    n = len(subject)
    for i in range(n):
        cur, prev = subject[i], subject[i - 1]
        sc = sign * ((b[0] - a[0]) * (cur[1] - a[1]) - (b[1] - a[1]) * (cur[0] - a[0]))
        sp = sign * ((b[0] - a[0]) * (prev[1] - a[1]) - (b[1] - a[1]) * (prev[0] - a[0]))
        if sc >= 0:
            if sp < 0:
                t = sp / (sp - sc)
                out.append((prev[0] + t * (cur[0] - prev[0]), prev[1] + t * (cur[1] - prev[1])))
            out.append(cur)
        elif sp >= 0:
            t = sp / (sp - sc)
            out.append((prev[0] + t * (cur[0] - prev[0]), prev[1] + t * (cur[1] - prev[1])))
    return out


def _area(poly: list) -> float:
    if len(poly) < 3:
        return 0.0
    s = 0.0
    for i in range(len(poly)):
        x1, y1 = poly[i]
        x2, y2 = poly[(i + 1) % len(poly)]
        s += x1 * y2 - x2 * y1
    return abs(s) / 2.0


def overlap_area(zone_rings, hex_ring) -> float:
    """Area of (outer ring minus holes) intersected with a convex hex."""
    h = [tuple(p) for p in ring_xy(hex_ring)]
    signed = sum(h[i][0] * h[i + 1][1] - h[i + 1][0] * h[i][1] for i in range(len(h) - 1))
    sign = 1.0 if signed > 0 else -1.0
    areas = []
    for ring in zone_rings:
        poly = [tuple(p) for p in ring_xy(ring)][:-1]
        for j in range(len(h) - 1):
            if not poly:
                break
            poly = _clip(poly, h[j], h[j + 1], sign)
        areas.append(_area(poly))
    return areas[0] - sum(areas[1:]) if areas else 0.0


def zone_overlay(hexes: pd.DataFrame, zones: pd.DataFrame, min_area: float = 1e-6) -> pd.DataFrame:
    rows = []
    for hexid, hrings in zip(hexes["HEXID"], hexes["rings"]):
        hr = hrings[0]
        hx = ring_xy(hr)
        for z in zones.itertuples():
            zr = ring_xy(z.rings[0])
            if (hx[:, 0].max() <= zr[:, 0].min() or hx[:, 0].min() >= zr[:, 0].max()
                    or hx[:, 1].max() <= zr[:, 1].min() or hx[:, 1].min() >= zr[:, 1].max()):
                continue
            a = overlap_area(z.rings, hr)
            if a > min_area:
                rows.append((hexid, z.zone_id, z.layer, z.code, a))
    return pd.DataFrame(rows, columns=["HEXID", "zone_id", "layer", "code", "OVERLAP_AREA"])
