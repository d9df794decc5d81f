"""Stands against a search from hex to hex."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest

from sylvan.operators.stands import delineate_stands

SHAPES = "rings array<array<struct<x:double,y:double>>>"


def by_search(hexes: dict[str, list], types: dict[str, str | None]) -> dict[str, tuple[str, int]]:
    """(STAND_ID, N_HEXES) of each hex, by walking over shared edges."""
    at = defaultdict(set)
    edges = {h: {frozenset(e) for e in zip(ring, ring[1:]) if e[0] != e[1]} for h, ring in hexes.items()}
    for h, own in edges.items():
        for e in own:
            at[e].add(h)
    found = {}
    for start in sorted(hexes):
        if start in found:
            continue
        stand, open_ = {start}, [start]
        while open_:
            for e in edges[open_.pop()]:
                new = {h for h in at[e] if types.get(h) == types.get(start)} - stand
                stand |= new
                open_ += new
        found |= {h: (start, len(stand)) for h in stand}
    return found


def test_squares_worked_out_by_hand(spark):
    box = lambda x, y: [(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0), (x, y)]
    places = {"10": (0, 0), "9": (1, 0), "2": (2, 1), "3": (2, 2), "4": (5, 5), "5": (6, 5), "6": (5, 5)}  # 9 and 2 share a corner only
    hexes = spark.createDataFrame([(h, [box(float(x), float(y))]) for h, (x, y) in places.items()], f"HEXID string, {SHAPES}")
    types = spark.createDataFrame([("10", "C"), ("9", "C"), ("2", "C"), ("3", "D"), ("4", None)], "HEXID string, STAND_TYPE string")
    got = {r["HEXID"]: (r["STAND_ID"], r["N_HEXES"]) for r in delineate_stands(spark, hexes, types).collect()}
    assert got == {"10": ("10", 2), "9": ("10", 2), "2": ("2", 1), "3": ("3", 1), "4": ("4", 3), "5": ("4", 3), "6": ("4", 3)}


def test_no_hexes(spark):
    hexes = spark.createDataFrame([], f"HEXID string, {SHAPES}")
    assert delineate_stands(spark, hexes, spark.createDataFrame([], "HEXID string, STAND_TYPE string")).count() == 0
