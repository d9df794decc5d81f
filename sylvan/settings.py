"""Constants of the inventory rules, kept in one frozen object.

The values below must equal those of the published method for results to agree:
species codes and their tie order, group membership, expansion factor, caps and
thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Species codes in tie order (first maximum wins in this order).
SPECIES_ORDER = ("aw", "bw", "pb", "lt", "sb", "sw", "pl", "fb", "dp", "sn")
# Conifer, deciduous and dead groups.
CONIFER = ("lt", "sb", "sw", "pl", "fb")
DECIDUOUS = ("aw", "pb", "bw")
DEAD = ("dp", "sn")
# Species that can carry merchantable volume: the eight live codes.
LIVE_SPECIES = ("aw", "bw", "pb", "lt", "sb", "sw", "pl", "fb")

# The 12 hex targets: group prefix x measure.
TARGET_MEASURES = (
    "GVOL_PRED_HA",
    "GMVOL_PRED_HA",
    "SPH_GT_5m",
    "BA_HA",
    "MBA_HA",
    "STEM_PER_M3",
)
HEX_TARGETS = tuple(f"{g}_{m}" for g in ("CON", "DEC") for m in TARGET_MEASURES)

# Compiled input stem -> alias of the group feature columns.
FEATURE_ALIASES = (
    ("GVPH", "GVOL_PRED_HA"),
    ("MVPH", "GMVOL_PRED_HA"),
    ("SPH", "SPH_GT_5m"),
    ("MSPH", "MERCH_SPH"),
    ("MTPM", "STEM_PER_M3"),
    ("BPH", "BA_HA"),
    ("MBPH", "MBA_HA"),
)

# Quadratic-mean-diameter constant (pi / 40000, as published).
QMD_CONSTANT = 0.0000785

# Height classes: [5,6], then right-closed 2 m classes up to (48,50].
HEIGHT_CLASS_MAX = 50.0


def height_class_bounds() -> list[tuple[int, int]]:
    """(lo, hi) of the 23 height classes: (5,6), (6,8), (8,10), ... (48,50)."""
    return [(5, 6)] + [(lo, lo + 2) for lo in range(6, 50, 2)]


def height_class_labels() -> list[str]:
    return [f"HT_{lo}_{hi}" for lo, hi in height_class_bounds()]


def height_class_midpoints() -> list[float]:
    """Class midpoints: 5.5 for HT_5_6, then 7, 9, ... 49."""
    return [(lo + hi) / 2 for lo, hi in height_class_bounds()]


@dataclass(frozen=True)
class InventoryRules:
    """Thresholds and caps of the estimate-selection and consistency rules."""

    multiplier: int = 25  # 400 m² hex -> hectare
    hex_area: float = 400.0
    min_trees_model: int = 5
    min_top_height_model: float = 7.0
    min_stems_model: float = 5.0
    min_merch_stems: float = 5.0
    stem_per_m3_low: float = 0.5
    stem_per_m3_high: float = 20.0
    stem_volume_product_cap: float = 2000.0
    cap_gross_volume: float = 850.0
    cap_density: float = 8000.0
    cap_basal_area: float = 85.0
    cap_merch_volume: float = 800.0
    cap_net_volume: float = 750.0
    cap_merch_density: float = 2000.0
    cap_merch_basal_area: float = 80.0
    min_stem_per_m3: float = 0.2
    # consistency repairs: (ratio numerator, denominator, cap, gap)
    repair_volume: tuple = ("GVPH", "MVPH", 850.0, 150.0)
    repair_density: tuple = ("SPH", "MSPH", 8000.0, 2000.0)
    repair_basal_area: tuple = ("BPH", "MBPH", 80.0, 25.0)
    # calibration caps
    con_cap_factor: float = 1.2
    other_cap_factor: float = 2.0
    # tree lists
    min_observed_dbh: int = 5
    max_listed_species: int = 300
    # crown closure
    canopy_percent: float = 60.0
    canopy_floor: float = 3.0
    species_order: tuple = field(default=SPECIES_ORDER)


RULES = InventoryRules()
