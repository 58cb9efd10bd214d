"""Brute-force computations in plain Python with exact fractions, for tests only."""

from __future__ import annotations

import re
from fractions import Fraction

NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
VERTEX = rf" *{NUM} +{NUM} *"
RING = rf"\({VERTEX}(?:,{VERTEX}){{3,}}\)"
POLY = rf"{RING}(?:,{RING})*"


def parse_rings(text):
    """Rings of exact Fraction vertices, or None when the text is not a polygon."""
    if not text or re.fullmatch(POLY, text) is None:
        return None
    rings = []
    for body in re.findall(r"\(([^()]*)\)", text):
        ring = [tuple(Fraction(v) for v in vertex.split()) for vertex in body.split(",")]
        if ring[0] != ring[-1]:
            return None
        rings.append(ring)
    return rings


def position(x, y, rings):
    """0 outside, 1 on an edge, 2 inside (even-odd over all rings), exactly."""
    x, y = Fraction(x), Fraction(y)
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return 1
            if (y1 > y) != (y2 > y):
                xint = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                if x < xint:
                    crossings += 1
    return 2 if crossings % 2 else 0


def planar_position(x, y, rings):
    """0 outside, 1 on an edge, 2 inside the first ring without the union of all others."""
    shell, *holes = (position(x, y, [ring]) for ring in rings)
    if shell == 0 or 2 in holes:
        return 0
    return 1 if shell == 1 or 1 in holes else 2


def rounded_mean(n, g):
    return ((200 * n + g) // (2 * g)) / 100 if g else None
