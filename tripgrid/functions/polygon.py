"""Polygons given as WKT ring text, and the planar containment of grid cells.

A polygon is written ``(x y,x y,...)``: one or more rings joined by commas,
each ring at least four vertices with the last equal to the first. Vertices
are not range-checked. A cell is *on the boundary* when it lies on an edge of
any ring; otherwise it is *inside* when a ray from it crosses ring edges an
odd number of times over all rings (even-odd rule, so holes and ring
direction need no special care), else *outside*.

Positions are scored outside 0, boundary 1, inside 2. A trip is kept when the
scores of its origin and destination cells add up to at least 3: both inside,
or one inside and one on the boundary.

Polygons from parameters are parsed on the driver into literal edge arrays;
polygons stored in data are parsed with the same grammar by native
expressions. Either way one test serves both: it looks only at the edges that
reach the cell's latitude.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.points import NUMBER

OUTSIDE, BOUNDARY, INSIDE = 0, 1, 2

_VERTEX = rf" *{NUMBER} +{NUMBER} *"
_RING = rf"\({_VERTEX}(?:,{_VERTEX}){{3,}}\)"
# Whole polygon text: rings joined by commas and nothing outside them.
POLYGON_PATTERN = rf"^{_RING}(?:,{_RING})*$"

_RING_BODY = r"\(([^()]*)\)"
_VERTEX_ONLY = rf"^{_VERTEX}\z"


@dataclass(frozen=True)
class Polygon:
    """Rings of (x, y) vertices; each ring is closed."""

    rings: tuple[tuple[tuple[float, float], ...], ...]
    text: str

    @property
    def edges(self) -> list[tuple[int, float, float, float, float]]:
        out = []
        for r, ring in enumerate(self.rings):
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                out.append((r, x1, y1, x2, y2))
        return out

    @property
    def envelope(self) -> tuple[float, float, float, float]:
        xs = [x for ring in self.rings for x, _ in ring]
        ys = [y for ring in self.rings for _, y in ring]
        return min(xs), max(xs), min(ys), max(ys)


def parse_polygon(text: str) -> Polygon:
    """Parse and check polygon ring text; raise ``ValueError`` when it is bad."""
    if text is None or not isinstance(text, str) or text == "":
        raise ValueError("polygon text is empty")
    if re.fullmatch(POLYGON_PATTERN, text) is None:
        raise ValueError(f"not a polygon: {text[:80]!r}")
    rings = []
    for body in re.findall(_RING_BODY, text):
        ring = []
        for vertex in body.split(","):
            x, y = vertex.split()
            ring.append((float(x), float(y)))
        if any(v != v or abs(v) == float("inf") for xy in ring for v in xy):
            raise ValueError("polygon vertex is not finite")
        if ring[0] != ring[-1]:
            raise ValueError("polygon ring is not closed")
        rings.append(tuple(ring))
    return Polygon(tuple(rings), text)


def as_polygon(box: str | Polygon) -> Polygon:
    """A polygon given as such or as ring text."""
    return box if isinstance(box, Polygon) else parse_polygon(box)


def _edge_struct(ring: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.struct(ring.alias("ring"), x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))


def edges_literal(polygon: Polygon) -> Column:
    """Edge array of a parsed polygon as a literal column."""
    return F.array(
        *[
            _edge_struct(F.lit(r), F.lit(float(a)), F.lit(float(b)), F.lit(float(c)), F.lit(float(d)))
            for r, a, b, c, d in polygon.edges
        ]
    )


def _ring_vertices(text: Column) -> Column:
    rings = F.regexp_extract_all(text, F.lit(_RING_BODY), F.lit(1))

    def vertex(v: Column) -> Column:
        parts = F.split(F.trim(v), " +")
        return F.struct(
            F.get(parts, 0).try_cast("double").alias("x"),
            F.get(parts, 1).try_cast("double").alias("y"),
        )

    return F.transform(rings, lambda r: F.transform(F.split(r, ","), vertex))


def polygon_is_valid(text: Column) -> Column:
    """True when the text is a polygon of closed rings with finite vertices.

    Checked piecewise rather than with one pattern over the whole text, so a
    ring of hundreds of vertices costs one short match per vertex: the rings
    joined back with commas must give the text (nothing outside them), every
    ring has at least four ``x y`` vertices, and its last equals its first.
    """
    rings = F.regexp_extract_all(text, F.lit(_RING_BODY), F.lit(1))
    rebuilt = F.array_join(F.transform(rings, lambda r: F.concat(F.lit("("), r, F.lit(")"))), ",")
    verts = _ring_vertices(text)

    def ring_ok(body: Column) -> Column:
        parts = F.split(body, ",")
        return (F.size(parts) >= 4) & F.forall(parts, lambda v: v.rlike(_VERTEX_ONLY))

    def closed(ring: Column) -> Column:
        first = F.get(ring, 0)
        last = F.get(ring, F.size(ring) - 1)
        finite = F.forall(
            ring, lambda v: (F.abs(v["x"]) < F.lit(float("inf"))) & (F.abs(v["y"]) < F.lit(float("inf")))
        )
        return (first["x"] == last["x"]) & (first["y"] == last["y"]) & finite

    shape_ok = F.coalesce((F.size(rings) > 0) & (rebuilt == text) & F.forall(rings, ring_ok), F.lit(False))
    return shape_ok & F.when(shape_ok, F.forall(verts, closed)).otherwise(F.lit(False))


def edges_from_text(text: Column) -> Column:
    """Edge array of polygon text held in data; use only where it is valid."""
    verts = _ring_vertices(text)
    return F.flatten(
        F.transform(
            verts,
            lambda vs, r: F.transform(
                F.sequence(F.lit(1), F.size(vs) - 1),
                lambda i: _edge_struct(
                    r, F.get(vs, i - 1)["x"], F.get(vs, i - 1)["y"], F.get(vs, i)["x"], F.get(vs, i)["y"]
                ),
            ),
        )
    )


def envelope_from_edges(edges: Column) -> Column:
    """struct<xmin, xmax, ymin, ymax> of an edge array."""
    return F.struct(
        F.array_min(F.transform(edges, lambda e: e["x1"])).alias("xmin"),
        F.array_max(F.transform(edges, lambda e: e["x1"])).alias("xmax"),
        F.array_min(F.transform(edges, lambda e: e["y1"])).alias("ymin"),
        F.array_max(F.transform(edges, lambda e: e["y1"])).alias("ymax"),
    )


#: Coordinates below 10**10 with up to 16 decimals, as text and doubles give them.
_EXACT = "decimal(26,16)"
#: Holds whole products of their differences with the same decimals, and still one digit more when added up.
_SUM = "decimal(37,16)"
#: Share of the squared size of the coordinates by which a cross product in doubles may be off.
_ROUNDING = 1e-15


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _exact_sign(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Sign of a * b - c * d for decimals whose whole products would need more than 38 digits.

    Each factor is cut into a whole number and a rest below 1. Only the product of two rests has more than 16 decimals;
    being below 1, it matters only where all else nearly cancels out.
    """

    def sign(parts: Column) -> Column:
        (a1, a0), (b1, b0), (c1, c0), (d1, d0) = ((parts[f"{n}1"], parts[f"{n}0"]) for n in "abcd")
        whole = (a1 * b1 - c1 * d1).cast(_SUM)
        mixed = (a1 * b0 + a0 * b1 - c1 * d0 - c0 * d1).cast(_SUM)
        rests = a0 * b0 - c0 * d0
        return _let(whole + mixed, lambda t: F.when(F.abs(t) >= 1, F.sign(t)).otherwise(F.sign(t.cast("decimal(34,32)") + rests)))

    factors = {"a": a, "b": b, "c": c, "d": d}
    parts = [F.floor(v).cast("decimal(11,0)").alias(f"{n}1") for n, v in factors.items()]
    parts += [(v - F.floor(v)).cast("decimal(16,16)").alias(f"{n}0") for n, v in factors.items()]
    return _let(F.struct(*parts), sign)


def _side(px: Column, py: Column, e: Column) -> Column:
    """Sign of the cross product of an edge and a point: 0 when the point is on the edge's line.

    Doubles decide unless the product is nearly zero; then decimals do, so that a point on a slanted edge with
    fractional ends is found. Coordinates that such decimals can't hold keep the answer of the doubles.
    """

    def factors(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> list[Column]:
        return [x2 - x1, y - y1, y2 - y1, x - x1]

    values = [px, py, e["x1"], e["y1"], e["x2"], e["y2"]]
    exact = [v.try_cast(_EXACT) for v in values]
    held = reduce(Column.__and__, [d.cast("double") == v for d, v in zip(exact, values)])
    a, b, c, d = factors(*values)
    rough = a * b - c * d
    size = reduce(Column.__add__, [F.abs(v) for v in values])
    near = F.abs(rough) <= _ROUNDING * size * size
    return F.when(near & F.coalesce(held, F.lit(False)), _exact_sign(*factors(*exact))).otherwise(F.sign(rough))


def _hits(lon: Column, lat: Column, edges: Column) -> Column:
    """Per edge that reaches the point's latitude: its ring, whether the point is on it, and whether a ray crosses it.

    The ray runs from the point towards greater longitudes; an edge counts at its lower end but not at its upper one.
    """
    px, py = lon.cast("double"), lat.cast("double")
    reaching = F.filter(edges, lambda e: (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))

    def hit(e: Column) -> Column:
        in_span = (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        straddles = (e["y1"] > py) != (e["y2"] > py)
        return _let(
            _side(px, py, e),
            lambda side: F.struct(
                e["ring"].alias("ring"),
                ((side == 0) & in_span).alias("on"),
                (straddles & ((side > 0) == (e["y2"] > e["y1"]))).alias("crossed"),
            ),
        )

    return F.transform(reaching, hit)


def _odd(crossed: Column) -> Column:
    return F.size(crossed) % 2 == 1


def _position(hits: Column) -> Column:
    """Position by the even-odd rule over all the edges given."""
    return (
        F.when(F.exists(hits, lambda e: e["on"]), F.lit(BOUNDARY))
        .when(_odd(F.filter(hits, lambda e: e["crossed"])), F.lit(INSIDE))
        .otherwise(F.lit(OUTSIDE))
    )


def cell_position(lon: Column, lat: Column, edges: Column) -> Column:
    """Position of point (lon, lat) against a polygon's edges: 0, 1 or 2, by the even-odd rule over all rings."""
    return _let(_hits(lon, lat, edges), _position)


def cell_position_planar(lon: Column, lat: Column, edges: Column) -> Column:
    """Position under planar-geometry rules: the first ring is the shell, from which the union of all others is cut out.

    The point's position is found for each ring alone. Outside the shell or inside any hole it is outside, whatever
    edges of other rings it lies on; else it is on the boundary when it lies on any edge, and inside when on none.
    """

    def position(hits: Column) -> Column:
        def of_ring(ring: Column) -> Column:
            return _position(F.filter(hits, lambda e: e["ring"] == ring))

        rings = F.array_distinct(F.transform(F.filter(hits, lambda e: e["ring"] > 0), lambda e: e["ring"]))
        both = F.struct(of_ring(F.lit(0)).alias("shell"), F.transform(rings, of_ring).alias("holes"))
        return _let(
            both,
            lambda p: F.when((p["shell"] == OUTSIDE) | F.exists(p["holes"], lambda h: h == INSIDE), F.lit(OUTSIDE))
            .when((p["shell"] == BOUNDARY) | F.exists(p["holes"], lambda h: h == BOUNDARY), F.lit(BOUNDARY))
            .otherwise(F.lit(INSIDE)),
        )

    return _let(_hits(lon, lat, edges), position)


def position_name(position: Column) -> Column:
    return (
        F.when(position == INSIDE, F.lit("inside"))
        .when(position == BOUNDARY, F.lit("boundary"))
        .otherwise(F.lit("outside"))
    )
