"""Exact point-in-polygon tests on decimal coordinates.

A point is inside when it is inside by the even-odd rule and lies on no edge
or vertex. For each edge a->b let

    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)

The point is on the edge when ``cross = 0`` and it lies in the edge's
envelope. The edge crosses the ray going east from the point when
``ay <= py < by`` and ``cross > 0``, or ``by <= py < ay`` and ``cross < 0``.
Inside means an odd number of crossings and no edge hit. The rule works for
concave and self-crossing outlines, and reversing or rotating the vertices or
repeating the first vertex at the end changes nothing.

The sign of ``cross`` decides everything. It is first computed in double
precision; with every coordinate below 1000 in magnitude the double result
is within 1e-8 of the exact value, so whenever its magnitude exceeds
``FAST_SIGN_MARGIN`` (1e-6) its sign is the exact sign. Only points within
that margin of an edge's line take the exact path: coordinates scaled by
10^15 to integers, products in ``decimal(38,0)``, so no digit is rounded away
and the zero test is exact; there is no division. The cheap comparisons
(envelope, y range of an edge) run on the unscaled ``decimal(18,15)`` values
first and short-circuit the rest.

Two forms are provided: ``strictly_inside`` unrolls a polygon given as a
parameter into one codegen-friendly Column; ``edges_column`` and
``strictly_inside_edges`` evaluate polygons stored in a table, one polygon per
row, with higher-order functions over its edge array.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_DIGITS = 15
_SCALE = Decimal(10) ** SCALE_DIGITS
_QUANTUM = Decimal(1).scaleb(-SCALE_DIGITS)

# Above this magnitude the double-precision cross product has the exact sign.
FAST_SIGN_MARGIN = 1e-6

# Cell size for the candidate join of trips to stored areas: 10 cells per degree.
AREA_CELLS_PER_DEGREE = 10


class PolygonError(ValueError):
    """Raised for a polygon parameter that cannot define an area."""


def _to_decimal(value) -> Decimal:
    if value is None:
        raise PolygonError("a vertex coordinate is null")
    # A float is taken by its shortest decimal form, as Spark casts a double.
    d = Decimal(repr(value)) if isinstance(value, float) else Decimal(value)
    d = d.quantize(_QUANTUM, rounding=ROUND_HALF_UP)
    if abs(d) >= 1000:
        raise PolygonError(f"vertex coordinate {value} is out of range")
    return d


def normalize_vertices(vertices: Iterable[Sequence]) -> list[tuple[Decimal, Decimal]]:
    """Vertices as (lon, lat) decimals with 15 places. At least three are required."""
    verts = [(_to_decimal(v[0]), _to_decimal(v[1])) for v in vertices]
    if len(verts) < 3:
        raise PolygonError(f"a polygon needs three or more vertices, got {len(verts)}")
    return verts


def _scaled(col: Column) -> Column:
    """A ``decimal(18,15)`` column as the integer count of 10^-15 units."""
    return (col * F.lit(_SCALE)).cast("decimal(20,0)")


def _dlit(value: Decimal) -> Column:
    return F.lit(value)


def _sign(fast: Column, exact) -> Column:
    """Sign of a cross product: from the double ``fast`` value when it is
    clearly away from zero, else from ``exact()`` (built only then)."""
    return F.when(F.abs(fast) > F.lit(FAST_SIGN_MARGIN), F.signum(fast)).otherwise(F.signum(exact()))


def strictly_inside(px: Column, py: Column, vertices: Iterable[Sequence]) -> Column:
    """True when (px, py) lies strictly inside the polygon given as a parameter.

    ``px`` and ``py`` are ``decimal(18,15)`` columns; a null coordinate gives null.
    """
    verts = normalize_vertices(vertices)
    xs = [v[0] for v in verts]
    ys = [v[1] for v in verts]
    envelope = px.between(_dlit(min(xs)), _dlit(max(xs))) & py.between(_dlit(min(ys)), _dlit(max(ys)))

    pxs, pys = _scaled(px), _scaled(py)
    pxd, pyd = px.cast("double"), py.cast("double")
    crossings = []
    on_edges = []
    n = len(verts)
    for i in range(n):
        (ax, ay), (bx, by) = verts[i], verts[(i + 1) % n]
        dx = int((bx - ax) * _SCALE)
        dy = int((by - ay) * _SCALE)
        axs, ays = int(ax * _SCALE), int(ay * _SCALE)

        def exact(dx=dx, dy=dy, axs=axs, ays=ays):
            return _dlit(Decimal(dx)) * (pys - _dlit(Decimal(ays))) - _dlit(Decimal(dy)) * (pxs - _dlit(Decimal(axs)))

        fast = F.lit(float(bx - ax)) * (pyd - F.lit(float(ay))) - F.lit(float(by - ay)) * (pxd - F.lit(float(ax)))
        sign = _sign(fast, exact)
        if dy > 0:
            crossings.append((py >= _dlit(ay)) & (py < _dlit(by)) & (sign > 0))
        elif dy < 0:
            crossings.append((py >= _dlit(by)) & (py < _dlit(ay)) & (sign < 0))
        on_edges.append(
            px.between(_dlit(min(ax, bx)), _dlit(max(ax, bx)))
            & py.between(_dlit(min(ay, by)), _dlit(max(ay, by)))
            & (sign == 0)
        )
    if crossings:
        parity = None
        for c in crossings:
            term = F.when(c, 1).otherwise(0)
            parity = term if parity is None else parity + term
        odd = (parity % 2) == 1
    else:
        odd = F.lit(False)
    on_edge = on_edges[0]
    for e in on_edges[1:]:
        on_edge = on_edge | e
    return envelope & odd & ~on_edge


def usable_vertices(vertices: Column) -> Column:
    """True when a stored vertex list can define a polygon: not null, three or
    more vertices and no vertex with a null lon or lat."""
    return (
        vertices.isNotNull()
        & (F.size(vertices) >= 3)
        & ~F.exists(vertices, lambda v: v.isNull() | v["lon"].isNull() | v["lat"].isNull())
    )


def edges_column(vertices: Column) -> Column:
    """Edge array of a stored polygon. Each edge holds its end points as
    ``decimal(18,15)``, their scaled integer forms and its envelope."""
    dec = "decimal(18,15)"
    n = F.size(vertices)

    def edge(i):
        a = vertices[i]
        b = vertices[(i + 1) % n]
        ax, ay = a["lon"].cast(dec), a["lat"].cast(dec)
        bx, by = b["lon"].cast(dec), b["lat"].cast(dec)
        return F.struct(
            ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"),
            _scaled(ax).alias("axs"), _scaled(ay).alias("ays"),
            (_scaled(bx) - _scaled(ax)).alias("dx"), (_scaled(by) - _scaled(ay)).alias("dy"),
            F.least(ax, bx).alias("minx"), F.greatest(ax, bx).alias("maxx"),
            F.least(ay, by).alias("miny"), F.greatest(ay, by).alias("maxy"),
            ax.cast("double").alias("axd"), ay.cast("double").alias("ayd"),
            (bx.cast("double") - ax.cast("double")).alias("dxd"), (by.cast("double") - ay.cast("double")).alias("dyd"),
        )

    return F.transform(F.sequence(F.lit(0), n - 1), edge)


def strictly_inside_edges(px: Column, py: Column, edges: Column) -> Column:
    """The even-odd test of ``strictly_inside`` against an edge array column
    made by ``edges_column``. The caller checks the envelope first."""
    pxs, pys = _scaled(px), _scaled(py)
    pxd, pyd = px.cast("double"), py.cast("double")

    def sign(e):
        fast = e["dxd"] * (pyd - e["ayd"]) - e["dyd"] * (pxd - e["axd"])
        return _sign(fast, lambda: e["dx"] * (pys - e["ays"]) - e["dy"] * (pxs - e["axs"]))

    def crosses(e):
        up = (e["dy"] > 0) & (py >= e["ay"]) & (py < e["by"]) & (sign(e) > 0)
        down = (e["dy"] < 0) & (py >= e["by"]) & (py < e["ay"]) & (sign(e) < 0)
        return up | down

    count = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))

    def hits(e):
        return px.between(e["minx"], e["maxx"]) & py.between(e["miny"], e["maxy"]) & (sign(e) == 0)

    return ((count % 2) == 1) & ~F.exists(edges, hits)


def cell_is_inside(cell_x: Column, cell_y: Column, edges: Column, cells_per_degree: int = AREA_CELLS_PER_DEGREE) -> Column:
    """Whether all of a grid cell lies inside a stored polygon (true) or outside
    (false), or an edge may touch the cell (null).

    An edge misses the cell if their envelopes are apart, or all four corners lie
    on one side of its line by more than ``FAST_SIGN_MARGIN``. A cell that every
    edge misses lies on one side of the outline, so one corner decides."""
    width = F.lit(Decimal(1) / cells_per_degree).cast("decimal(18,15)")
    left, low = ((c * width).cast("decimal(18,15)") for c in (cell_x, cell_y))
    right, high = (left + width).cast("decimal(18,15)"), (low + width).cast("decimal(18,15)")

    def may_touch(e):
        sides = [
            e["dxd"] * (y.cast("double") - e["ayd"]) - e["dyd"] * (x.cast("double") - e["axd"])
            for x in (left, right) for y in (low, high)
        ]
        apart = (e["maxx"] < left) | (e["minx"] > right) | (e["maxy"] < low) | (e["miny"] > high)
        return ~(apart | (F.least(*sides) > FAST_SIGN_MARGIN) | (F.greatest(*sides) < -FAST_SIGN_MARGIN))

    return F.when(~F.exists(edges, may_touch), strictly_inside_edges(left, low, edges))


def cell_index(coord: Column, cells_per_degree: int = AREA_CELLS_PER_DEGREE) -> Column:
    """Integer index of the grid cell holding a decimal coordinate (floor)."""
    return F.floor(coord * F.lit(Decimal(cells_per_degree))).cast("long")
