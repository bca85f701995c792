"""Small builders for the DuckDB statements that restate jobs over flat rows."""

from __future__ import annotations

DISTINCT_SCOUTING = "SELECT DISTINCT ON (run, luminosityBlock, event) * FROM scouting_events"
DISTINCT_L1NANO = "SELECT DISTINCT ON (run, luminosityBlock, event) * FROM l1nano_events"


def num(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def value_sql(x: str) -> str:
    """x as a double that DuckDB cannot reason about from Parquet statistics.

    DuckDB prunes row groups by min/max statistics that leave NaN out, so a test
    such as ``isnan(x)`` on a stored float can be folded to false.  A round trip
    through text (exact for doubles) hides the statistics.
    """
    return f"CAST(CAST(CAST({x} AS DOUBLE) AS VARCHAR) AS DOUBLE)"


def bin_sql(x: str, n: int, lo: float, hi: float) -> str:
    """The regular-axis bin of x: n for NaN or x >= hi, -1 below lo, else floor(n*(x-lo)/(hi-lo))."""
    x = value_sql(x)
    return (f"CASE WHEN isnan({x}) OR {x} >= {num(hi)} THEN {n} WHEN {x} < {num(lo)} THEN -1 "
            f"ELSE TRY_CAST(floor({num(n)} * ({x} - {num(lo)}) / ({num(hi)} - {num(lo)})) AS INTEGER) END")


def bit(path: str) -> str:
    return f"coalesce({path}, false)"


def cut_sql(prefix: str, lo_pt: float, eta: float) -> str:
    """Strict cleaning cuts on unnested fields ``{prefix}pt`` and ``{prefix}eta``, bounds in float32."""
    return (f"NOT isnan({prefix}pt) AND NOT isnan({prefix}eta) "
            f"AND {prefix}pt > CAST({lo_pt!r} AS FLOAT) AND {prefix}eta > CAST({-eta!r} AS FLOAT) "
            f"AND {prefix}eta < CAST({eta!r} AS FLOAT)")


KEY = "run, luminosityBlock, event"


def kept_sql(coll: str, lo_pt: float, eta: float, *, in_time: bool, fields: tuple[str, ...] = ("pt", "eta", "phi"),
             source: str = "ev") -> str:
    """Objects of ``coll`` passing strict cuts, one row each with its stored ``pos`` and its
    ``rank`` among the kept objects of its event (both from 0)."""
    names = list(dict.fromkeys([*fields, "pt", "eta", *(["bx"] if in_time else [])]))
    cols = ", ".join(f"unnest({coll}_{f}) AS {f}" for f in names)
    bx = "bx = 0 AND " if in_time else ""
    return f"""(SELECT {KEY}, {', '.join(fields)}, CAST(pos AS INTEGER) AS pos,
       CAST(row_number() OVER (PARTITION BY {KEY} ORDER BY pos) - 1 AS INTEGER) AS rank
  FROM (SELECT {KEY}, {cols}, unnest(range(len({coll}_pt))) AS pos FROM {source})
  WHERE {bx}{cut_sql('', lo_pt, eta)})"""


def wrap_sql(d: str) -> str:
    """An angle difference wrapped into [-pi, pi)."""
    two_pi = "(2 * pi())"
    return f"(({d}) + pi() - {two_pi} * floor((({d}) + pi()) / {two_pi}) - pi())"


def vector_sql(p: str, mass: str | None) -> tuple[str, str, str, str]:
    """Cartesian (x, y, z, t) of leg columns ``{p}pt``, ``{p}eta``, ``{p}phi`` (and a mass column)."""
    pt, eta, phi = (f"CAST({p}{f} AS DOUBLE)" for f in ("pt", "eta", "phi"))
    e = f"({pt} * cosh({eta}))"
    t = e if mass is None else f"sqrt({e} * {e} + CAST({mass} AS DOUBLE) * CAST({mass} AS DOUBLE))"
    return f"({pt} * cos({phi}))", f"({pt} * sin({phi}))", f"({pt} * sinh({eta}))", t


def pair_sql(m1: str | None, m2: str | None) -> dict[str, str]:
    """Pair observables of legs ``a_*`` and ``b_*``: mass (clamped), pt, deltaR."""
    xa, ya, za, ta = vector_sql("a_", m1)
    xb, yb, zb, tb = vector_sql("b_", m2)
    x, y, z, t = f"({xa} + {xb})", f"({ya} + {yb})", f"({za} + {zb})", f"({ta} + {tb})"
    deta = "(CAST(a_eta AS DOUBLE) - CAST(b_eta AS DOUBLE))"
    dphi = wrap_sql("CAST(a_phi AS DOUBLE) - CAST(b_phi AS DOUBLE)")
    return {
        "mass": f"sqrt(greatest({t} * {t} - {x} * {x} - {y} * {y} - {z} * {z}, 0))",
        "pt": f"sqrt({x} * {x} + {y} * {y})",
        "x": x, "y": y, "z": z,
        "deltaR": f"sqrt({deta} * {deta} + {dphi} * {dphi})",
    }
