"""Histogram filling as one pass over events.

Each histogram contributes, per event, an array of zero or more entries (an
event scalar is one entry, a collection variable one per object, a 2D
histogram one per aligned (x, y) couple).  All entries of all histograms are
concatenated into one ``array<bigint>`` per event (each fill packs the
histogram index and its bins into one long), and the selections an event
passes into one bitmask.  The plan is then

    scan -> derive (fills, mask) -> distinct events -> explode
         -> hash aggregate by (group, mask, packed fill)  [partial + final]
         -> expand mask to labels -> aggregate by label  [tiny]

so the big aggregate runs once whatever the number of selections, and the
shuffle carries only occupied bins.  With ``cutflow=True`` each event also adds
one counter entry, so the cutflow comes from the same scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.axes import Axis
from ..functions.objects import let
from ..session import checkpoint_root
from ..sources.tables import EVENT_KEY, distinct_events

VALUES = T.ArrayType(T.DoubleType())
# A fill is packed into one bigint: 21 bits each for the histogram index, bin_x + 1 and
# bin_y + 2 (0 when there is no y).  Eight bytes per entry keep the de-duplicating
# shuffle small and make the aggregation key a single long.
FIELD_BITS = 21
FIELD_MASK = (1 << FIELD_BITS) - 1
MAX_BINS = FIELD_MASK - 2
START = "start"


@dataclass(frozen=True)
class Values:
    """The entries one variable gives an event.

    Either one ``scalar`` per event (a null gives no entry), or one entry per
    element of the array ``objects`` (its field ``field``, or the element itself).
    Keeping the two apart lets a fill bin a scalar with plain expressions, which
    whole-stage code generation compiles, and an object array in a single
    ``transform``, instead of wrapping every value in arrays and lambdas.
    """

    scalar: Column | None = None
    objects: Column | None = None
    field: str | None = None

    def array(self) -> Column:
        """The entries as ``array<double>`` (used to pair variables in 2D histograms)."""
        if self.scalar is not None:
            return F.when(self.scalar.isNull(), F.array().cast(VALUES)).otherwise(F.array(self.scalar.cast("double")))
        if self.field is None:
            return F.coalesce(self.objects.cast(VALUES), F.array().cast(VALUES))
        field = self.field
        return F.coalesce(F.transform(self.objects, lambda o: o[field].cast("double")), F.array().cast(VALUES))


def values_of(scalar: Column) -> Values:
    """A scalar variable: one entry per event, none when null."""
    return Values(scalar=scalar)


def field_values(arr: Column, field: str) -> Values:
    """One entry per object of an object array: its field ``field``."""
    return Values(objects=arr, field=field)


def empty_fills() -> Column:
    return F.array().cast(T.ArrayType(T.LongType()))


def pack(index: int, bx: Column, by: Column | None = None) -> Column:
    """The packed fill of histogram ``index`` at bins (bx, by); null when bx is null."""
    code = F.lit(index << (2 * FIELD_BITS)).cast("bigint") + (bx.cast("bigint") + 1) * F.lit(1 << FIELD_BITS)
    return code if by is None else code + by.cast("bigint") + 2


def unpack(code: Column) -> tuple[Column, Column, Column]:
    """(histogram index, bin_x, bin_y) of a packed fill; bin_y is null for 1D."""
    h = F.shiftright(code, 2 * FIELD_BITS).cast("int")
    bx = (F.shiftright(code, FIELD_BITS).bitwiseAND(F.lit(FIELD_MASK)) - 1).cast("int")
    low = code.bitwiseAND(F.lit(FIELD_MASK))
    by = F.when(low != 0, low - 2).cast("int")
    return h, bx, by


@dataclass(frozen=True)
class Hist:
    """One histogram: its name and axes, and the per-event ``values`` of its x
    variable (and ``y_values`` of its y variable for 2D)."""

    name: str
    x_axis: Axis
    values: Values
    y_axis: Axis | None = None
    y_values: Values | None = None
    aligned: bool = False
    object: str | None = None

    @staticmethod
    def one_d(name: str, axis: Axis, values: Values, object: str | None = None) -> "Hist":
        return Hist(name, axis, values, object=object)

    @staticmethod
    def two_d(name: str, x_axis: Axis, xs: Values, y_axis: Axis, ys: Values, aligned: bool = False,
              object: str | None = None) -> "Hist":
        """2D entries: ``aligned`` pairs two fields of the same objects; otherwise every
        x is paired with every y, which repeats an event scalar against each object."""
        return Hist(name, x_axis, xs, y_axis, ys, aligned, object)

    def _fill(self, index: int, x: Column, y: Column | None = None) -> Column:
        bx = self.x_axis.bin(x.cast("double"))
        if y is None:
            return pack(index, bx)
        # an entry needs both values: a null on either side nulls the fill, which is dropped
        return pack(index, F.when(y.isNotNull(), bx), self.y_axis.bin(y.cast("double")))

    def fills(self, index: int) -> Column:
        """``array<bigint>`` of this histogram's packed fills for one event.

        A null value bins to null; :func:`fill` drops those after exploding.
        Scalars are binned with plain expressions; objects in one ``transform``.
        """
        xv, yv = self.values, self.y_values
        if yv is None:
            if xv.scalar is not None:
                return F.when(xv.scalar.isNull(), empty_fills()).otherwise(F.array(self._fill(index, xv.scalar)))
            return F.coalesce(F.transform(xv.objects, lambda o: self._fill(index, _field(o, xv.field))), empty_fills())
        if xv.scalar is not None and yv.scalar is not None:
            return F.when(xv.scalar.isNull() | yv.scalar.isNull(), empty_fills()).otherwise(
                F.array(self._fill(index, xv.scalar, yv.scalar)))
        if xv.scalar is not None:
            return F.when(xv.scalar.isNull(), empty_fills()).otherwise(F.coalesce(F.transform(
                yv.objects, lambda o: self._fill(index, xv.scalar, _field(o, yv.field))), empty_fills()))
        if yv.scalar is not None:
            return F.when(yv.scalar.isNull(), empty_fills()).otherwise(F.coalesce(F.transform(
                xv.objects, lambda o: self._fill(index, _field(o, xv.field), yv.scalar)), empty_fills()))
        if self.aligned:
            return F.coalesce(F.transform(xv.objects, lambda o: self._fill(
                index, _field(o, xv.field), _field(o, yv.field))), empty_fills())
        # two independent object arrays: every x with every y
        return F.coalesce(let(yv.array(), lambda ys: F.flatten(F.transform(xv.array(), lambda a: F.transform(
            ys, lambda b: self._fill(index, a, b))))), empty_fills())


def _field(o: Column, field: str | None) -> Column:
    return o[field] if field else o


@dataclass
class Filled:
    """Result of :func:`fill`: histogram rows and, when asked for, cutflow rows."""

    hists: DataFrame
    cutflow: DataFrame | None


def _passed(selections: list[tuple[str, Column]]) -> Column:
    """Indexes of the selections an event passes, in order."""
    passed = [F.when(F.coalesce(c, F.lit(False)), F.lit(i)) for i, (_, c) in enumerate(selections)]
    return F.array_compact(F.array(*passed)) if passed else F.array().cast("array<int>")


def _names(values: list[str | None], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("string") for v in values]), index + 1)


def fill(events: DataFrame, selections: list[tuple[str, Column]], hists: list[Hist], *,
         group: tuple[str, ...] = ("dataset",), key: tuple[str, ...] | None = EVENT_KEY,
         cutflow: bool = False, materialize: bool = False) -> Filled:
    """Fill ``hists`` under every selection in one pass over ``events``.

    An event counts under each selection it passes.  ``key`` names the event
    identity used to count copies once (None when rows are already distinct).
    Output columns: group columns, trigger, hist, object, bin_x, bin_y, n.
    ``materialize`` checkpoints the (small) per-mask counts, so writing both the
    histograms and the cutflow scans the events once.
    """
    labels = [label for label, _ in selections]
    if len(set(labels)) != len(labels):
        raise ValueError(f"repeated selection labels in {labels}")
    if len(hists) + 1 > FIELD_MASK:
        raise ValueError(f"at most {FIELD_MASK - 1} histograms per fill")
    for h in hists:
        for axis in (h.x_axis, h.y_axis):
            if axis is not None and axis.bins > MAX_BINS:
                raise ValueError(f"axis {axis.name} of {h.name} has more than {MAX_BINS} bins")
    passed = _passed(selections)
    # A plain OR (a null term is as good as false in a filter), so that stored-bit
    # tests reach the Parquet reader as one pushed predicate.
    any_sel = reduce(lambda a, b: a | b, [c for _, c in selections]) if selections else F.lit(False)
    parts = [h.fills(i) for i, h in enumerate(hists)]
    fills = F.concat(*parts) if len(parts) > 1 else (parts[0] if parts else empty_fills())
    if cutflow:
        # one counter entry per event, under the index after the last histogram
        counter = F.array(pack(len(hists), F.lit(0)))
        fills = F.when(F.coalesce(any_sel, F.lit(False)), F.concat(fills, counter)).otherwise(counter)
        base = events
    else:
        base = events.filter(any_sel)
    key_cols = list(key) if key else []
    derived = base.select(*group, *key_cols, passed.alias("_sel"), fills.alias("_fills"))
    if key:
        derived = distinct_events(derived, tuple(key_cols))
    # With its counter no event is without fills.  explode() would still add a filter on their number, which moves
    # down to the scan and derives every fill once more.
    each = F.explode_outer("_fills") if cutflow else F.explode("_fills")
    codes = (derived.select(*group, "_sel", each.alias("_code")).filter(F.col("_code").isNotNull())
             .groupBy(*group, "_sel", "_code").agg(F.count(F.lit(1)).alias("n")))
    h, bx, by = unpack(F.col("_code"))
    per_mask = codes.select(*group, "_sel", h.alias("h"), bx.alias("bx"), by.alias("by"), "n")
    if materialize:
        checkpoint_root(per_mask.sparkSession)
        per_mask = per_mask.checkpoint()
    return expand(per_mask, labels, hists, group, cutflow)


def expand(per_mask: DataFrame, labels: list[str], hists: list[Hist], group: tuple[str, ...],
           cutflow: bool) -> Filled:
    """Turn counts keyed by the passed selections into per-label histogram rows (and cutflow rows)."""
    k = len(labels)
    counter = len(hists)
    hist_rows = (per_mask.filter(F.col("h") < F.lit(counter))
                 .select(*group, "h", "bx", "by", "n", F.explode("_sel").alias("s"))
                 .groupBy(*group, "s", "h", "bx", "by").agg(F.sum("n").alias("n"))
                 .select(*group,
                         _names(labels, F.col("s")).alias("trigger"),
                         _names([h.name for h in hists], F.col("h")).alias("hist"),
                         _names([h.object for h in hists], F.col("h")).alias("object"),
                         F.col("bx").alias("bin_x"), F.col("by").alias("bin_y"),
                         F.col("n").cast("bigint").alias("n")))
    flow = None
    if cutflow:
        counts = per_mask.filter(F.col("h") == F.lit(counter))
        sums = [F.sum("n").alias("c_start")] + [
            F.sum(F.when(F.array_contains("_sel", i), F.col("n")).otherwise(0)).alias(f"c_{i}")
            for i in range(k)]
        per_group = counts.groupBy(*group).agg(*sums)
        pairs = F.array(F.struct(F.lit(START).alias("selection"), F.col("c_start").alias("n_events")),
                        *[F.struct(F.lit(label).alias("selection"), F.col(f"c_{i}").alias("n_events"))
                          for i, label in enumerate(labels)])
        flow = per_group.select(*group, F.inline(pairs)).select(*group, "selection",
                                                                 F.col("n_events").cast("bigint").alias("n_events"))
    return Filled(hist_rows, flow)


def cutflow(events: DataFrame, selections: list[tuple[str, Column]], *, group: tuple[str, ...] = ("dataset",),
            key: tuple[str, ...] | None = EVENT_KEY) -> DataFrame:
    """``start`` plus one independent count per selection, zero counts kept."""
    flags = [F.coalesce(c, F.lit(False)).alias(f"_s{i}") for i, (_, c) in enumerate(selections)]
    derived = events.select(*group, *(key or ()), *flags)
    if key:
        derived = distinct_events(derived, tuple(key))
    per_group = derived.groupBy(*group).agg(
        F.count(F.lit(1)).alias("c_start"), *[F.count_if(F.col(f"_s{i}")).alias(f"c_{i}") for i in range(len(selections))])
    pairs = F.array(F.struct(F.lit(START).alias("selection"), F.col("c_start").alias("n_events")),
                    *[F.struct(F.lit(label).alias("selection"), F.col(f"c_{i}").alias("n_events"))
                      for i, (label, _) in enumerate(selections)])
    return per_group.select(*group, F.inline(pairs)).select(*group, "selection",
                                                             F.col("n_events").cast("bigint").alias("n_events"))
