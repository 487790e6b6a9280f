"""Map styling functions: class breaks, colours, tooltips and legend labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertlens.functions.numbers import plain_number
from alertlens.functions.text import html_escape

# Lower bounds of the household classes per level; the last class is open.
DISTRICT_BREAKS = (0.0, 1000.0, 5000.0, 10000.0, 20000.0)
REGION_BREAKS = (0.0, 10000.0, 30000.0, 50000.0, 100000.0)

# Fill colours of classes 1 to 5: five samples at 0, 1/4, 1/2, 3/4 and 1 of the
# six-stop ramp #FCE3E4 #FAD3D4 #F8BABB #F6A9AA #F49495 #EE5859.
CLASS_COLOURS = ("#FCE3E4", "#F9CCCD", "#F7B1B2", "#F4999A", "#EE5859")
# Colour of a missing or negative value, and of the base layer.
MISSING_COLOUR = "#808080"

# Tooltip of a feature: bold name, households, alerts.
LABEL_TEMPLATE = (
    "<div><b>%s </b> </div>"
    "<div>Ménages déplacés (alerte): %s</div>"
    "<div>Nombre d'alertes: %s </div>"
)


def classify_breaks(value: Column, breaks: Sequence[float]) -> Column:
    """Class 1..k of ``value`` for lower bounds ``breaks``, closed on the left.

    A value on a break goes to the upper class; negative or null values give null.
    """
    lows = F.array(*[F.lit(float(b)) for b in breaks])
    n = F.size(F.filter(lows, lambda b: b <= value))
    return F.when(value.isNotNull() & (n > 0), n).cast("int")


def class_colour(cls: Column, colours: Sequence[str] = CLASS_COLOURS,
                 missing: str = MISSING_COLOUR) -> Column:
    """Fill colour of a class, grey when the class is null or out of range."""
    palette = F.array(*[F.lit(c) for c in colours])
    in_range = cls.isNotNull() & (cls >= 1) & (cls <= len(colours))
    return F.coalesce(F.when(in_range, F.element_at(palette, cls)), F.lit(missing))


def feature_label(name: Column, total: Column, count: Column) -> Column:
    """Three-part HTML tooltip: escaped name, households as plain digits, alert count."""
    return F.format_string(
        LABEL_TEMPLATE,
        F.coalesce(html_escape(name), F.lit("")),
        plain_number(total),
        count.cast("string"),
    )


def symbol_radius(measure: Column, factor: float = 5.0) -> Column:
    """Circle radius in metres, linear in the measure."""
    return measure.cast("double") * F.lit(float(factor))


def range_label(lower: Column, upper: Column) -> Column:
    """Legend text such as ``0 – 1,000`` or ``20,000 – Inf``."""
    return F.concat(
        F.format_number(lower, 0),
        F.lit(" – "),
        F.coalesce(F.format_number(upper, 0), F.lit("Inf")),
    )
