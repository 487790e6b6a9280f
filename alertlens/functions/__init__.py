"""``Column -> Column`` building blocks, all compiled to built-in Spark expressions."""

from alertlens.functions.dates import (
    FRENCH_MONTHS,
    date_form,
    format_date_fr,
    parse_date,
    parse_serial,
    parse_year_first,
    repair_date_text,
    utc_date,
)
from alertlens.functions.geometry import (
    geojson_polygon_coordinates,
    label_point,
    polygons_from_rings,
    ring_signed_area,
)
from alertlens.functions.numbers import count_rows, parse_number, plain_number, sum_skip_nulls
from alertlens.functions.styling import (
    CLASS_COLOURS,
    DISTRICT_BREAKS,
    MISSING_COLOUR,
    REGION_BREAKS,
    class_colour,
    classify_breaks,
    feature_label,
    range_label,
    symbol_radius,
)
from alertlens.functions.text import (
    NULL_TOKENS,
    clean_cell,
    clean_identifier,
    fold_place,
    fold_text,
    header_identifier,
    html_escape,
    parent_code,
    replace_first,
    replace_first_col,
    squish_whitespace,
    transliterate_ascii,
)

__all__ = [
    "CLASS_COLOURS", "DISTRICT_BREAKS", "FRENCH_MONTHS", "MISSING_COLOUR", "NULL_TOKENS",
    "REGION_BREAKS", "class_colour", "classify_breaks", "clean_cell", "clean_identifier",
    "count_rows", "date_form", "feature_label", "fold_place", "fold_text", "format_date_fr",
    "geojson_polygon_coordinates", "header_identifier", "html_escape", "label_point",
    "parent_code", "parse_date", "parse_number", "parse_serial", "parse_year_first",
    "plain_number", "polygons_from_rings", "range_label", "repair_date_text", "replace_first",
    "replace_first_col", "ring_signed_area", "squish_whitespace", "sum_skip_nulls",
    "symbol_radius", "transliterate_ascii", "utc_date",
]
