"""Row conversions applied when raw exports are loaded into the warehouse."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.text import set_to_array

# The warehouse's column defaults for film, applied to omitted or NULL values.
FILM_DEFAULTS = {
    "rental_duration": (3, "smallint"),
    "rental_rate": (Decimal("4.99"), "decimal(4,2)"),
    "replacement_cost": (Decimal("19.99"), "decimal(5,2)"),
    "rating": ("G", "string"),
}


def apply_defaults(df: DataFrame, defaults: dict[str, tuple[object, str]]) -> DataFrame:
    """Replace NULL in each defaulted column by its default; add missing columns."""
    cols = {}
    for name, (value, typ) in defaults.items():
        lit = F.lit(value).cast(typ)
        cols[name] = F.coalesce(F.col(name).cast(typ), lit) if name in df.columns else lit
    return df.withColumns(cols)


def clean_film_rows(film: DataFrame) -> DataFrame:
    """Raw film rows in loaded form: feature SET text as an array, defaults filled."""
    out = apply_defaults(film, FILM_DEFAULTS)
    if "special_features" in film.columns and not isinstance(film.schema["special_features"].dataType, T.ArrayType):
        out = out.withColumn("special_features", set_to_array("special_features"))
    return out.select(*film.columns)
