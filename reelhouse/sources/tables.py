"""Declared schemas of the rental warehouse and readers for its raw export files.

One specification per table drives everything else: the typed read of the
raw export, the loaded (warehouse) schema, the clustering key used when a
table is written, and the documented parent relationships audited after a
load.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
BIN = T.BinaryType()
TS = T.TimestampNTZType()
RATE = T.DecimalType(4, 2)
MONEY = T.DecimalType(5, 2)
STR_ARRAY = T.ArrayType(T.StringType(), True)


@dataclass(frozen=True)
class TableSpec:
    """Columns in declared order, the clustering key, and load-time changes."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    # Columns present in the export but not in the warehouse (binary blobs).
    dropped: tuple[str, ...] = ()
    # Columns whose warehouse type differs from the export type.
    retyped: dict[str, T.DataType] = field(default_factory=dict)
    # True when the export may deliver the same row more than once; the
    # promise for such tables is that rows equal in the key are copies.
    repeats: bool = False

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def loaded_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c, self.retyped.get(c, t), True)
                for c, t in self.columns
                if c not in self.dropped
            ]
        )

    @property
    def loaded_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.dropped]


TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "film",
            (
                ("film_id", LONG),
                ("title", STR),
                ("description", STR),
                ("release_year", INT),
                ("language_id", LONG),
                ("original_language_id", LONG),
                ("rental_duration", SHORT),
                ("rental_rate", RATE),
                ("length", INT),
                ("replacement_cost", MONEY),
                ("rating", STR),
                ("special_features", STR),
                ("last_update", TS),
            ),
            key=("film_id",),
            retyped={"special_features": STR_ARRAY},
        ),
        TableSpec(
            "actor",
            (("actor_id", LONG), ("first_name", STR), ("last_name", STR), ("last_update", TS)),
            key=("actor_id",),
        ),
        TableSpec(
            "film_actor",
            (("actor_id", LONG), ("film_id", LONG), ("last_update", TS)),
            key=("actor_id", "film_id"),
        ),
        TableSpec(
            "category",
            (("category_id", LONG), ("name", STR), ("last_update", TS)),
            key=("category_id",),
        ),
        TableSpec(
            "film_category",
            (("film_id", LONG), ("category_id", LONG), ("last_update", TS)),
            key=("film_id", "category_id"),
        ),
        TableSpec(
            "store",
            (
                ("store_id", LONG),
                ("manager_staff_id", LONG),
                ("address_id", LONG),
                ("last_update", TS),
            ),
            key=("store_id",),
        ),
        TableSpec(
            "staff",
            (
                ("staff_id", LONG),
                ("first_name", STR),
                ("last_name", STR),
                ("address_id", LONG),
                ("picture", BIN),
                ("email", STR),
                ("store_id", LONG),
                ("active", SHORT),
                ("username", STR),
                ("password", STR),
                ("last_update", TS),
            ),
            key=("staff_id",),
            dropped=("picture",),
        ),
        TableSpec(
            "renter",
            (
                ("renter_id", LONG),
                ("store_id", LONG),
                ("first_name", STR),
                ("last_name", STR),
                ("email", STR),
                ("address_id", LONG),
                ("active", SHORT),
                ("create_date", TS),
                ("last_update", TS),
            ),
            key=("renter_id",),
        ),
        TableSpec(
            "address",
            (
                ("address_id", LONG),
                ("address", STR),
                ("address2", STR),
                ("district", STR),
                ("city_id", LONG),
                ("city", STR),
                ("country_id", LONG),
                ("country", STR),
                ("postal_code", STR),
                ("phone", STR),
                ("location", BIN),
                ("last_update", TS),
            ),
            key=("address_id",),
            dropped=("location",),
        ),
        TableSpec(
            "inventory",
            (("inventory_id", LONG), ("film_id", LONG), ("store_id", LONG), ("last_update", TS)),
            key=("inventory_id",),
        ),
        TableSpec(
            "rental",
            (
                ("rental_id", LONG),
                ("rental_date", TS),
                ("inventory_id", LONG),
                ("renter_id", LONG),
                ("return_date", TS),
                ("staff_id", LONG),
                ("last_update", TS),
            ),
            key=("rental_id",),
            repeats=True,
        ),
        TableSpec(
            "payment",
            (
                ("payment_id", LONG),
                ("renter_id", LONG),
                ("staff_id", LONG),
                ("rental_id", LONG),
                ("amount", MONEY),
                ("payment_date", TS),
                ("last_update", TS),
            ),
            key=("payment_id",),
            repeats=True,
        ),
    ]
}

# What a column holds when an insert leaves it out, as SQL; last_update takes the time of the insert.
COLUMN_DEFAULTS = {
    ("film", "rental_duration"): "3",
    ("film", "rental_rate"): "4.99",
    ("film", "replacement_cost"): "19.99",
    ("film", "rating"): "'G'",
    ("staff", "active"): "1",
    ("renter", "active"): "1",
}

# Columns that tell who a person is or where they live.
PERSONAL = {
    "staff": ("first_name", "last_name", "email", "username", "password"),
    "renter": ("first_name", "last_name", "email"),
    "address": ("address", "address2", "postal_code", "phone"),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)


@dataclass(frozen=True)
class Relationship:
    """A documented (unenforced) reference from a child column to a parent key."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The documented relationships between the twelve tables, child first.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("film_actor", "actor_id", "actor", "actor_id"),
    Relationship("film_actor", "film_id", "film", "film_id"),
    Relationship("film_category", "film_id", "film", "film_id"),
    Relationship("film_category", "category_id", "category", "category_id"),
    Relationship("store", "manager_staff_id", "staff", "staff_id"),
    Relationship("store", "address_id", "address", "address_id"),
    Relationship("staff", "address_id", "address", "address_id"),
    Relationship("staff", "store_id", "store", "store_id"),
    Relationship("renter", "store_id", "store", "store_id"),
    Relationship("renter", "address_id", "address", "address_id"),
    Relationship("inventory", "film_id", "film", "film_id"),
    Relationship("inventory", "store_id", "store", "store_id"),
    Relationship("rental", "inventory_id", "inventory", "inventory_id"),
    Relationship("rental", "renter_id", "renter", "renter_id"),
    Relationship("rental", "staff_id", "staff", "staff_id"),
    Relationship("payment", "renter_id", "renter", "renter_id"),
    Relationship("payment", "staff_id", "staff", "staff_id"),
    Relationship("payment", "rental_id", "rental", "rental_id"),
)


def table_path(root: str, name: str) -> str:
    """Location of one exported table below an export folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table with its declared schema (nothing inferred)."""
    spec = TABLES[name]
    return spark.read.schema(spec.raw_schema).parquet(table_path(root, name))


class Tables:
    """Lazy, cached access to the raw export tables below one folder.

    Reading is lazy: only the tables and columns a plan touches are scanned,
    and Catalyst prunes columns and pushes filters into each Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]

    def names(self) -> Iterable[str]:
        return TABLE_NAMES


class FrameTables(Tables):
    """The same interface over DataFrames already in hand (tests, pipelines)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._cache = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        return self._cache[name]
