"""Joins that attribute payments and rentals to copies, films and stores.

The fact chain is payment -> rental -> inventory. Keys are not enforced, so
every link is an inner join that drops rows pointing nowhere; a NULL
rental_id never matches (plain equality, not null-safe).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.sources.warehouse import LoadedTables


def rented_copies(t: LoadedTables, rental_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rentals (one per rental_id) that reach an existing copy, with its film and store."""
    r = t["rental"].select("rental_id", "inventory_id", *rental_cols)
    inv = t["inventory"].select("inventory_id", "film_id", "store_id")
    return r.join(inv, "inventory_id")


def paid_copies(t: LoadedTables, payment_cols: tuple[str, ...] = ("amount",)) -> DataFrame:
    """Payments (one per payment_id) whose rental and copy exist, with film and store.

    Payment de-duplication and the payment-rental join share one exchange on
    rental_id; the copy lookup is a second join on inventory_id.
    """
    p = t.payments_by_rental().select("payment_id", "rental_id", *payment_cols)
    r = t.rentals_by_id().select("rental_id", "inventory_id")
    inv = t["inventory"].select("inventory_id", "film_id", "store_id")
    return p.join(r, "rental_id").join(inv, "inventory_id")


def paid_rentals(t: LoadedTables) -> DataFrame:
    """The payment -> rental -> inventory chain with all payment columns, film and store."""
    return paid_copies(t, ("renter_id", "staff_id", "amount", "payment_date"))


def film_category_names(t: LoadedTables) -> DataFrame:
    """(film_id, category) for each film_category row naming an existing category.

    Repeats stay: a film with two categories of one name gives that name twice.
    """
    fc = t["film_category"].select("film_id", "category_id")
    cat = t["category"].select("category_id", "name")
    return fc.join(cat, "category_id").select("film_id", "name")
