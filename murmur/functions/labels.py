"""Label vocabularies and product-name standardisation."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.text import col_of

# Configured product labels, in class-index order.
PRODUCT_LABELS = [
    "checking or savings account",
    "credit / debt management & repair services",
    "credit / prepaid card services",
    "money transfers",
    "mortgage",
    "payday loan",
    "student loan",
    "vehicle loan",
]

# Configured department labels, in class-index order.
DEPARTMENT_LABELS = [
    "customer relations and compliance",
    "loans and credit",
    "fraud and security",
    "account services",
    "payments and transactions",
]

LABELS_BY_TARGET = {"product": PRODUCT_LABELS, "department": DEPARTMENT_LABELS}

# The catch-all product dropped from training data (compared after lower-casing).
CATCH_ALL_PRODUCT = "other financial service"

# Lower-cased raw product names and the standard product each one maps to.
PRODUCT_SYNONYMS = {
    "credit reporting": "credit / debt management & repair services",
    "credit reporting or other personal consumer reports": "credit / debt management & repair services",
    "credit reporting, credit repair services, or other personal consumer reports": "credit / debt management & repair services",
    "debt or credit management": "credit / debt management & repair services",
    "debt collection": "credit / debt management & repair services",
    "money transfer, virtual currency, or money service": "money transfers",
    "bank account or service": "checking or savings account",
    "payday loan, title loan, or personal loan": "payday loan",
    "payday loan, title loan, personal loan, or advance loan": "payday loan",
    "credit card": "credit / prepaid card services",
    "credit card or prepaid card": "credit / prepaid card services",
    "prepaid card": "credit / prepaid card services",
    "vehicle loan or lease": "vehicle loan",
}


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def standard_product(c: str | Column) -> Column:
    """Map an already lower-cased product through the synonym table; others pass through."""
    col = col_of(c)
    return F.coalesce(F.try_element_at(_map_literal(PRODUCT_SYNONYMS), col), col)


def label_index(c: str | Column, labels: list[str]) -> Column:
    """0-based position of an exact label in ``labels``; NULL when absent or NULL."""
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), col_of(c)).cast("int")
    return F.when(idx > 0, idx - 1)


def index_label(c: str | Column, labels: list[str]) -> Column:
    """Inverse of :func:`label_index`: the list entry at a 0-based index, NULL outside."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), col_of(c).cast("int") + 1)


def labels_array(target: str | Column) -> Column:
    """The configured label list of a target column value ('product' / 'department')."""
    t = col_of(target)
    return (
        F.when(t == "product", F.array(*[F.lit(x) for x in PRODUCT_LABELS]))
        .when(t == "department", F.array(*[F.lit(x) for x in DEPARTMENT_LABELS]))
    )
