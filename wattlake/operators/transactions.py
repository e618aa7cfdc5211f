"""Filters on staged transactions, shared by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wattlake.entities import MEASURES, PURCHASE, SALE
from wattlake.functions.numbers import is_finite, is_positive, line_total
from wattlake.operators.frames import with_pushdown_barrier


def is_sale() -> Column:
    return col("tipo_transaccion") == SALE


def is_purchase() -> Column:
    return col("tipo_transaccion") == PURCHASE


def named_sales(transactions: DataFrame) -> DataFrame:
    """Return sales with a non-null customer name."""
    return transactions.filter(is_sale() & col("nombre_entidad").isNotNull())


def filter_finite(transactions: DataFrame, measure: str) -> DataFrame:
    """Return rows where `measure` is finite."""
    return with_pushdown_barrier(transactions, measure).filter(is_finite(measure))


def filter_positive(transactions: DataFrame, measure: str) -> DataFrame:
    """Return rows where `measure` is finite and greater than zero."""
    return with_pushdown_barrier(transactions, measure).filter(is_positive(measure))


def with_amount(transactions: DataFrame) -> DataFrame:
    """Add an `amount` column equal to quantity times price."""
    return transactions.withColumn("amount", line_total())


def filter_billed(transactions: DataFrame) -> DataFrame:
    """Return rows with a finite `amount`, including refunds and zero amounts."""
    return with_amount(with_pushdown_barrier(transactions, *MEASURES)).filter(
        is_finite("amount")
    )


def filter_priced(transactions: DataFrame) -> DataFrame:
    """Return rows where quantity and price are both positive, with `amount` added."""
    is_valid = is_positive("cantidad_comprada") & is_positive("precio")
    return with_amount(with_pushdown_barrier(transactions, *MEASURES).filter(is_valid))
