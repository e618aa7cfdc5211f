"""Standardization rules applied to string columns during staging, keyed by column name."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lower, upper

from wattlake.functions.numbers import parse_float
from wattlake.functions.text import strip_hyphens

type Rules = Mapping[str, Callable[[Column], Column]]

# The rule for each exported column name.
BASE_RULES: Rules = {
    "tipo_documento": upper,
    "identificacion": strip_hyphens,
    "tipo_energia": lower,
    "tipo_transaccion": lower,
    "cantidad_comprada": parse_float,
    "precio": parse_float,
}

# Exports use two column names for the ID type. Staging uppercases both so that 'cc' matches 'CC'.
STAGING_RULES: Rules = {"tipo_identificacion": upper, **BASE_RULES}
