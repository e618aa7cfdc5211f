"""Schemas and constants for the three entities exported by the retailer's billing system."""

from pyspark.sql.types import DateType, FloatType, StringType, StructField, StructType

CUSTOMERS = "clientes"
SUPPLIERS = "proveedores"
TRANSACTIONS = "transacciones"
ENTITIES = (CUSTOMERS, SUPPLIERS, TRANSACTIONS)

# The documented columns of each export, in order.
DOCUMENTED_COLUMNS = {
    CUSTOMERS: ("tipo_identificacion", "identificacion", "nombre", "ciudad"),
    SUPPLIERS: ("nombre_proveedor", "tipo_energia"),
    TRANSACTIONS: (
        "tipo_transaccion",
        "nombre_entidad",
        "cantidad_comprada",
        "precio",
        "tipo_energia",
    ),
}
# All distinct documented columns, for tables that combine rows from every entity.
ALL_COLUMNS = (
    *DOCUMENTED_COLUMNS[CUSTOMERS],
    "nombre_proveedor",
    *DOCUMENTED_COLUMNS[TRANSACTIONS],
)
NAME_COLUMN = {
    CUSTOMERS: "nombre",
    SUPPLIERS: "nombre_proveedor",
    TRANSACTIONS: "nombre_entidad",
}
MEASURES = ("cantidad_comprada", "precio")

# The staged values of tipo_transaccion for a sale and a purchase.
SALE = "venta"
PURCHASE = "compra"


def get_raw_schema(entity: str) -> StructType:
    """Return a schema of the documented columns as strings, followed by `load_date`."""
    fields = [StructField(name, StringType()) for name in DOCUMENTED_COLUMNS[entity]]
    return StructType([*fields, StructField("load_date", DateType())])


def get_staged_schema(entity: str) -> StructType:
    """Return a schema of the documented columns with staged types, followed by `load_date`."""
    return StructType(
        [
            StructField(field.name, FloatType()) if field.name in MEASURES else field
            for field in get_raw_schema(entity)
        ]
    )
