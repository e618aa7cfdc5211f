"""Test data and helpers. All names, ID numbers and corrupted lines here are synthetic."""

import random
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattlake import Lake
from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.operators.standardize import standardize
from wattlake.sources.tables import CORRECTIONS, EXPORT_FILES, RAW_SCHEMAS

CUSTOMER_HEADER = "tipo_identificacion,identificacion,nombre,ciudad"
TRANSACTION_HEADER = (
    "tipo_transaccion,nombre_entidad,cantidad_comprada,precio,tipo_energia"
)

NAMES = [
    *(
        "Ana Ruiz",
        "ana ruiz",
        "Ana  Ruiz",
        "Ana Ruiz ",
        "Ana Ruíz",
        "Ana Rui\u0301z",
        "Ana Riz",
    ),
    *(
        'Luz "Sol", S.A.',
        "C:\\molino\\",
        "two\nlines",
        "two\r\nlines",
        "#first",
        '""',
        "...",
    ),
    *(
        "🌞 Solar",
        "\uffee Solar",
        "Ñandú",
        "null",
        "x" * 300,
        "x" * 299 + "y",
        " ",
        "",
        None,
    ),
]
IDS = [
    "1",
    "1-",
    "-1",
    "01",
    "2-2",
    "22",
    "3",
    "4",
    "5.5",
    "6 ",
    "0",
    "-",
    "--",
    "",
    None,
]
ID_TYPES = ["CC", "cc", "CC ", "NIT", "Nit", "C.C.", "", None]
CITIES = ["Alba", "alba", "Zumba", "Éter", "", None]
TRANSACTION_TYPES = ["venta"] * 6 + [
    "VENTA",
    "compra",
    "compra",
    "Compra",
    "venta ",
    "DEVOLUCIÓN",
    "",
    None,
]
ENERGY_TYPES = ["solar"] * 4 + ["SOLAR", "EÓLICA", "eolica", "solar ", " ", "", None]
EDGE_CASE_NUMBERS = [
    *("0", "-3", "+4", " 12 ", "12.", ".5", "1.2E+01", "00000012", "16777217", "1e39"),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "inf",
        "nan",
        "12f",
        "12d",
        "0x1p3",
        "1_000",
        "1,5",
    ),
    *("$4", "12 kWh", "1e", "-", ".", "1 2", "١٢", "12\n", "", None),
]
DAY_OFFSETS = [0, 1, 2, 9, 16, 24, 25, 26, 45, 100, 101, 102]


def day(number: int) -> date:
    """Return the date `number` days after 2024-01-01, a Monday."""
    return date(2024, 1, 1) + timedelta(number)


def make_timestamp(number: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, 1, hour) + timedelta(number)


def make_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    schema = to_arrow_schema(RAW_SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def raw(spark: SparkSession, table_name: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), RAW_SCHEMAS[table_name]
    )


def staged(spark: SparkSession, table_name: str, rows: Sequence[Sequence]) -> DataFrame:
    return standardize(raw(spark, table_name, rows))


def make_sale_row(
    name: str | None, number: int, quantity: object = 1, price: object = 1
) -> tuple:
    return "venta", name, str(quantity), str(price), "solar", day(number)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def files_under(folder: str | Path) -> dict[str, bytes]:
    """Return file contents keyed by relative path, excluding checksums and _SUCCESS markers."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file() and not path.name.endswith((".crc", "_SUCCESS"))
    }


def write_raw_csv(
    lake: Lake,
    entity: str,
    number: int,
    content: str,
    filename: str = "",
    encoding: str = "utf-8",
) -> None:
    """Write a CSV file to a load_date partition of the raw zone."""
    folder = Path(lake.raw(entity), f"load_date={day(number)}")
    folder.mkdir(parents=True, exist_ok=True)
    (folder / (filename or f"{entity}.csv")).write_bytes(content.encode(encoding))


def append_parquet_file(
    folder: Path, table_name: str, rows: Sequence[Sequence]
) -> None:
    """Append one Parquet file to the named table under `folder`."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    for table_name in RAW_SCHEMAS:
        for part in range(files):
            append_parquet_file(
                folder, table_name, tables.get(table_name, [])[part::files]
            )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all five tables with nulls, duplicates, ties, date gaps and a duplicated load."""
    rng = random.Random(seed)

    def generate_numeric_string() -> str | None:
        typical_value = rng.choice(
            [rng.randint(8, 12), rng.randint(800, 1200) / 100, 1000]
        )
        return (
            rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.25 else str(typical_value)
        )

    def generate_transaction(day_offsets: Sequence[int]) -> tuple:
        transaction_type = rng.choice(TRANSACTION_TYPES)
        name = rng.choice(NAMES)
        energy_type = rng.choice(ENERGY_TYPES)
        return (
            transaction_type,
            name,
            generate_numeric_string(),
            generate_numeric_string(),
            energy_type,
            day(rng.choice(day_offsets)),
        )

    def add_duplicates_and_nulls(rows: list[tuple]) -> list[tuple]:
        rows += rows[:10] + [
            (*[None] * (len(rows[0]) - 1), day(day_offset)) for day_offset in (2, 102)
        ]
        return rows + [(*row[:-1], day(3)) for row in rows if row[-1] == day(2)]

    customer_names = [
        name for name in NAMES if name not in NAMES[2:7:2] + ["...", "x" * 300]
    ]
    customers = [
        (
            *map(rng.choice, (ID_TYPES, IDS, customer_names, CITIES)),
            day(rng.choice(DAY_OFFSETS)),
        )
        for _ in range(60)
    ]
    customers += [
        ("CC", f"9{n // 2}", f"Chain {(n + 1) // 2}", "Alba", day(1)) for n in range(12)
    ]
    suppliers = [
        (rng.choice(NAMES), rng.choice(ENERGY_TYPES), day(rng.choice(DAY_OFFSETS[1:9])))
        for _ in range(80)
    ]
    versions = [
        (1, make_timestamp(2)),
        (1, make_timestamp(5)),
        (24, make_timestamp(25)),
        (70, make_timestamp(71)),
    ]
    return {
        CUSTOMERS: add_duplicates_and_nulls(customers),
        "proveedores": add_duplicates_and_nulls(suppliers),
        TRANSACTIONS: add_duplicates_and_nulls(
            [generate_transaction(DAY_OFFSETS) for _ in range(900)]
        ),
        CORRECTIONS: [
            (*generate_transaction([day_offset]), timestamp)
            for day_offset, timestamp in versions
            for _ in range(20)
        ]
        + [(*[None] * 5, day(45), make_timestamp(46))],
        EXPORT_FILES: generate_edge_case_exports(),
    }


def generate_edge_case_exports() -> list[tuple]:
    """Generate export files with edge-case filenames, headers and malformed lines."""
    sales_csv = f'{TRANSACTION_HEADER}\nventa,Ana,1,2,Solar\nVENTA,"Luz ""Sol"", S.A.", 3 ,n/a,\n'
    malformed_lines = [
        'venta,"Ana,1,2,x',
        'venta,A"na,1,2,x',
        'venta,"Ana"x,1,2,x',
        "venta",
        "a,b,c,d,e,f",
    ]
    files = [
        (0, 1, "clientes.csv", f"{CUSTOMER_HEADER}\nCC,1,Replaced,Alba\n"),
        (
            0,
            2,
            "clientes.csv",
            f'{CUSTOMER_HEADER}\ncc,007-1,Ana,Alba\nNIT,-,"Luz ""Sol"", S.A.",',
        ),
        (0, 3, "clientes.csv", None),
        (
            0,
            1,
            "clientes.2.csv",
            '\ufeff\r\n\n"nombre",tipo_documento,nombre\r\nAna,cc,Other\r\n',
        ),
        (0, 1, "clientes.3.csv", f"{CUSTOMER_HEADER},only_in_a_header\n\n"),
        (
            0,
            1,
            "clientes.4.csv",
            f'"{CUSTOMER_HEADER}\nCC,1,Ana,Alba\n"{CUSTOMER_HEADER}\n',
        ),
        (
            1,
            1,
            "clientes.csv",
            f'estrato,{CUSTOMER_HEADER},load_date\n3,CC,"", Ana ,"a,b",x\n',
        ),
        (
            1,
            1,
            "clientes.é 100%.csv",
            f"{CUSTOMER_HEADER}\n" * 3 + ",,,\nCC,2,A\rna,\\\n",
        ),
        (1, 1, "clientes.10:00 [a]*{b}#?.csv", "nombre\nAna\n"),
        (
            0,
            1,
            "proveedores.csv",
            "nombre_proveedor;tipo_energia\nSol;solar\n \nSol, S.A.;gas\n",
        ),
        (1, 1, "proveedores.csv", "\ufeffnombre_proveedor,tipo_energia\r\nSol,EÓLICA"),
        (
            0,
            1,
            "transacciones.csv",
            sales_csv + "\n".join([*malformed_lines, "   ", "", "venta,Ana,1e1,NaN,x"]),
        ),
        (0, 1, "transacciones.1.csv", sales_csv.replace("precio", "Precio")),
        (1, 4, "transacciones.csv", "ignored,because\nit,ties\n"),
        (
            1,
            4,
            "transacciones.csv",
            "precio,,nombre_entidad,tipo_transaccion\n12f,x,Ana,venta\n",
        ),
        (
            2,
            1,
            "Proveedores.csv",
            'TIPO_ENERGIA;"nombre_proveedor";ciudad\n"a;b";c,d;e\n"x"y;;\n',
        ),
        (
            2,
            1,
            "Clientes.csv",
            f"{CUSTOMER_HEADER},nombre_proveedor,tipo_energia\n,,,,,\n",
        ),
        (2, 1, "transacciones.csv", ""),
        (2, 1, "transacciones.1.csv", "\ufeff\r\n\n"),
        (2, 1, "transacciones.2.csv", "only_malformed,lines\n1\n"),
    ]
    extra_filenames = [
        *(
            "Clientes_2024.7.csv",
            "_clientes.7.csv",
            "respaldo.clientes.csv",
            "CLIENTES.csv",
        ),
        *(
            "informe.csv",
            "clientes.CSV",
            "clientes.csv.bak",
            "old/clientes.csv",
            ".clientes.csv",
        ),
    ]
    files += [(1, 1, name, sales_csv) for name in extra_filenames] + [
        (1, 1, "informe.1.csv", None)
    ]
    return [
        (n, make_timestamp(day_offset, hour), *file_fields)
        for n, (day_offset, hour, *file_fields) in enumerate(files)
    ]
