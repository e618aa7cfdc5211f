"""A transaction star schema with party and energy dimensions, validated before publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from wattlake.customers.records import get_latest_by_name
from wattlake.entities import MEASURES, TRANSACTIONS, get_staged_schema
from wattlake.functions.numbers import is_finite, line_total
from wattlake.operators.frames import literal_frame, union_with_label
from wattlake.operators.joins import Lookup, join_null_safe
from wattlake.operators.ranking import rank_with_running_total
from wattlake.operators.transactions import is_purchase, is_sale
from wattlake.sources import storage
from wattlake.sources.dated_table import AUTO_SIZED_LAYOUT
from wattlake.sources.lake import Lake
from wattlake.sources.scratch import (
    materialize,
    materialize_split,
    scratch_scope,
    shuffles_released,
)

SCHEMAS = {
    "parties": (
        "party_key bigint, role string, nombre_entidad string, is_known boolean, "
        "identificacion string, ciudad string"
    ),
    "energies": "energy_key bigint, tipo_energia string",
    "facts": (
        "party_key bigint, energy_key bigint, cantidad_comprada float, precio float, "
        "total_pagado float, load_date date"
    ),
    "quarantine": get_staged_schema(TRANSACTIONS),
}
# Each dimension's surrogate key and natural key columns.
DIMENSIONS = {
    "parties": ("party_key", ["role", "nombre_entidad"]),
    "energies": ("energy_key", ["tipo_energia"]),
}


class MartValidationError(ValueError):
    """Raised when a mart build fails validation and is not published."""


class TradingMart:
    """Builds and reads the tables in `SCHEMAS` using write-audit-publish.

    Runs alternate between two folders, and each run is published by writing a marker file.
    """

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        self._spark = spark
        self._root = lake.curated("trading_mart")

    @scratch_scope()
    def build(
        self, transactions: DataFrame, customers: DataFrame, suppliers: DataFrame
    ) -> None:
        """Rebuild and publish the mart from all staged loads.

        Readers see the previous run until validation passes. Sales and purchases with a finite
        total become facts; all other rows are quarantined. Surrogate keys are retained once
        assigned, even if the party or energy type no longer appears in the transactions.
        """
        run_id = self._last_run() + 1
        is_fact = (is_sale() | is_purchase()) & is_finite(line_total())
        (valid_df, valid_count), (rejected_df, rejected_count) = materialize_split(
            transactions, is_fact
        )
        role = when(is_sale(), "customer").otherwise("supplier")
        derived_columns = {"role": role, "total_pagado": line_total()}
        facts = valid_df.withColumns(derived_columns)
        distinct_members = facts.select(
            "role", "nombre_entidad", "tipo_energia"
        ).distinct()

        with shuffles_released(self._spark):
            members = materialize(distinct_members)
            parties = _described(self._keyed("parties", members), customers, suppliers)
            self._write(parties, "parties", run_id)
            self._write(self._keyed("energies", members), "energies", run_id)
        for name, (surrogate_key, natural_key) in DIMENSIONS.items():
            key_lookup = Lookup(
                self.table(name, run_id).select(surrogate_key, *natural_key),
                natural_key,
            )
            facts = key_lookup.add_to(facts, "left")
        self._write(facts, "facts", run_id)
        self._write(rejected_df, "quarantine", run_id)

        self._check(run_id, valid_count + rejected_count)
        storage.write_text(self._spark, f"{self._root}/published/{run_id}")

    def table(self, name: str, run_id: int | None = None) -> DataFrame:
        """Read a table, by default from the latest published run. Empty before the first run."""
        run_id = self._last_run() if run_id is None else run_id
        if not run_id:
            return literal_frame(self._spark, [], SCHEMAS[name])
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            self._folder(name, run_id)
        )

    def read(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        run_id = self._last_run()
        facts = self.table("facts", run_id)
        columns = ["load_date"]
        for name, (surrogate_key, _) in DIMENSIONS.items():
            dimension = self.table(name, run_id)
            facts = Lookup(dimension, [surrogate_key]).add_to(facts)
            columns = columns + dimension.columns
        return facts.select(*columns, *MEASURES, "total_pagado")

    def _keyed(self, name: str, members: DataFrame) -> DataFrame:
        """Return a dimension's published surrogate keys plus keys assigned to its new members."""
        surrogate_key, natural_key = DIMENSIONS[name]
        existing_keys = self.table(name).select(surrogate_key, *natural_key)
        new_members = join_null_safe(
            members.select(natural_key).distinct(),
            existing_keys,
            natural_key,
            "left_anti",
        )
        sort_columns = [col(column) for column in natural_key]
        ranked = rank_with_running_total(
            new_members.withColumn("one", lit(1)), sort_columns, "one"
        )
        max_key = existing_keys.agg(F.max(surrogate_key)).first()[0] or 0
        return existing_keys.union(
            ranked.select(col("position") + max_key, *natural_key)
        )

    def _check(self, run_id: int, input_count: int) -> None:
        fact_count, unresolved_keys = self._audit_facts(run_id)
        stored_count = fact_count + self.table("quarantine", run_id).count()
        if stored_count != input_count:
            raise MartValidationError(
                f"Facts and quarantine hold {stored_count} of {input_count} rows."
            )
        for name, (surrogate_key, _) in DIMENSIONS.items():
            if surrogate_key in unresolved_keys:
                raise MartValidationError(
                    f"A {surrogate_key} of the facts does not name one row of the {name}."
                )

    def _audit_facts(self, run_id: int) -> tuple[int, list[str]]:
        """Return the fact row count and the foreign key columns that fail to resolve, in one scan."""
        dimension_keys = {
            surrogate_key: self.table(name, run_id)
            .select(col(surrogate_key).alias("value"))
            .dropna()
            for name, (surrogate_key, _) in DIMENSIONS.items()
        }
        fact_keys = self.table("facts", run_id).unpivot(
            [], list(dimension_keys), "key", "value"
        )
        all_keys = union_with_label(
            {"used": fact_keys, "given": union_with_label(dimension_keys, "key")},
            "side",
        )
        count_exprs = (
            count_if(col("side") == side).alias(side) for side in ("used", "given")
        )
        key_counts = (
            all_keys.groupBy("key", "value").agg(*count_exprs).filter("used > 0")
        )
        unresolved_expr = collect_set(when(col("given") != 1, col("key")))
        reference_count, unresolved_keys = key_counts.agg(
            F.sum("used"), unresolved_expr
        ).first()
        return (reference_count or 0) // len(DIMENSIONS), unresolved_keys

    def _write(self, rows: DataFrame, name: str, run_id: int) -> None:
        rows = rows.select(self.table(name, 0).columns)
        partition_col = "load_date" if "load_date" in rows.columns else None
        output_df = (
            AUTO_SIZED_LAYOUT.distribute(rows, partition_col) if partition_col else rows
        )
        storage.write_with_marker(output_df, self._folder(name, run_id), partition_col)

    def _folder(self, name: str, run_id: int) -> str:
        return f"{self._root}/{run_id % 2}/{name}"

    def _last_run(self) -> int:
        return max(
            map(int, storage.list_child_names(self._spark, f"{self._root}/published")),
            default=0,
        )


def _described(
    parties: DataFrame, customers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Flag parties found in the master data as `is_known`, and add customers' latest ID and city."""
    parties_by_role = {
        "customer": get_latest_by_name(customers, "identificacion", "ciudad"),
        "supplier": suppliers.select(
            col("nombre_proveedor").alias("nombre_entidad")
        ).distinct(),
    }
    known_parties = union_with_label(parties_by_role, "role").withColumn(
        "is_known", lit(True)
    )
    return parties.join(known_parties, ["role", "nombre_entidad"], "left").fillna(
        {"is_known": False}
    )
