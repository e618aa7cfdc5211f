"""Value- and row-level quality checks: profiling, rule auditing, validation and duplicates."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType

from wattlake.entities import DOCUMENTED_COLUMNS, MEASURES, PURCHASE, SALE, TRANSACTIONS
from wattlake.functions.numbers import is_finite, sum_where
from wattlake.functions.rules import STAGING_RULES, Rules
from wattlake.functions.text import is_blank
from wattlake.operators.frames import (
    with_pushdown_barrier,
    literal_frame,
    union_with_label,
    union_all,
)
from wattlake.operators.sampling import stratified_sample
from wattlake.operators.standardize import standardize
from wattlake.session import run_concurrently
from wattlake.sources.dated_table import DatePartitionedTable, distinct_dates
from wattlake.sources.lake import Lake

# Validation check for each staged transaction column. Failures are reported in this order.
TRANSACTION_CHECKS: Rules = {
    "tipo_transaccion": lambda transaction_type: transaction_type.isin(SALE, PURCHASE),
    "nombre_entidad": lambda name: ~is_blank(name),
    "cantidad_comprada": is_finite,
    "precio": is_finite,
    "tipo_energia": lambda energy_type: ~is_blank(energy_type),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, max length and top value.

    Each table is scanned once, and values are pre-aggregated before the shuffle. Columns are
    identified by index until the final step, as that is much cheaper to group by than a name.
    """
    labels, unpivoted_dfs = [], []
    for entity, df in tables.items():
        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        unpivoted_df = df.select(
            posexplode(array(*string_columns)).alias("number", "value")
        )
        unpivoted_dfs.append(
            unpivoted_df.withColumn("number", col("number") + len(labels))
        )
        labels += [
            struct(lit(entity).alias("entity"), lit(name).alias("column_name"))
            for name in string_columns
        ]
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("number", "value")
        .agg(count("*").alias("rows"))
    )
    # Add a zero-count placeholder per column so that empty tables are still profiled.
    placeholders_df = literal_frame(
        counts_df.sparkSession,
        [(index, None, 0) for index in range(len(labels))],
        counts_df.schema,
    )
    value = col("value")
    frequency_sort_key = when(value.isNotNull(), struct(-col("rows"), value))
    profiles_df = (
        counts_df.union(placeholders_df)
        .groupBy("number")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(value.isNull(), "rows").alias("null_count"),
            sum_where(value == "", "rows").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            F.min(frequency_sort_key)["value"].alias("top_value"),
            F.max(when(value.isNotNull(), col("rows")).otherwise(0)).alias("top_count"),
        )
    )
    labelled_df = profiles_df.withColumn("label", get(array(*labels), "number"))
    return labelled_df.select("label.*", *profiles_df.drop("number").columns)


def audit_rules(
    tables: Mapping[str, DataFrame], rules: Rules = STAGING_RULES
) -> DataFrame:
    """Count the values that staging rules change, nullify or make non-finite, by load and column."""
    audited_dfs = {
        entity: df for entity, df in tables.items() if rules.keys() & set(df.columns)
    }
    return union_with_label(
        {entity: _audit_table(df, rules) for entity, df in audited_dfs.items()}
    )


def split_valid(
    raw_df: DataFrame, lake: Lake, checks: Rules = TRANSACTION_CHECKS
) -> DataFrame:
    """Publish valid transactions in staged form and quarantine invalid ones in raw form.

    Both tables are overwritten for every load date in `raw_df`. Returns the quarantined rows.
    """
    staged_df = with_pushdown_barrier(
        standardize(raw_df.withColumn("exported", struct("*"))), *MEASURES
    )
    passed = {
        name: coalesce(check(col(name)), lit(False)) for name, check in checks.items()
    }
    is_valid = reduce(operator.and_, passed.values())
    failed_checks = concat_ws(
        ",", *[when(~passes, name) for name, passes in passed.items()]
    )
    valid_df = staged_df.filter(is_valid).select(raw_df.columns)
    invalid_df = staged_df.filter(~is_valid).select(
        "exported.*", failed_checks.alias("failed_checks")
    )

    spark = raw_df.sparkSession
    load_dates = distinct_dates(raw_df)
    valid_table = DatePartitionedTable(spark, lake.curated("valid_transactions"))
    quarantine_table = DatePartitionedTable(
        spark, lake.quarantine("invalid_transactions")
    )
    df_by_table = {valid_table: valid_df, quarantine_table: invalid_df}
    run_concurrently(
        spark, lambda table: table.replace(df_by_table[table], load_dates), df_by_table
    )
    return quarantine_table.read(load_dates, invalid_df.schema)


def duplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Find duplicate staged transactions, within a load or across loads."""
    return (
        transactions_df.groupBy(*DOCUMENTED_COLUMNS[TRANSACTIONS])
        .agg(
            count("*").alias("copies"),
            count_distinct("load_date").alias("load_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
        .filter(col("copies") > 1)
    )


def sample_for_audit(
    raw_df: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` raw transactions per load and type, with sampling weights."""
    stratified_df = raw_df.withColumn("stratum_type", lower("tipo_transaccion"))
    sample_df = stratified_sample(
        stratified_df, ["load_date", "stratum_type"], sample_size, seed
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return sample_df.select(
        "load_date",
        "stratum_type",
        "stratum_rows",
        weight.alias("weight"),
        *DOCUMENTED_COLUMNS[TRANSACTIONS],
    )


def _audit_table(raw_df: DataFrame, rules: Rules) -> DataFrame:
    columns = [name for name in raw_df.columns if name in rules]
    comparison_df = raw_df.withColumns(
        {f"staged_{name}": rules[name](col(name)) for name in columns}
    )

    def build_metrics(name: str) -> Column:
        before = col(name)
        after = col(f"staged_{name}")
        is_string = isinstance(
            comparison_df.schema[f"staged_{name}"].dataType, StringType
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(before.isNull()).alias("null_count"),
            count_if(before != after if is_string else lit(False)).alias(
                "changed_count"
            ),
            count_if(before.isNotNull() & after.isNull()).alias("lost_count"),
            count_if(lit(False) if is_string else ~is_finite(after)).alias(
                "non_finite_count"
            ),
        )

    metrics_df = comparison_df.groupBy("load_date").agg(
        array(*map(build_metrics, columns)).alias("effects")
    )
    return metrics_df.select("load_date", inline("effects"))
