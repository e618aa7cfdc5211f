"""Unsupervised probabilistic linkage of customer records, without enumerating record pairs.

1. Normalize names, IDs and cities, and map typos to the most frequent spelling.
2. Estimate the match probability of a shared ID or name from the data. Records of the same
   party tend to agree on city, while different parties sharing a name or placeholder ID agree
   only by chance. The city agreement rate therefore gives the fraction of true matches, and
   can be computed from group sizes.
3. Detect ID conflicts. A party that changes its ID uses the IDs sequentially, so two valid IDs
   with the same name and city in one load indicate different parties despite the shared city.
4. Group records that meet the match threshold, and merge overlapping groups into parties.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    log,
    md5,
    nullif,
    regexp_replace,
    struct,
    substring_index,
    to_json,
)

from wattlake.customers.records import RECORD_COLUMNS
from wattlake.functions.text import fold_name
from wattlake.operators.components import connected_components, star_edges
from wattlake.operators.edit_distance import near_pairs
from wattlake.operators.frames import greatest_per_key
from wattlake.operators.joins import Lookup, skew_join
from wattlake.sources.scratch import materialize, materialize_with_count

MATCH_FIELDS = ("id_key", "name_key", "city_key")
# Priors for rarely shared values, and the weight of those priors as a pseudo-count of
# record pairs.
PRIOR_MATCH_PROBABILITY = {"id_key": 0.95, "name_key": 0.5}
PRIOR_SAME_CITY_RATE = 0.8
PRIOR_PAIRS = 20
MAX_MATCH_PROBABILITY = 0.999
# Shorter IDs are placeholders or incomplete.
MIN_ID_DIGITS = 6
# Probability that two valid IDs with the same name, city and load belong to the same party.
CONFLICTING_ID_MATCH_PROBABILITY = 0.1


@dataclass(frozen=True)
class CityAgreementRates:
    """City agreement rates for matching (`stay_rate`) and non-matching (`chance`) record pairs."""

    stay_rate: float
    chance: float


def link_records(
    customers: DataFrame, threshold: float = 0.75, max_typos: int = 1
) -> DataFrame:
    """Return each distinct staged record with its `party_id` and the party's record count.

    `linked_by` and `link_probability` describe the record's strongest match; both are null for
    unmatched records. A name match alone never links records.
    """
    records = _normalize_records(customers, max_typos)
    evidence = materialize(
        _score_match_evidence(records).filter(col("link_probability") >= threshold)
    )
    links = materialize(star_edges(evidence, ["shared"], "node").drop("shared"))
    components = connected_components(links)
    best_links = greatest_per_key(
        links.withColumnRenamed("src", "node").drop("dst"),
        ["node"],
        ["link_probability"],
    )
    linked_records = materialize(
        records.join(components, "node", "left")
        .join(best_links, "node", "left")
        .withColumn("party_id", coalesce("component", "node"))
        .drop("node", "component", "loads", *MATCH_FIELDS)
    )
    party_sizes = linked_records.groupBy("party_id").agg(
        count("*").alias("party_records")
    )
    return skew_join(linked_records, party_sizes, ["party_id"], "left")


def _normalize_records(customers: DataFrame, max_typos: int) -> DataFrame:
    """Deduplicate records and add a `node` ID and normalized match keys. Empty keys become null."""
    match_keys = {
        "id_key": regexp_replace("identificacion", r"\A[^1-9]+|[^0-9]+", ""),
        "name_key": fold_name("nombre"),
        "city_key": fold_name(substring_index("ciudad", ",", 1)),
    }
    records = materialize(
        customers.groupBy(*RECORD_COLUMNS)
        .agg(count("*").alias("row_count"), collect_set("load_date").alias("loads"))
        .withColumn("last_load_date", array_max("loads"))
        .withColumns({name: nullif(key, lit("")) for name, key in match_keys.items()})
        .withColumn("node", md5(to_json(struct(*RECORD_COLUMNS))))
    )
    records = _correct_typos(records, "name_key", [], max_typos)
    # Unrelated IDs often differ by one digit, so only correct ID typos within the same name.
    return _correct_typos(records, "id_key", ["name_key"], max_typos)


def _correct_typos(
    records: DataFrame, field: str, blocking_keys: list[str], max_typos: int
) -> DataFrame:
    """Map each value to the most frequent spelling within `max_typos` edits, including itself."""
    by_spelling = records.groupBy(*blocking_keys, col(field).alias("text"))
    spellings = materialize(by_spelling.agg(F.sum("row_count").alias("uses")).dropna())
    if blocking_keys:
        multi_value_blocks = (
            spellings.groupBy(blocking_keys).count().filter("count > 1").drop("count")
        )
        spellings = Lookup(multi_value_blocks, blocking_keys).add_to(spellings)
    candidates = near_pairs(spellings, spellings, max_typos, within=blocking_keys).join(
        spellings.withColumnRenamed("text", "target"), [*blocking_keys, "target"]
    )
    corrections = (
        greatest_per_key(
            candidates.drop("distance"), [*blocking_keys, "probe"], ["uses", "target"]
        )
        .filter(col("probe") != col("target"))
        .select(*blocking_keys, col("probe").alias(field), "target")
    )
    joined = Lookup(corrections, [*blocking_keys, field]).add_to(records, "left")
    return materialize(
        joined.withColumn(field, coalesce("target", field)).drop("target")
    )


def _score_match_evidence(records: DataFrame) -> DataFrame:
    """Compute the match key and match probability for each record and applicable match rule."""
    profiles, profile_count = materialize_with_count(
        records.select(*MATCH_FIELDS).dropna().distinct()
    )
    city_share = count("*") / (profile_count + PRIOR_PAIRS)
    city_lookup = Lookup(
        profiles.groupBy("city_key").agg(city_share.alias("city_share")), ["city_key"]
    )
    stats_by_field = {
        "id_key": materialize(_shared_value_stats(profiles, "id_key", "name_key")),
        "name_key": materialize(_shared_value_stats(profiles, "name_key", "id_key")),
    }
    pair_counts = {
        field: _count_pairs_by_cardinality(stats)
        for field, stats in stats_by_field.items()
    }
    # Pairs with a rarely shared ID are nearly all true matches, so use them to estimate `stay_rate`.
    pairs, same_city_pairs = pair_counts["id_key"].get(0, (0, 0))
    city_rates = CityAgreementRates(
        stay_rate=max(
            (same_city_pairs + PRIOR_PAIRS * PRIOR_SAME_CITY_RATE)
            / (pairs + PRIOR_PAIRS),
            0.5,
        ),
        chance=city_lookup.rows.agg(F.sum(col("city_share") ** 2)).first()[0] or 0.0,
    )

    scored = city_lookup.add_to(records.select("node", *MATCH_FIELDS), "left")
    scored = _find_ambiguous_names(records, stats_by_field["id_key"]).add_to(
        scored, "left"
    )
    for field, stats in stats_by_field.items():
        scored = skew_join(scored, stats.select(field, "crowding"), [field], "left")
        match_rates = lit(
            _estimate_match_rates(
                pair_counts[field], PRIOR_MATCH_PROBABILITY[field], city_rates
            )
        )
        scored = scored.withColumn(
            f"{field}_trust", get(match_rates, coalesce("crowding", lit(0)))
        ).drop("crowding")

    id_match_rate = col("id_key_trust")
    name_match_rate = col("name_key_trust")
    same_city_ratio = city_rates.stay_rate / coalesce(
        "city_share", lit(1 / (profile_count + PRIOR_PAIRS))
    )
    different_city_ratio = lit((1 - city_rates.stay_rate) / (1 - city_rates.chance))
    match_rules = {
        ("id", "name"): 1 - (1 - id_match_rate) * (1 - name_match_rate),
        ("id", "city"): _bayes_update(id_match_rate, same_city_ratio),
        ("name", "city"): coalesce(
            "rival_trust", _bayes_update(name_match_rate, same_city_ratio)
        ),
        ("id",): _bayes_update(id_match_rate, different_city_ratio),
    }
    rule_structs = [
        struct(
            lit("+".join(key_parts)).alias("linked_by"),
            _composite_key(key_parts).alias("shared"),
            probability.alias("link_probability"),
        )
        for key_parts, probability in match_rules.items()
    ]
    return scored.select("node", inline(array(*rule_structs))).filter(
        col("shared").isNotNull()
    )


def _find_ambiguous_names(records: DataFrame, shared_id_stats: DataFrame) -> Lookup:
    """Find (name, city) pairs that have multiple non-placeholder IDs in a single load."""
    placeholder_ids = shared_id_stats.filter(col("crowding") > 0)
    conflicts = (
        records.filter(length("id_key") >= MIN_ID_DIGITS)
        .join(placeholder_ids, "id_key", "left_anti")
        .withColumn("load_date", explode("loads"))
        .groupBy("name_key", "city_key", "load_date")
        .agg((F.min("id_key") != F.max("id_key")).alias("differ"))
        .filter("differ")
        .select(
            "name_key",
            "city_key",
            lit(CONFLICTING_ID_MATCH_PROBABILITY).alias("rival_trust"),
        )
    )
    return Lookup(conflicts.distinct(), ["name_key", "city_key"])


def _composite_key(key_parts: tuple[str, ...]) -> Column:
    """Concatenate the given match keys into one string, which is null if any key is null."""
    return concat(*[concat(lit(f"|{part}:"), f"{part}_key") for part in key_parts])


def _shared_value_stats(profiles: DataFrame, field: str, other_field: str) -> DataFrame:
    """Count profile pairs for each `field` value that occurs with multiple `other_field` values.

    `local_pairs` counts same-city pairs. `crowding` is the cardinality bucket of `other_field`:
    0 for up to 3 distinct values, 1 for up to 15, and so on.
    """

    def count_pairs(group_size: Column) -> Column:
        return group_size.cast("double") * (group_size - 1) / 2

    shared_values = (
        profiles.groupBy(field, other_field)
        .count()
        .groupBy(field)
        .agg(
            (count_pairs(F.sum("count")) - F.sum(count_pairs(col("count")))).alias(
                "pairs"
            ),
            log(4.0, count("*") + 0.5).cast("int").alias("crowding"),
        )
        .filter(col("pairs") > 0)
    )
    city_counts = profiles.groupBy(field, "city_key").count()
    same_city_pairs = city_counts.groupBy(field).agg(
        F.sum(count_pairs(col("count"))).alias("local_pairs")
    )
    return shared_values.join(same_city_pairs, field)


def _count_pairs_by_cardinality(stats: DataFrame) -> dict[int, tuple[float, float]]:
    totals = stats.groupBy("crowding").sum("pairs", "local_pairs").collect()
    return {
        bucket: (pairs, same_city_pairs) for bucket, pairs, same_city_pairs in totals
    }


def _estimate_match_rates(
    pair_counts: dict[int, tuple[float, float]],
    prior: float,
    city_rates: CityAgreementRates,
) -> list[float]:
    """Estimate the match rate per cardinality bucket from above-chance city agreement."""
    agreement_gap = max(city_rates.stay_rate - city_rates.chance, 0.0)
    match_rates = []
    for bucket in range(max(pair_counts, default=0) + 1):
        pairs, same_city_pairs = pair_counts.get(bucket, (0.0, 0.0))
        excess_pairs = (
            same_city_pairs - pairs * city_rates.chance if agreement_gap else 0.0
        )
        estimate = (excess_pairs + PRIOR_PAIRS * prior / 4**bucket) / (
            pairs * agreement_gap + PRIOR_PAIRS
        )
        match_rates.append(min(max(estimate, 0.0), MAX_MATCH_PROBABILITY))
    return match_rates


def _bayes_update(prior: Column, likelihood_ratio: Column) -> Column:
    """Compute the posterior probability using Bayes' rule."""
    weighted_prior = prior * likelihood_ratio
    return weighted_prior / (weighted_prior + 1 - prior)
