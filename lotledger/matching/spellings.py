"""Fuzzy matching of street names within a suburb, to detect duplicate sales and split properties.

Blocking avoids pairwise comparison. Each name gets blocking keys, such as its typo patterns, and each
block emits only its most frequent name as the candidate match, which is all that the correction rule needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.streets import (
    typo_patterns,
    extract_street_type,
    extract_street_stem,
    normalise_street_name,
)
from lotledger.models.geography import SUBURB
from lotledger.models.properties import has_property_id
from lotledger.operators.components import component_roots
from lotledger.operators.joins import (
    can_broadcast_hashes,
    join_lookup,
    join_null_safe,
    join_skewed,
    prefilter_by_key_hash,
)
from lotledger.sources.storage import materialize

SALE_COLUMNS = (
    *SUBURB,
    "street_name",
    "street_number",
    "unit_number",
    "contract_date",
    "property_id",
)

SPELLING = (*SUBURB, "street_name")
NAME = (*SUBURB, "kind", "stem")
HOUSE = (*SUBURB, "matched_street_name", "street_number")
DUPLICATE_SALE_KEY = (*HOUSE, "unit_number", "contract_date")

# Short names that differ by one letter are often distinct streets.
MIN_STEM_LENGTH = 5
# A typo must be rare: at most this many sales, plus this fraction of the correct name's sales.
MAX_TYPO_SALES = 2
MAX_TYPO_SHARE = 0.05


def match_street_spellings(
    sales: DataFrame, min_stem_length: int = MIN_STEM_LENGTH
) -> DataFrame:
    """Return each street spelling per suburb, with its `sales` count and canonical `matched_street_name`.

    `match` is 'exact' for the canonical spelling itself and 'abbreviation' if the two differ only in
    abbreviation, punctuation or spacing. A rare name is a 'misspelling' if it is one edit away from a
    more frequent one. It is 'wrong_kind' (wrong street type, such as WAY for ROAD) if one of its properties
    was also sold under the more frequent name. Two frequent names are never matched.
    If the more frequent stem is shorter than `min_stem_length`, a typo match also requires a shared property.

    `sales` is scanned several times, so pass a materialized DataFrame.
    """
    words = F.col("words")
    spellings = materialize(
        sales.dropna(subset=SPELLING)
        .groupBy(*SPELLING)
        .agg(F.count("*").alias("sales"))
        .withColumn("words", normalise_street_name("street_name"))
        .withColumn("kind", extract_street_type(words))
        .select(
            *SPELLING,
            "sales",
            "kind",
            extract_street_stem(words, F.col("kind")).alias("stem")
        )
    )
    # Counts are negated so that, within a suburb, the minimum node is the name with the most sales.
    canonical_spelling = F.min(F.struct(-F.col("sales"), "street_name"))["street_name"]
    node = F.struct(
        *SUBURB,
        (-F.sum("sales")).alias("rarity"),
        canonical_spelling.alias("street_name"),
        "kind"
    )
    names = materialize(spellings.groupBy(*NAME).agg(node.alias("node")))
    candidates = _find_typo_matches(
        names, spellings, sales, min_stem_length
    ).unionByName(_find_street_type_matches(names, spellings, sales))
    node_sales = -F.col("node.rarity")
    best_sales = -F.col("best.rarity")
    corrections = (
        candidates.groupBy("node")
        .agg(F.min("best").alias("best"))
        .filter(node_sales <= MAX_TYPO_SALES + MAX_TYPO_SHARE * best_sales)
    )
    resolved = names.join(component_roots(corrections), "node", "left")
    match_type = (
        F.when(
            F.isnull("root") & (F.col("street_name") == F.col("node.street_name")),
            "exact",
        )
        .when(F.isnull("root"), "abbreviation")
        .when(F.col("kind").eqNullSafe(F.col("root.kind")), "misspelling")
        .otherwise("wrong_kind")
    )
    return join_null_safe(spellings, resolved, NAME).select(
        *SPELLING,
        F.coalesce("root", "node")["street_name"].alias("matched_street_name"),
        match_type.alias("match"),
        "sales"
    )


def with_canonical_street(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the sales with a complete address, adding `matched_street_name` from materialized `spellings`."""
    return join_lookup(
        sales.filter("street_number IS NOT NULL"),
        spellings.drop("sales"),
        SPELLING,
        "inner",
    )


def find_spelling_duplicates(sales: DataFrame) -> DataFrame:
    """Find dwellings with same-day sales under multiple spellings. Expects the output of `with_canonical_street`.

    Duplicates that all share one spelling are excluded, since exact matching already finds them.
    """
    return (
        sales.filter("contract_date IS NOT NULL")
        .groupBy(*DUPLICATE_SALE_KEY)
        .agg(
            F.count("*").alias("sales"),
            F.min("street_name").alias("first_spelling"),
            F.max("street_name").alias("last_spelling"),
            F.min("property_id").alias("first_property_id"),
            F.max("property_id").alias("last_property_id"),
        )
        .filter("first_spelling != last_spelling")
    )


def split_properties(sales: DataFrame) -> DataFrame:
    """Find addresses with more property ids than any single spelling has. Expects the output of `with_canonical_street`."""
    is_spelling_level = F.grouping("street_name") == 0
    return (
        sales.filter(has_property_id())
        .groupingSets([HOUSE, (*HOUSE, "street_name")], *HOUSE, "street_name")
        .agg(
            is_spelling_level.alias("spelt"),
            F.count_distinct("property_id").alias("ids"),
        )
        .groupBy(*HOUSE)
        .agg(
            F.count_if("spelt").alias("spellings"),
            F.max("ids").alias("property_ids"),
            F.max(F.when(F.col("spelt"), F.col("ids"))).alias("ids_of_one_spelling"),
        )
        .filter("property_ids > ids_of_one_spelling")
    )


def variant_report(sales: DataFrame) -> DataFrame:
    """Report each non-canonical spelling with its match and its `duplicate_sales` and `split_properties` counts.

    `sales` must contain `SALE_COLUMNS`. It is scanned several times, so pass a materialized DataFrame.
    """
    spellings = materialize(match_street_spellings(sales))
    variants = spellings.filter("match != 'exact'")
    variant_sales = materialize(with_canonical_street(sales, variants))
    # Only sales with the same suburb and street number can resolve to the same address.
    candidate_sales = prefilter_by_key_hash(
        sales,
        variant_sales.select(*SUBURB, "street_number"),
        can_broadcast_hashes(variant_sales),
    )
    normalised_sales = materialize(with_canonical_street(candidate_sales, spellings))
    duplicate_sales = join_null_safe(
        variant_sales,
        find_spelling_duplicates(normalised_sales),
        DUPLICATE_SALE_KEY,
        "left_semi",
    )
    split_sales = join_null_safe(
        variant_sales, split_properties(normalised_sales), HOUSE, "left_semi"
    )
    duplicate_counts = duplicate_sales.groupBy(*SPELLING).agg(
        F.count("*").alias("duplicate_sales")
    )
    split_counts = split_sales.groupBy(*SPELLING).agg(
        F.count_distinct("street_number").alias("split_properties")
    )
    join_keys = list(SPELLING)
    return (
        variants.join(duplicate_counts, join_keys, "left")
        .join(split_counts, join_keys, "left")
        .fillna(0)
    )


def _find_typo_matches(
    names: DataFrame, spellings: DataFrame, sales: DataFrame, min_stem_length: int
) -> DataFrame:
    """Match each name to more frequent names whose stems are one edit away.

    Short stems are also blocked on `property_id`, so they match only if a property was sold under both.
    """
    stem_length = F.length("stem")
    blocking_keys = ["pattern", *SUBURB, "kind"]
    by_spelling = _best_match_per_block(
        _with_typo_patterns(names), blocking_keys, stem_length >= min_stem_length
    )
    short_names = _with_typo_patterns(
        _with_property_ids(
            names.filter(stem_length <= min_stem_length), spellings, sales
        )
    )
    by_property = _best_match_per_block(
        short_names, [*blocking_keys, "property_id"], F.lit(True)
    )
    return by_spelling.unionByName(by_property).filter("best.rarity < node.rarity")


def _find_street_type_matches(
    names: DataFrame, spellings: DataFrame, sales: DataFrame
) -> DataFrame:
    """Match names that share a stem and a property id but differ in street type."""
    # A stem has at most one name per street type, so the window partitions are small.
    n_street_types = F.count("*").over(Window.partitionBy(*SUBURB, "stem"))
    candidates = _with_property_ids(
        names.withColumn("kinds", n_street_types).filter("kinds > 1"), spellings, sales
    )
    return _best_match_per_block(
        candidates, [*SUBURB, "stem", "property_id"], F.lit(True)
    )


def _with_typo_patterns(names: DataFrame) -> DataFrame:
    stem = F.col("stem")
    return (
        names.select(
            "*", F.explode(F.sequence(F.lit(1), F.length(stem) + 1)).alias("position")
        )
        .select(
            *names.columns,
            F.explode(typo_patterns(stem, F.col("position"))).alias("pattern")
        )
        .filter("pattern IS NOT NULL")
    )


def _with_property_ids(
    names: DataFrame, spellings: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return one row per name and `property_id` sold under that name."""
    name_spellings = join_null_safe(spellings, names, NAME, "inner")
    matched_sales = join_skewed(
        sales.filter(has_property_id()).select(*SPELLING, "property_id"),
        name_spellings,
        SPELLING,
        "inner",
    )
    return matched_sales.select(*NAME, "node", "property_id").distinct()


def _best_match_per_block(
    candidates: DataFrame, blocking_keys: Sequence[str], is_eligible: Column
) -> DataFrame:
    """Pair each `node` with the most frequent eligible node in its block, as `best`, excluding self-matches.

    Names in a block differ by one letter or by street type, so the alphabet or the number of types bounds its size.
    """
    best = F.min(F.when(is_eligible, F.col("node"))).over(
        Window.partitionBy(*blocking_keys)
    )
    return candidates.select("node", best.alias("best")).filter("best != node")
