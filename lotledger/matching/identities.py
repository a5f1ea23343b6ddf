"""Recovery and grouping of property ids based on sale addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.models.properties import has_property_id
from lotledger.operators.components import component_roots
from lotledger.operators.joins import join_null_safe, join_skewed
from lotledger.sources.storage import materialize

# Exact-match join key. An address with a null in any column never matches.
ADDRESS = ("postcode", "suburb", "street_name", "street_number")


def recover_blank_ids(sales: DataFrame) -> DataFrame:
    """Return the sales with no property id, recovering the id where the address maps to exactly one."""
    ids_by_address = (
        sales.filter(has_property_id())
        .dropna(subset=ADDRESS)
        .select(*ADDRESS, "property_id")
        .distinct()
        .groupBy(*ADDRESS)
        .agg(F.count("*").alias("candidates"), F.min("property_id").alias("candidate"))
    )
    sales_without_id = materialize(
        sales.filter(~has_property_id()).select(
            "unique_row_id", "contract_date", *ADDRESS
        )
    )
    return join_skewed(sales_without_id, ids_by_address, ADDRESS).select(
        *sales_without_id.columns,
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias(
            "recovered_property_id"
        ),
    )


def identity_groups(sales: DataFrame) -> DataFrame:
    """Assign each property id to a connected component of ids linked by shared addresses.

    `group_id` is the minimum id in the component. Ids are linked to the minimum id at their address
    rather than pairwise, so the graph grows only linearly with the number of sales.
    """
    id_address_counts = materialize(
        sales.filter(has_property_id()).groupBy("property_id", *ADDRESS).count()
    )
    with_full_address = id_address_counts.dropna(subset=ADDRESS)
    address_stats = with_full_address.groupBy(*ADDRESS).agg(
        F.min("property_id").alias("least_id"), F.count("*").alias("ids")
    )
    edges = join_null_safe(
        with_full_address, address_stats.filter("ids > 1"), ADDRESS, "inner"
    ).select("property_id", "least_id")
    roots = component_roots(edges).withColumnRenamed("node", "property_id")
    members = materialize(
        id_address_counts.groupBy("property_id")
        .agg(F.sum("count").alias("sales"))
        .join(roots, "property_id", "left")
        .select(
            "property_id", F.coalesce("root", "property_id").alias("group_id"), "sales"
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("sales").alias("group_sales")
    )
    return join_null_safe(members.drop("sales"), group_stats, ["group_id"])
