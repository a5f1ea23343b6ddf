"""Find earlier comparables for each sale: same suburb and property type, nearest in land area.

To avoid a self-join, each sale is assigned to its (market, period) cell as both subject and candidate, and
to the next period's cell as a candidate only. Matching within a cell uses binary search (see `nearest_areas`).
Cells too large for one task are split into area bands, with the few relevant candidates replicated across bands.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics import nearest_areas
from lotledger.models.geography import SUBURB
from lotledger.operators.joins import join_lookup, anti_join_keys
from lotledger.operators.picks import first_per_group
from lotledger.sources.storage import materialize

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(nearest_areas)

MARKET_KEYS = (*SUBURB, "property_type")
CELL_KEYS = (*MARKET_KEYS, "period")
TILE_KEYS = (*CELL_KEYS, "band", "share")
SUBJECT_COLUMNS = ("unique_row_id", "property_id", "unit_number", "day", "sale_price")
CANDIDATE_COLUMNS = (
    *CELL_KEYS,
    "day",
    "area",
    "sale_price",
    "unique_row_id",
    "offered",
)
TIEBREAK_COLUMNS = ("sale_price", "unique_row_id")

ROWS_PER_TASK = 200_000


def comparable_sales(
    sales: DataFrame, count: int = 5, lookback_days: int = 365
) -> DataFrame:
    """Return the top `count` comparables, by `rank`, for each staged sale with a contract date and suburb.

    A comparable has a positive price and a contract date 1 to `lookback_days` days earlier. Results are ranked
    by `area_gap` ascending, nulls last; an area is known only if it is positive and in square metres. Ties are
    broken by latest contract date, then lowest price, then lowest row key.
    """
    area = F.when(
        (F.col("area_type") == "M") & (F.col("land_area_sqm") > 0),
        F.col("land_area_sqm"),
    ).otherwise(0)
    valid_sales = sales.dropna(subset=[*SUBURB, "contract_date"]).withColumn(
        "day", F.unix_date("contract_date")
    )
    cells = _assign_cells(
        materialize(
            valid_sales.select(*SUBJECT_COLUMNS, *MARKET_KEYS, area.alias("area"))
        ),
        lookback_days,
    )
    num_tasks = max(
        sales.sparkSession.sparkContext.defaultParallelism,
        math.ceil(cells.count() / ROWS_PER_TASK),
    )
    tiles = _split_into_tiles(cells, count).withColumn(
        "task", F.pmod(F.xxhash64(*TILE_KEYS), F.lit(num_tasks))
    )
    schema_exprs = (
        "1 AS rank",
        "unique_row_id AS row_id",
        "day AS offer_day",
        "sale_price AS price",
        "area AS area_gap",
    )
    ranked = tiles.groupBy("task").applyInArrow(
        lambda rows: nearest_areas.find_nearest_candidates(
            rows, TILE_KEYS, SUBJECT_COLUMNS, count, lookback_days
        ),
        cells.selectExpr(*SUBJECT_COLUMNS, *schema_exprs).schema.toNullable(),
    )
    return ranked.select(
        "unique_row_id",
        "property_id",
        "unit_number",
        F.date_from_unix_date("day").alias("contract_date"),
        "sale_price",
        "rank",
        F.col("row_id").alias("comparable_row_id"),
        F.date_from_unix_date("offer_day").alias("comparable_date"),
        F.col("price").alias("comparable_price"),
        "area_gap",
    )


def _assign_cells(sales: DataFrame, lookback_days: int) -> DataFrame:
    """Assign each sale to its own period as a subject (`asks`) and replicate candidates (`offered`) to the next."""
    flagged = sales.withColumn(
        "offered", F.coalesce(F.col("sale_price") > 0, F.lit(False))
    )
    exploded = flagged.withColumn("asks", F.explode(F.lit([True, False]))).filter(
        "asks OR offered"
    )
    period = F.floor(F.col("day") / lookback_days) + (~F.col("asks")).cast("int")
    subject_only_columns = {
        name: F.when(F.col("asks"), F.col(name))
        for name in SUBJECT_COLUMNS
        if name not in CANDIDATE_COLUMNS
    }
    return exploded.withColumns({"period": period, **subject_only_columns})


def _split_into_tiles(cells: DataFrame, count: int) -> DataFrame:
    """Split cells into bounded-size tiles. Each subject goes to one tile containing all its possible matches.

    A normal cell is a single tile. A skewed cell is split into bands, with subjects salted into `shares` buckets.
    """
    skewed_keys = materialize(
        cells.groupBy(*CELL_KEYS)
        .count()
        .filter(F.col("count") > ROWS_PER_TASK)
        .select(*CELL_KEYS)
    )
    unsplit_cells = cells.withColumns({"band": F.lit(0), "share": F.lit(0)})
    if skewed_keys.isEmpty():
        return unsplit_cells
    skewed_rows = join_lookup(cells, skewed_keys, CELL_KEYS, "left_semi")
    bands = materialize(_compute_area_bands(skewed_rows))

    def assign_band(df: DataFrame) -> DataFrame:
        band_index = (
            F.size(F.filter("bands", lambda band: band["least"] <= F.col("area"))) - 1
        )
        return join_lookup(df, bands, CELL_KEYS, "inner").withColumn("band", band_index)

    num_salts = F.col("bands")[F.col("band")]["shares"]
    subjects = assign_band(skewed_rows.filter("asks")).withColumns(
        {"offered": F.lit(False), "share": F.pmod(F.hash(*SUBJECT_COLUMNS), num_salts)}
    )
    # Among candidates with the same day and area, only the top `count` can be selected.
    candidates = first_per_group(
        skewed_rows.filter("offered").select(*CANDIDATE_COLUMNS),
        [*CELL_KEYS, "day", "area"],
        TIEBREAK_COLUMNS,
        count,
    )
    in_band = assign_band(candidates).drop("bands")
    cross_band = _get_cross_band_candidates(in_band, bands, count)
    replicated = join_lookup(in_band.unionByName(cross_band), bands, CELL_KEYS, "inner")
    replicated = replicated.withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).withColumn("asks", F.lit(False))
    tiles = subjects.unionByName(replicated, allowMissingColumns=True).drop("bands")
    return anti_join_keys(unsplit_cells, skewed_keys).unionByName(tiles)


def _compute_area_bands(rows: DataFrame) -> DataFrame:
    """Return each cell's sorted `bands`, each with a minimum area (`least`) and salt bucket count (`shares`).

    Unknown areas get a separate band.
    """
    area_counts = rows.groupBy(*CELL_KEYS, "area").agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("questions")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*CELL_KEYS).orderBy("area")
    ) - F.col("rows")
    numbered = area_counts.withColumn(
        "number", F.when(F.col("area") > 0, F.floor(preceding_rows / ROWS_PER_TASK))
    )
    num_salts = F.greatest(F.ceil(F.sum("questions") / ROWS_PER_TASK), F.lit(1)).cast(
        "int"
    )
    bands = numbered.groupBy(*CELL_KEYS, "number").agg(
        F.min("area").alias("least"), num_salts.alias("shares")
    )
    return bands.groupBy(*CELL_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("least", "shares"))).alias("bands")
    )


def _get_cross_band_candidates(
    candidates: DataFrame, bands: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` candidates from other bands for each band, day and `side`.

    Side 1 is replicated to higher bands, largest area first, and side -1 to lower bands, smallest first.
    Side 0 is replicated to or from the unknown-area band, where area does not affect the ranking.
    """
    keys = [*CELL_KEYS, "band", "day", "side"]
    order = [-F.col("side") * F.col("area"), *TIEBREAK_COLUMNS]
    boundary_candidates = first_per_group(
        candidates.withColumn("side", F.explode(F.lit([-1, 0, 1]))), keys, order, count
    )
    with_targets = join_lookup(boundary_candidates, bands, CELL_KEYS, "inner").select(
        "*", F.posexplode("bands.least").alias("target", "least")
    )
    side = F.when(F.least("least", "area") == 0, 0).otherwise(
        F.sign(F.col("target") - F.col("band"))
    )
    cross_band = with_targets.filter(
        (F.col("target") != F.col("band")) & (F.col("side") == side)
    )
    return first_per_group(
        cross_band.withColumn("band", F.col("target")), keys, order, count
    ).select(*candidates.columns)
