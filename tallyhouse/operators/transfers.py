"""Pairing the two legs of transfers between a household's own accounts.

The matching is greedy: candidate pairs are accepted in order of difference in amount, days apart,
outflow id and inflow id, as long as both legs are free.

Legs are cut into blocks that can't affect each other. Nearly all blocks have a handful of legs, and
an expression pairs those. Only the contested legs of larger blocks go to Python. A block that is
too large for a task is thinned out by distributed passes, which accept the pairs that are each
other's best choice: no earlier pair can take a leg from those.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.frames import materialise_lookup_table, union_all
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.ordered import LastBefore, SumBefore, with_lookback_columns
from tallyhouse.operators.pairing import Tolerance, pair_blocks
from tallyhouse.session import ship_package
from tallyhouse.settings import GROUP_ROWS_SETTING, max_group_rows, shuffle_partitions
from tallyhouse.sources.scratch import materialise_to_scratch

DEFAULT_TOLERANCE = Tolerance()

_PAIR_SCHEMA = (
    "out_entry_id BIGINT, in_entry_id BIGINT, days_apart INT, gap_cents BIGINT"
)

# Legs that agree in all of these are copies: only their ids decide which is paired first.
_DUPLICATE_LEG_KEYS = ["household_id", "is_outflow", "day", "cents", "account"]
_BLOCK_KEYS = ["household_id", "band", "spell"]

# The candidate pairs of a block with at most so many legs are listed within its row.
_SMALL_BLOCK_MAX_LEGS = 32

# Only a chain of ties, in which each pair depends on the one before, takes more than a few passes.
_MAX_PASSES = 100


def match_transfers(
    transactions: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """One row per outgoing transfer, with the inflow that it is paired with, if any."""
    transfers = transactions.filter(
        "category3 = 'Transfer' AND local_date IS NOT NULL"
    ).select(
        "entry_id",
        "household_id",
        (F.col("sgd_amount") < 0).alias("is_outflow"),
        F.unix_date("local_date").alias("day"),
        F.abs(to_cents("sgd_amount")).cast("bigint").alias("cents"),
        F.col("bank_source").alias("account"),
    )
    legs = materialise_to_scratch(transfers.filter("cents > 0"), "transfer-legs")
    outflows = legs.filter("is_outflow").select(
        F.col("entry_id").alias("out_entry_id"),
        "household_id",
        F.date_from_unix_date("day").alias("local_date"),
        (-from_cents("cents")).alias("sgd_amount"),
    )
    return outflows.join(
        union_all(_match_legs(legs, tolerance)), "out_entry_id", "left"
    )


def _match_legs(legs: DataFrame, tolerance: Tolerance) -> Iterator[DataFrame]:
    """All pairs: those of the blocks that fit a task, and then, pass by pass, those of the rest."""
    budget = max_group_rows(legs.sparkSession)
    size = F.col("block_legs")
    few = min(_SMALL_BLOCK_MAX_LEGS, budget)
    for _ in range(_MAX_PASSES):
        blocked = materialise_to_scratch(
            _with_block_keys(legs, tolerance).filter(size > 1), "transfer-blocks"
        )
        (largest,) = blocked.agg(F.zeroifnull(F.max(size))).first()
        yield _match_small_blocks(blocked.filter(size <= few), tolerance)
        if largest > few:
            yield _match_blocks_with_arrow(
                blocked.filter(size.between(few + 1, budget)), tolerance
            )
        if largest <= budget:
            return
        oversized = blocked.filter(size > budget).select(*legs.columns)
        pairs, legs = _accept_mutual_best_matches(oversized, tolerance)
        yield pairs
    raise ValueError(
        f"{largest} transfer legs depend on each other; raise {GROUP_ROWS_SETTING}."
    )


def _match_small_blocks(legs: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Gather each block into a row, sort its candidates, and accept those whose legs are free."""

    def side(is_wanted: Column) -> Column:
        return F.collect_list(
            F.when(is_wanted, F.struct("entry_id", "day", "cents", "account"))
        )

    def candidates(sent: Column) -> Column:
        others = F.filter("inflows", lambda got: got["account"] != sent["account"])
        pairs = F.transform(
            others,
            lambda got: F.struct(
                F.abs(got["cents"] - sent["cents"]).alias("gap_cents"),
                (got["day"] - sent["day"]).alias("days_apart"),
                sent["entry_id"].alias("out_entry_id"),
                got["entry_id"].alias("in_entry_id"),
            ),
        )
        return F.filter(
            pairs,
            lambda pair: pair["days_apart"].between(0, tolerance.days)
            & (pair["gap_cents"] <= sent["cents"] / tolerance.parts),
        )

    def accept(taken: Column, pair: Column) -> Column:
        ends = ("out_entry_id", "in_entry_id")
        is_used = any_of(F.array_contains(taken[end], pair[end]) for end in ends)
        return F.when(is_used, taken).otherwise(F.array_append(taken, pair))

    is_outflow = F.col("is_outflow")
    return (
        legs.groupBy(*_BLOCK_KEYS)
        .agg(side(is_outflow).alias("outflows"), side(~is_outflow).alias("inflows"))
        .select(
            F.sort_array(F.flatten(F.transform("outflows", candidates))).alias("ranked")
        )
        .select(F.inline(F.aggregate("ranked", F.slice("ranked", 1, 0), accept)))
        .select("out_entry_id", "in_entry_id", "days_apart", "gap_cents")
    )


def _match_blocks_with_arrow(legs: DataFrame, tolerance: Tolerance) -> DataFrame:
    ship_package(legs.sparkSession)
    # Sized by their few bytes, the partitions would be merged and a few tasks would do all pairing.
    spread = legs.repartition(shuffle_partitions(legs.sparkSession), *_BLOCK_KEYS)
    pair = partial(pair_blocks, block=_BLOCK_KEYS, tolerance=tolerance)
    return spread.sortWithinPartitions(*_BLOCK_KEYS).mapInArrow(pair, _PAIR_SCHEMA)


def _with_block_keys(legs: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Add each leg's `band` of amounts, its `spell` of days, and that block's number of legs.

    Amounts are graded so that partners are at most one grade apart. A grade without legs, or more
    days without legs than a transfer may take, then separates two blocks.
    """
    graded = legs.withColumn("grade", F.floor(F.ln("cents") * (tolerance.parts - 1)))
    grid = ["household_id", "grade", "day"]
    blocks = (
        graded.groupBy(*grid)
        .count()
        .transform(_assign_run_ids, "band", ["household_id"], "grade", reach=1)
        .transform(
            _assign_run_ids,
            "spell",
            ["household_id", "band"],
            "day",
            reach=tolerance.days,
        )
        .withColumn("block_legs", F.sum("count").over(Window.partitionBy(*_BLOCK_KEYS)))
    )
    return graded.join(materialise_lookup_table(blocks), grid)


def _assign_run_ids(
    rows: DataFrame, name: str, keys: list[str], place: str, reach: int
) -> DataFrame:
    """Number the runs of rows in which each `place` is within `reach` of the one before."""
    in_order = Window.partitionBy(*keys).orderBy(place)
    starts = rows.withColumn(
        "_starts", F.col(place) - F.lag(place).over(in_order) > reach
    )
    return starts.withColumn(name, F.count_if("_starts").over(in_order)).drop("_starts")


def _accept_mutual_best_matches(
    legs: DataFrame, tolerance: Tolerance
) -> tuple[DataFrame, DataFrame]:
    """The pairs that are certain now, and the legs that may still find a partner after them."""
    copies = legs.groupBy(*_DUPLICATE_LEG_KEYS).agg(F.min("entry_id").alias("first_id"))
    copies = materialise_to_scratch(copies, "transfer-copies")
    choices = materialise_to_scratch(
        _find_best_candidates(copies, tolerance), "transfer-choices"
    )
    pair = ["out_first_id", "in_first_id"]
    sides = F.count("*").over(Window.partitionBy(*pair))
    mutual = choices.withColumn("sides", sides).filter("sides = 2")

    # The copies behind the first two follow them in order of id, until a rival's id comes between.
    certain = legs.join(_with_min_tied_id(mutual, copies), _DUPLICATE_LEG_KEYS).filter(
        "rival_id IS NULL OR entry_id < rival_id"
    )
    pairs = (
        with_lookback_columns(
            certain, [*pair, "is_outflow"], ["entry_id"], turn=SumBefore(F.lit(1))
        )
        .groupBy(*pair, "turn", "days_apart", "gap_cents")
        .agg(
            F.expr("max(entry_id) FILTER (WHERE is_outflow) AS out_entry_id"),
            F.expr("max(entry_id) FILTER (WHERE NOT is_outflow) AS in_entry_id"),
        )
    )
    pairs = materialise_to_scratch(pairs.drop(*pair, "turn").dropna(), "transfer-pairs")
    taken = pairs.select(
        F.explode(F.array("out_entry_id", "in_entry_id")).alias("entry_id")
    )
    hopeful = legs.join(choices, _DUPLICATE_LEG_KEYS, "left_semi").join(
        taken, "entry_id", "left_anti"
    )
    return pairs, materialise_to_scratch(hopeful, "transfer-legs")


def _find_best_candidates(copies: DataFrame, tolerance: Tolerance) -> DataFrame:
    """For each group of copies that has a candidate, its best one: the `partner`."""
    outflow_cents = F.expr("if(is_outflow, cents, partner.cents)")
    preference = F.struct("gap_cents", "days_apart", "partner.first_id")
    return (
        _find_nearest_candidates(copies, tolerance)
        .withColumn("gap_cents", F.abs(F.col("cents") - F.col("partner.cents")))
        .filter(F.col("gap_cents") <= outflow_cents / tolerance.parts)
        .groupBy(*_DUPLICATE_LEG_KEYS, "first_id")
        .agg(
            F.min_by(F.struct("gap_cents", "days_apart", "partner"), preference).alias(
                "best"
            )
        )
        .selectExpr(
            *_DUPLICATE_LEG_KEYS,
            "best.*",
            "if(is_outflow, first_id, best.partner.first_id) AS out_first_id",
            "if(is_outflow, best.partner.first_id, first_id) AS in_first_id",
        )
    )


def _find_nearest_candidates(copies: DataFrame, tolerance: Tolerance) -> DataFrame:
    """For each group of copies and day within reach, the next smaller and next larger `partner`.

    A group offers itself on its own day, where `days_apart` is -1, and is put among the opposite
    offers of each day that it can reach, once with the amounts rising and once falling. Its partner
    there is the nearest offer before it that comes from another account.
    """
    placed = (
        copies.repartition(
            shuffle_partitions(copies.sparkSession), *_DUPLICATE_LEG_KEYS
        )
        .withColumn(
            "days_apart", F.explode(F.sequence(F.lit(-1), F.lit(tolerance.days)))
        )
        .withColumn("way", F.explode(F.lit([-1, 1])))
        .selectExpr(
            "*",
            "if(days_apart < 0, struct(account, cents, first_id), NULL) AS offer",
            "is_outflow = (days_apart < 0) AS among_outflows",
            "day + greatest(days_apart, 0) * if(is_outflow, 1, -1) AS on_day",
            "struct(way * cents, days_apart, ~first_id) AS place",
        )
    )
    neighbours = with_lookback_columns(
        placed,
        ["household_id", "among_outflows", "on_day", "way"],
        ["place"],
        nearest=LastBefore("offer"),
        nearest_elsewhere=LastBefore(
            F.expr("if(offer.account != nearest.account, nearest, NULL)")
        ),
    )
    partner = F.expr("if(nearest.account = account, nearest_elsewhere, nearest)")
    return neighbours.filter("days_apart >= 0").withColumn("partner", partner)


def _with_min_tied_id(mutual: DataFrame, copies: DataFrame) -> DataFrame:
    """Add `rival_id`: the lowest id among other legs that are just as close to the partner."""
    place = ["household_id", "is_outflow", "day"]
    others = copies.selectExpr(
        *place, "cents AS as_close", "struct(account, first_id) AS other"
    )
    competes = F.expr(
        "other.account != partner.account AND (other.account != account OR as_close != cents)"
    )
    return (
        mutual.withColumn(
            "as_close", F.expr("explode(array(cents, 2 * partner.cents - cents))")
        )
        .join(others, [*place, "as_close"])
        .groupBy(*mutual.columns)
        .agg(F.min(F.when(competes, F.col("other.first_id"))).alias("rival_id"))
    )
