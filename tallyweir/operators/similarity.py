"""Exact set similarity join by prefix filtering (Bayardo et al. 2007, Xiao et al. 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    collect_list,
    explode,
    size,
    sort_array,
    struct,
)

from tallyweir.operators.folds import count
from tallyweir.operators.joins import salted_join, with_group_aggregates
from tallyweir.storage import checkpoint_df


def _extract_prefixes(
    sets_df: DataFrame, min_overlap: int, min_jaccard: float
) -> DataFrame:
    """Return each set's prefix: enough of its rarest items that any matching set must share one.

    `remaining` counts the item and those after it, an upper bound on an overlap starting there.
    """
    items_df = sets_df.select("id", explode("items").alias("item"))
    required_overlap = f"greatest({min_overlap}, ceil({min_jaccard} * size(items)))"
    return (
        with_group_aggregates(items_df, ["item"], {"holders": count()}, spread_by="id")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("holders", "item"))).alias("items"))
        .selectExpr(
            "id",
            "size(items) AS size",
            f"posexplode(slice(items, 1, int(size(items) - {required_overlap} + 1))) AS (skipped, entry)",
        )
        .filter("entry.holders > 1")
        .selectExpr("id", "size", "size - skipped AS remaining", "entry.item")
    )


def find_similar_pairs(
    sets_df: DataFrame, min_overlap: int, min_jaccard: float
) -> DataFrame:
    """Return each pair of similar sets once, as the ID columns `one` and `other`.

    `sets_df` has a unique `id` and an array of distinct `items`. A pair matches if it shares at
    least `min_overlap` items and has a Jaccard similarity of at least `min_jaccard`. Sets are
    joined only on their rarest items, so an item found in nearly every set creates no candidates.
    """
    eligible_df = sets_df.filter(size("items") >= min_overlap).select("id", "items")
    prefixes_df = checkpoint_df(
        _extract_prefixes(eligible_df, min_overlap, min_jaccard)
    )

    def build_jaccard_filter(overlap: str, left_size: str, right_size: str) -> str:
        return f"{overlap} >= {min_jaccard} * ({left_size} + {right_size} - {overlap})"

    # The smaller set of a pair must meet the threshold against a set of equal size, its best case.
    smaller_df = prefixes_df.filter(
        build_jaccard_filter("remaining", "size", "size")
    ).selectExpr("item", "id AS one", "size AS one_size", "remaining AS one_remaining")
    candidates_df = (
        salted_join(smaller_df, prefixes_df, ["item"])
        .filter("one_size < size OR (one_size = size AND one < id)")
        .filter(
            build_jaccard_filter("least(one_remaining, remaining)", "one_size", "size")
        )
        .selectExpr("one", "id AS other")
        .distinct()
    )
    return (
        candidates_df.join(eligible_df.toDF("one", "one_items"), "one")
        .join(eligible_df.toDF("other", "other_items"), "other")
        .withColumn("shared", size(array_intersect("one_items", "other_items")))
        .filter(f"shared >= {min_overlap}")
        .filter(build_jaccard_filter("shared", "size(one_items)", "size(other_items)"))
        .select("one", "other")
    )
