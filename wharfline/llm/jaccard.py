"""A Jaccard self-join on word shingles using vertical partitioning (after Rong et al., 2017).

All shingles are sorted into one global order, rarest first (see `shingles`). That order is split into *fragments*, and
every document into one segment per fragment. The overlap of two documents is counted independently in each fragment,
and the partial counts are summed per pair. The result is exact, with no estimation or sampling.

Two documents can match only if their prefixes share a token. A token's *postings* (`holders`), one per document with
that token in its prefix, may cover a third of the corpus, so they are not compared pairwise. First, each is compared
only with the token's most central posting, which connects a cluster of near-duplicates at linear cost. Then the
*outliers*, the postings outside a token's largest component, are compared with the postings in other components, in
growing batches until none remain. Only pairs that are already connected are skipped.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.llm.components import connected_components
from wharfline.llm.frames import (
    array_sum,
    join_lookup,
    stage_with_metrics,
    sanitize_text,
)
from wharfline.llm.shingles import BLOCK_BYTES, build_shingle_profiles
from wharfline.operators.joins import join_to_lookup
from wharfline.storage import materialize

# Number of outliers compared per token in the first pass, and the growth factor for each later pass.
STRAYS_PER_PASS = 32
# A token's postings are salted into buckets (`lane`) of this size, so separate tasks can join them to the outliers.
LANE_HOLDERS = 4096
_ROW_KEY = ["doc_id", "text_hash"]

Verifier = Callable[[DataFrame], DataFrame]


class JaccardJoinResult(NamedTuple):
    """`members` has one row per document; `links` has one row per verified match between distinct shingle sets."""

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    min_percent: int = 75,
    fragments: int = 8,
    every_link: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least `min_percent`, and group them.

    `members` has `doc_id`, `text_hash`, `n_shingles`, `set_id` (the smallest id with the same set), `component_id`
    (the smallest id in the connected component) and `kept`, which is true for exactly one row per component: the one
    with the smallest id, with nulls last and ties broken by `text_hash`. `links` has two set ids, `first` and `second`,
    with their `overlap` and `similarity`. It holds enough edges to span the components. With `every_link` it holds all
    edges, whose number can be quadratic in the component size.

    A text with fewer words than a shingle forms a single shingle. A null text, or one without words, has no shingles
    and matches nothing. Long texts are not truncated. Every row counts as a document, even with a null or duplicate id;
    a component with only null ids has a null `component_id`. Other columns are ignored, and empty input gives empty
    output.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1 or fragments < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words and fragments at least 1"
        )
    rows = docs.select(*_build_row_key(doc_id, text), sanitize_text(text).alias("text"))
    profiles = materialize(
        build_shingle_profiles(rows, shingle_words, min_percent, block_bytes)
    )
    candidates = profiles.filter(F.isnotnull("fingerprint"))
    canonical = candidates.groupBy("fingerprint").agg(
        F.min("node").alias("original"), F.min("doc_id").alias("set_id")
    )
    candidates = materialize(
        join_to_lookup(candidates, canonical, ["fingerprint"]).drop("fingerprint")
    )

    sets = candidates.filter("node = original")
    verify = partial(
        _verify_candidates,
        segments=_split_into_segments(sets, fragments),
        min_percent=min_percent,
    )
    postings = sets.select(
        "node", F.col("n_shingles").alias("size"), F.inline("prefix")
    )
    edges, roots = (_find_all_edges if every_link else _find_spanning_edges)(
        postings, verify
    )
    return JaccardJoinResult(
        _assign_group_membership(profiles, candidates, roots), edges.drop("a", "b")
    )


def deduplicate_by_jaccard(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Return the rows that `jaccard_join` marks as kept, with their original columns, deduplicated by id and text."""
    members = jaccard_join(docs, doc_id=doc_id, text=text, **options).members
    rows_per_key = members.groupBy(*_ROW_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    # Most rows are unaffected, so only dropped or duplicated keys are joined back.
    affected_keys = materialize(rows_per_key.filter("NOT kept OR rows > 1"))
    rows = docs.select(*_build_row_key(doc_id, text), F.struct("*").alias("row"))
    unaffected_rows = join_lookup(
        rows, affected_keys.select(*_ROW_KEY), _ROW_KEY, "anti"
    )
    duplicate_rows = join_lookup(
        rows, affected_keys.filter("kept").select(*_ROW_KEY), _ROW_KEY, "semi"
    )
    return unaffected_rows.unionByName(duplicate_rows.dropDuplicates(_ROW_KEY)).select(
        "row.*"
    )


def _build_row_key(doc_id: str, text: str) -> tuple[Column, Column]:
    return F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")


def _split_into_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Return one row per set and non-empty segment. Quantile boundaries balance the token counts across fragments."""
    tokens = sets.select(F.explode(F.map_keys("shared")).alias("token"))
    quantiles = tokens.approxQuantile(
        "token", [i / fragments for i in range(1, fragments)], 0.01
    )
    bounds = sorted({0, *map(int, quantiles), 2**63 - 1})

    def build_segment(low: int, high: int) -> Column:
        return F.map_filter("shared", lambda token, _: (token >= low) & (token < high))

    segments = F.posexplode(
        F.array(*(build_segment(low, high) for low, high in pairwise(bounds)))
    )
    return sets.select(
        "node", "set_id", "n_shingles", segments.alias("fragment", "segment")
    ).filter("size(segment) > 0")


def _verify_candidates(
    meetings: DataFrame, segments: DataFrame, min_percent: int
) -> DataFrame:
    """Return the candidate posting pairs (`a`, `b`) in `meetings` whose summed partial overlaps meet the threshold."""
    eligible = meetings.filter(
        "a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
    )
    candidates = eligible.selectExpr(
        "least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b"
    ).distinct()
    left = candidates.join(
        segments.toDF("a", "id_a", "size_a", "fragment", "segment_a"), "a"
    )
    segment_pairs = left.join(
        segments.toDF("b", "id_b", "size_b", "fragment", "segment_b"), ["b", "fragment"]
    )
    intersection = F.map_zip_with(
        "segment_a",
        "segment_b",
        lambda _, a, b: F.least(F.zeroifnull(a), F.zeroifnull(b)),
    )
    overlaps = segment_pairs.groupBy(
        "a", "b", "id_a", "id_b", (F.col("size_a") + F.col("size_b")).alias("sizes")
    ).agg(F.sum(array_sum(F.map_values(intersection))).alias("overlap"))
    return overlaps.filter(
        100 * F.col("overlap") >= min_percent * (F.col("sizes") - F.col("overlap"))
    ).selectExpr(
        "a",
        "b",
        "if(id_a <= id_b, id_a, id_b) AS first",
        "if(id_a <= id_b, id_b, id_a) AS second",
        "overlap",
        "overlap / (sizes - overlap) AS similarity",
    )


def _find_all_edges(
    holders: DataFrame, verify: Verifier
) -> tuple[DataFrame, DataFrame]:
    pending = materialize(
        _select_pending_postings(
            holders.withColumn("component", F.col("node")), float("inf")
        )
    )
    edges = materialize(verify(_pair_with_outliers(pending)))
    return edges, connected_components(edges.select("a", "b"))


def _find_spanning_edges(
    holders: DataFrame, verify: Verifier
) -> tuple[DataFrame, DataFrame]:
    edges = materialize(
        verify(_pair_with_centres(holders.withColumn("component", F.col("node"))))
    )
    roots = connected_components(edges.select("a", "b"))
    quota, has_remaining = STRAYS_PER_PASS, True
    while has_remaining:
        labelled = (
            holders.join(roots, "node", "left")
            .withColumn("component", F.coalesce("root", "node"))
            .drop("root")
        )
        pending, outlier_counts = stage_with_metrics(
            _select_pending_postings(labelled, quota),
            all=F.count_if("is_stray"),
            tried=F.count_if("is_tried"),
        )
        if outlier_counts["tried"]:
            new_edges, metrics = stage_with_metrics(
                verify(_pair_with_outliers(pending)), links=F.count("*")
            )
            if metrics["links"]:
                edges = edges.union(new_edges)
                roots = connected_components(roots.union(new_edges.select("a", "b")))
        holders = pending.filter("NOT is_tried").select(*holders.columns)
        quota = quota * STRAYS_PER_PASS
        has_remaining = outlier_counts["all"] > outlier_counts["tried"]
    return edges, roots


def _build_posting_struct() -> Column:
    return F.struct("node", "component", "size", "reach")


def _pair_with_centres(holders: DataFrame) -> DataFrame:
    """Pair each posting with its token's centre, the posting with the highest ratio of `reach` to `size`.

    Among near-duplicates, the centre is the least edited document.
    """
    centre = F.max_by(
        _build_posting_struct(), F.struct(F.col("reach") / F.col("size"), "node")
    )
    centres = (
        holders.groupBy("token")
        .agg(centre.alias("a"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return join_to_lookup(
        holders.select("token", _build_posting_struct().alias("b")), centres, ["token"]
    )


def _select_pending_postings(holders: DataFrame, quota: float) -> DataFrame:
    """Return the postings that could still merge components, flagging about `quota` outliers per token `is_tried`."""
    component_stats = holders.groupBy("token", "component").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = component_stats.groupBy("token").agg(
        F.max_by("component", F.struct("holders", "component")).alias("largest"),
        (F.sum("holders") - F.max("holders")).alias("strays"),
        F.ceil(F.sum("holders") / LANE_HOLDERS).alias("lanes"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    unresolved = join_to_lookup(holders, token_stats.filter("strays > 0"), ["token"])
    is_outlier = F.col("component") != F.col("largest")
    is_selected = F.pmod(F.xxhash64("node"), 2**32) / 2**32 * F.col("strays") < quota
    return unresolved.filter("reach >= least_size AND size <= most_reach").select(
        *holders.columns,
        "lanes",
        is_outlier.alias("is_stray"),
        (is_outlier & is_selected).alias("is_tried"),
    )


def _pair_with_outliers(pending: DataFrame) -> DataFrame:
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lanes") - 1))
    outliers = pending.filter("is_tried").select(
        "token", all_salts.alias("lane"), _build_posting_struct().alias("a")
    )
    salted = pending.select(
        "token",
        F.pmod(F.hash("node"), "lanes").alias("lane"),
        _build_posting_struct().alias("b"),
    )
    return outliers.join(salted, ["token", "lane"])


def _assign_group_membership(
    profiles: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Assign documents to components. Only match candidates are joined, so most documents avoid a shuffle."""
    labelled = join_to_lookup(
        candidates, roots.toDF("original", "root"), ["original"], "left"
    )
    labelled = labelled.withColumn("root", F.coalesce("root", "original"))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "node")
    representatives = labelled.groupBy("root").agg(F.min(sort_key).alias("lead"))
    doc_columns = ("doc_id", "text_hash", "n_shingles")
    members = join_to_lookup(labelled, representatives, ["root"]).selectExpr(
        *doc_columns,
        "set_id",
        "lead.doc_id AS component_id",
        "lead.node = node AS kept",
    )
    return members.union(
        profiles.filter(F.isnull("fingerprint")).selectExpr(
            *doc_columns, "doc_id", "doc_id", "true"
        )
    )
