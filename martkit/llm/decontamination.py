"""Detect benchmark items in a corpus, including rewrites with different numbers, names and units.

Token windows and template windows of the documents are hash-joined to those of the items. Template
matches at the same offset form an alignment, whose slots must be consistent: each item value maps
to a single replacement, and distinct names or units stay distinct. Conflicting slots are not
counted, and an alignment is discarded if most of its names conflict.

Windows shared by many items, such as instructions, do not identify any one item and are excluded
from the join. This bounds the join fan-out per window. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martkit.llm.corpus import (
    filter_by_keys,
    select_id_and_text,
    variant,
    text_or_empty,
)
from martkit.llm.templates import IS_SLOT, NAME, NUMBER, with_template
from martkit.operators.joins import broadcast_if_small, lookup_join
from martkit.plans.lineage import materialise, materialise_and_measure

# Broadcast up to this many 8-byte window keys, so that only matching windows are shuffled. Larger
# benchmarks fall back to a shuffle join.
MAX_BROADCAST_KEYS = 8_000_000

_DOCUMENT_KEYS = ("doc_id", "variant")
_ITEM_COLUMNS = ("item", "item_id", "item_tokens")
# Each track is named after the array column that its windows are sliced from.
_LITERAL, _GENERAL = "tokens", "template"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A window of ``window`` tokens is distinctive if at most ``max_sharing`` items contain it. Matches
    must cover ``min_tokens`` of an item, or ``min_share`` of the tokens in its distinctive windows.
    An item shorter than ``window`` forms a single window. A window with fewer than ``min_fixed``
    non-slot tokens only matches verbatim. An item with no distinctive windows must appear verbatim
    and in full. An item with fewer than ``shortest_passage`` tokens must be the entire document.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    shortest_passage: int = 4
    min_fixed: int = 3
    max_sharing: int = 4


DEFAULT_RULE = ContaminationRule()


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per document (``doc_id``, ``variant``) and ``item_id`` found in it.

    Of the item's ``item_tokens``, ``matched_tokens`` matched and ``verbatim_tokens`` were unchanged.
    ``benchmark`` must have ``item_id`` and ``text``. Duplicate items count once, under the smallest
    ID, and a rewrite is attributed to the first item with its template. Texts with no tokens,
    including null and empty strings, never match on either side.
    """
    texts = select_id_and_text(documents).withColumn("variant", variant())
    items = materialise(_deduplicate_items(benchmark))
    metrics = struct(count("*"), collect_set(struct("track", "width")))
    windows, (window_count, window_specs) = materialise_and_measure(
        _select_distinctive_windows(items, rule), metrics
    )
    keys = windows.select("key").distinct()
    matches = (
        _build_document_windows(
            texts, sorted(window_specs) or [(_LITERAL, rule.window)]
        )
        .join(broadcast(keys) if window_count <= MAX_BROADCAST_KEYS else keys, "key")
        .join(broadcast_if_small(windows), "key")
    )
    contamination = (
        _aggregate_alignments(matches)
        .groupBy(*_DOCUMENT_KEYS, *_ITEM_COLUMNS, "needed")
        .agg(
            *(
                _count_distinct_positions(name).alias(f"{name}_tokens")
                for name in ("matched", "verbatim")
            )
        )
        .where("matched_tokens >= needed")
        .drop("item", "needed")
    )
    fallback_items = items.join(windows, "item", "left_anti")
    fallback_items = fallback_items.withColumn(
        "width", least("item_tokens", lit(rule.window))
    )
    if widths := [
        width for (width,) in fallback_items.select("width").distinct().collect()
    ]:
        contamination = contamination.unionByName(
            _find_full_item_matches(texts, fallback_items, widths, rule)
        )
    return materialise(contamination)


def build_contamination_report(
    documents: DataFrame, contamination: DataFrame
) -> DataFrame:
    """Return each row's ``contaminated`` flag, number of matched items and strongest match."""
    best_match = expr(
        "min(struct(-matched_tokens, -verbatim_tokens, item_id, matched_tokens, verbatim_tokens))"
    )
    summary = contamination.groupBy(*_DOCUMENT_KEYS).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    keys_df = documents.select("doc_id", variant().alias("variant"))
    return lookup_join(keys_df, summary, _DOCUMENT_KEYS).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.matched_tokens, 0) AS matched_tokens",
        "coalesce(best.verbatim_tokens, 0) AS verbatim_tokens",
    )


def remove_contaminated(documents: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop every document listed in ``contamination``, including duplicate rows."""
    keys = {"doc_id": col("doc_id"), "variant": variant()}
    return filter_by_keys(
        documents, broadcast_if_small(contamination.select(*keys)), keys, "left_anti"
    )


def _slice_window(column: str, width: Column | int) -> Column:
    return F.slice(column, col("at") + 1, width)


def _key(track: str, width: Column | int) -> Column:
    return xxhash64(lit(track == _LITERAL), lit(width), _slice_window(track, width))


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    return (
        with_template(benchmark.select("item_id", text_or_empty().alias("text")))
        .groupBy("tokens", "template", "values", "starts")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {"item": xxhash64("tokens", "template"), "item_tokens": size("tokens")}
        )
        .where("item_tokens > 0")
    )


def _build_item_windows(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return each item window with its join ``key``, token positions (``places``) and ``slots``."""

    def explode_windows(track: str, start_sql: str, stop_sql: str) -> DataFrame:
        slot_sql = "struct(k AS k, starts[at + k] AS place, kind AS kind, values[at + k] AS old)"
        template_sql = f"slice(template, at + 1, if(track = '{_GENERAL}', width, 0))"
        slots_sql = f"filter(transform({template_sql}, (kind, k) -> {slot_sql}), slot -> slot.kind {IS_SLOT})"
        width = col("width")
        return (
            items.withColumn("width", least(size(track), lit(rule.window)))
            .withColumn("at", explode(sequence(lit(0), size(track) - width)))
            .withColumns({"track": lit(track), "key": _key(track, width)})
            .selectExpr(
                *(*_ITEM_COLUMNS, "form", "track", "width", "key", "at AS item_at"),
                f"sequence({start_sql}, {stop_sql} - 1) AS places",
                f"xxhash64(slice(tokens, {start_sql} + 1, {stop_sql} - {start_sql})) AS wording",
                f"{slots_sql} AS slots",
            )
        )

    items = items.where(col("item_tokens") >= rule.shortest_passage)
    items = items.withColumn("form", xxhash64("template"))
    template_windows = explode_windows(
        _GENERAL, "starts[at]", "coalesce(get(starts, at + width), item_tokens)"
    )
    template_windows = template_windows.where(
        col("width") - size("slots") >= rule.min_fixed
    )
    return explode_windows(_LITERAL, "at", "at + width").union(template_windows)


def _select_distinctive_windows(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Keep windows shared by few items and add each item's token threshold as ``needed``.

    Items with the same template are one question with different values. They count once towards a
    template window's frequency, unless the window is identical in all items that contain it. Only
    the first item of each template keeps its template windows.
    """
    windows = materialise(_build_item_windows(items, rule))
    template_stats = windows.groupBy("key", "form").agg(
        count_distinct("item").alias("items"),
        F.min(struct("item_id", "item"))["item"].alias("first_item"),
        F.min("wording").alias("low"),
        F.max("wording").alias("high"),
    )
    frequency = when(F.min("low") == F.max("high"), F.sum("items")).otherwise(
        count("*")
    )
    key_stats = template_stats.groupBy("key").agg(frequency.alias("sharing"))
    key_stats = template_stats.join(
        key_stats.where(col("sharing") <= rule.max_sharing), "key", "left_semi"
    )
    distinctive = windows.join(key_stats, ["key", "form"])
    distinctive = distinctive.where(
        (col("track") == _LITERAL) | expr("item = first_item")
    )
    required_tokens = least(
        lit(rule.min_tokens), _count_distinct_positions("places") * rule.min_share
    )
    thresholds = distinctive.groupBy("item").agg(required_tokens.alias("needed"))
    return (
        distinctive.select(*windows.columns)
        .drop("form", "wording")
        .join(thresholds, "item")
    )


def _build_document_windows(
    texts: DataFrame, window_specs: Sequence[tuple[str, int]]
) -> DataFrame:
    window_values = _slice_window("values", max(width for _, width in window_specs))
    return (
        with_template(texts)
        .withColumn("at", explode(sequence(lit(0), size("tokens"))))
        .withColumn("key", explode(array(*(_key(*spec) for spec in window_specs))))
        .select(
            *_DOCUMENT_KEYS,
            "at",
            "key",
            window_values.alias("found"),
            size("tokens").alias("doc_tokens"),
        )
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Return the ``matched`` and ``verbatim`` item token positions for each alignment.

    The size of every collected set is bounded by the item length.
    """
    bindings_sql = "transform(slots, one -> struct(one.place, one.kind, one.old, found[one.k] AS new))"
    alignments = matches.groupBy(
        *_DOCUMENT_KEYS, *_ITEM_COLUMNS, "needed", "track", expr("at - item_at")
    ).agg(
        expr("array_distinct(flatten(collect_set(places))) AS covered"),
        expr(f"array_distinct(flatten(collect_set({bindings_sql}))) AS slots"),
    )
    # Distinct numbers may map to the same value by chance; for names or units that is a conflict.
    conflicts_sql = f"""filter(slots, one -> exists(slots, other -> one.kind = other.kind AND if(
        one.old = other.old, one.new != other.new, one.new = other.new AND one.kind != {NUMBER}
    )))"""

    def count_name_slots(column: str) -> Column:
        return size(F.filter(column, lambda slot: slot.kind == NAME))

    empty_array = array().cast("array<int>")
    consistent_positions = array_except("covered", "clashing.place")
    is_invalid = 2 * count_name_slots("clashing") > count_name_slots("slots")
    return alignments.withColumn("clashing", expr(conflicts_sql)).withColumns(
        {
            "matched": when(is_invalid, empty_array).otherwise(consistent_positions),
            "verbatim": when(col("track") == _LITERAL, col("covered")).otherwise(
                empty_array
            ),
        }
    )


def _count_distinct_positions(column: str) -> Column:
    return size(array_distinct(flatten(collect_set(sort_array(column)))))


def _find_full_item_matches(
    texts: DataFrame, items: DataFrame, widths: Sequence[int], rule: ContaminationRule
) -> DataFrame:
    """Find whole items by joining on their prefix, then comparing one hash per candidate length."""
    prefixes = items.withColumn("at", lit(0)).withColumn(
        "key", _key(_LITERAL, col("width"))
    )
    candidate_spans = (
        _build_document_windows(texts, [(_LITERAL, width) for width in widths])
        .join(
            broadcast_if_small(prefixes.select("key", "item_tokens").distinct()), "key"
        )
        .where(f"item_tokens >= {rule.shortest_passage} OR item_tokens = doc_tokens")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(struct("at", "item_tokens")).alias("stretches"))
    )
    candidates = lookup_join(
        texts, broadcast_if_small(materialise(candidate_spans)), _DOCUMENT_KEYS, "inner"
    )
    return (
        with_template(candidates)
        .select(*_DOCUMENT_KEYS, "tokens", inline("stretches"))
        .select(
            *_DOCUMENT_KEYS,
            xxhash64(_slice_window("tokens", col("item_tokens"))).alias("wording"),
        )
        .distinct()
        .join(items.withColumn("wording", xxhash64("tokens")), "wording")
        .selectExpr(
            *(*_DOCUMENT_KEYS, "item_id", "item_tokens"),
            *("item_tokens AS matched_tokens", "item_tokens AS verbatim_tokens"),
        )
    )
