"""Licence detection with ordered signature rules, using built-in Spark expressions and no shuffle.

Text is normalized so that matching ignores case, punctuation, comment markers and line breaks. Every match of a rule
contains one of its keywords, so rules are prefiltered by keyword and most texts need no pattern matching. Overlaps are
resolved by first dropping matches contained in a longer one, such as "general public license" within "lesser general
public license". For any remaining overlaps, the earlier rule takes precedence.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.llm.frames import ascii_lower, let, sanitize_text, with_struct_fields
from wharfline.llm.license_rules import SIGNATURES, LicenseSignature

# All ASCII characters except digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "struct<rule: int, label: string, confidence: double, pinned: boolean, pattern: string>"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[LicenseSignature] = SIGNATURES,
    *,
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, the unsuppressed `detections`, all `pinned` matches, sorted distinct `labels` and a `score`.

    Each detection holds zero-based `first_word` and `last_word` positions, its `rule` (index in `signatures`) and that
    rule's `label` and `confidence`. Matches of pinned rules count even when suppressed. `score` is the maximum
    confidence of any reported match, or 0. Null or empty texts have no words or labels, and texts are never truncated.
    Rows are scanned independently, including duplicates, and existing columns with the output names are overwritten.
    """
    normalized_text = F.trim(
        F.regexp_replace(ascii_lower(sanitize_text(text)), _SEPARATOR_PATTERN, " ")
    )
    tokenized = let(
        normalized_text,
        lambda line: F.struct(line.alias("line"), F.split(line, " ").alias("words")),
    )
    return with_struct_fields(
        docs,
        let(
            tokenized,
            lambda fields: _detect_licenses(
                fields["line"], fields["words"], signatures
            ),
        ),
    )


def _detect_licenses(
    line: Column, words: Column, signatures: Sequence[LicenseSignature]
) -> Column:
    matching_rules = F.filter(
        _prefilter_rules(words, signatures),
        lambda rule: F.regexp_like(line, rule["pattern"]),
    )
    matches = F.sort_array(
        F.flatten(
            F.transform(matching_rules, lambda rule: _find_rule_matches(line, rule))
        )
    )

    def resolve_overlaps(candidates: Column) -> Column:
        unsuppressed = let(
            _suppress_overlaps(candidates, _is_contained_in),
            lambda outermost: _suppress_overlaps(outermost, _is_outranked),
        )
        return F.struct(
            F.filter(unsuppressed, lambda match: match["label"].isNotNull()).alias(
                "detections"
            ),
            F.filter(candidates, lambda match: match["pinned"]).alias("pinned"),
        )

    def add_summary_fields(resolved: Column) -> Column:
        reported_matches = F.concat(resolved["detections"], resolved["pinned"])
        return (
            resolved.withField(
                "n_words", F.when(line == "", 0).otherwise(F.size(words)).cast("bigint")
            )
            .withField(
                "labels", F.sort_array(F.array_distinct(reported_matches["label"]))
            )
            .withField(
                "score",
                F.coalesce(F.array_max(reported_matches["confidence"]), F.lit(0.0)),
            )
        )

    return let(let(matches, resolve_overlaps), add_summary_fields)


def _prefilter_rules(words: Column, signatures: Sequence[LicenseSignature]) -> Column:
    """Return the rules with a keyword in `words`. Rules are plan literals, so generated code size stays constant."""
    rules, keyword_index = [], defaultdict(list)
    for rule_id, signature in enumerate(signatures):
        rules.append(
            signature._asdict()
            | {"rule": rule_id, "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])"}
        )
        for keyword in signature.keywords:
            keyword_index[keyword].append(rule_id)
    matched_keywords = F.array_intersect(
        words, _build_typed_literal(list(keyword_index), "array<string>")
    )
    rule_ids = F.flatten(
        F.transform(
            matched_keywords,
            lambda keyword: _build_typed_literal(
                keyword_index, "map<string, array<int>>"
            )[keyword],
        )
    )
    return F.transform(
        F.array_distinct(rule_ids),
        lambda rule_id: _build_typed_literal(rules, f"array<{_RULE_SCHEMA}>")[rule_id],
    )


def _build_typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _find_rule_matches(line: Column, rule: Column) -> Column:
    """Return all matches of a rule. Normalized text has no angle brackets, so they can safely mark match boundaries."""

    def find_positions(marked_words: Column, marker: str) -> Column:
        return F.array_compact(
            F.transform(
                marked_words, lambda word, pos: F.when(word.contains(marker), pos)
            )
        )

    def build_detection(first_word: Column, last_word: Column) -> Column:
        span = first_word.cast("bigint").alias("first_word"), last_word.cast(
            "bigint"
        ).alias("last_word")
        return F.struct(
            *span,
            *(
                rule[name].alias(name)
                for name in ("rule", "label", "confidence", "pinned")
            ),
        )

    words = F.split(F.regexp_replace(line, rule["pattern"], F.lit("<$0>")), " ")
    return let(
        words,
        lambda marked: F.zip_with(
            find_positions(marked, "<"), find_positions(marked, ">"), build_detection
        ),
    )


def _suppress_overlaps(
    matches: Column, is_suppressed_by: Callable[[Column, Column], Column]
) -> Column:
    """Drop matches that are suppressed by an overlapping match. `matches` must be sorted by start position.

    Overlapping matches start less than the longest span apart, and each rule starts at most one match per word. This
    bounds the search window around each match, so runtime stays linear for texts with many licence notices.
    """
    max_span = F.array_max(
        F.transform(matches, lambda match: match["last_word"] - match["first_word"] + 1)
    )
    max_distance = F.least(
        max_span * F.size(F.array_distinct(matches["rule"])), F.size(matches)
    ).cast("int")

    def filter_matches(radius: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            neighbours = F.slice(
                matches, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return ~F.exists(neighbours, lambda other: is_suppressed_by(match, other))

        return F.filter(matches, should_keep)

    return let(max_distance, filter_matches)


def _is_contained_in(match: Column, other: Column) -> Column:
    words_before = match["first_word"] - other["first_word"]
    words_after = other["last_word"] - match["last_word"]
    return (words_before >= 0) & (words_after >= 0) & (words_before + words_after > 0)


def _is_outranked(match: Column, other: Column) -> Column:
    overlaps = (other["first_word"] <= match["last_word"]) & (
        match["first_word"] <= other["last_word"]
    )
    return overlaps & (other["rule"] < match["rule"])
