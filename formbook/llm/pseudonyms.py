"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value that passes its format's validation is mapped to another valid value of the same format by a keyed Feistel
permutation. The mapping is deterministic and one-to-one across documents, and needs neither a lookup table nor a
shuffle.

The text is split wherever any pattern matches, including inside another match, and every candidate at each split
point is validated. Overlaps are resolved only after validation, so an invalid match can't mask an adjacent valid one.
"""

import hmac
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from formbook.llm.feistel import permute
from formbook.llm.frames import let, make_temp_column_names
from formbook.llm.personal_formats import PII_FORMATS, PiiFormat

_LOOKAHEAD = 48
"""Candidate matches at the same position differ in length by fewer characters than this."""


def _readings(
    suffix: Column,
    pii_format: PiiFormat,
    rank: int,
    weak_rank: int,
    secret: str,
    inverse: bool,
) -> Column:
    """Return the valid matches of one PII format at the start of ``suffix``, with their pseudonyms."""
    key = lit(hmac.new(secret.encode(), pii_format.name.encode(), "sha256").hexdigest())
    ranked_patterns = zip((rank, weak_rank), pii_format.patterns)
    values = (
        (priority, regexp_extract(suffix, f"^(?:{pattern})", 0))
        for priority, pattern in ranked_patterns
    )
    matches = array(
        *(
            struct(lit(priority).alias("rank"), value.alias("value"))
            for priority, value in values
        )
    )

    def build_candidate(match: Column) -> Column:
        pseudonym = pii_format.rewrite(
            match.value,
            lambda symbols, radices: permute(symbols, radices, key, inverse),
        )
        fields = {
            "rank": match.rank,
            "size": length(match.value),
            "kind": lit(pii_format.name),
            "pseudonym": pseudonym,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    candidates = transform(
        F.filter(matches, lambda match: match.value != ""), build_candidate
    )
    return F.filter(candidates, lambda candidate: candidate.pseudonym.isNotNull())


def _find_valid_matches(
    suffixes: Column, formats: Sequence[PiiFormat], secret: str, inverse: bool
) -> Column:
    """Return the best valid match, if any, at each split point. ``piece`` is the 1-based index of its first segment."""

    def select_best_match(suffix: Column, split_index: Column) -> Column:
        ranked_formats = enumerate(formats)
        by_format = (
            _readings(suffix, fmt, rank, rank + len(formats), secret, inverse)
            for rank, fmt in ranked_formats
        )
        candidates = concat(*by_format)
        return let(
            array_min(candidates),
            lambda match: match.withField("piece", split_index + 2),
        )

    return F.filter(
        transform(suffixes, select_best_match), lambda match: match.isNotNull()
    )


def _join_pieces(segments: Column, start: Column, end: Column) -> Column:
    return array_join(F.slice(segments, start, end - start), "")


def _drop_overlapping_matches(matches: Column, segments: Column) -> Column:
    """Resolve overlaps by keeping the match with the lower rank, or the earlier match on a tie."""

    def merge(acc: Column, match: Column) -> Column:
        overlaps = (
            length(_join_pieces(segments, acc.last.piece, match.piece))
            < acc.last["size"]
        )
        drop_current = overlaps & (match.rank >= acc.last.rank)
        dropped_index = when(drop_current, match.piece).otherwise(acc.last.piece)
        dropped = when(overlaps, array_append(acc.losers, dropped_index)).otherwise(
            acc.losers
        )
        return struct(
            when(drop_current, acc.last).otherwise(match).alias("last"),
            dropped.alias("losers"),
        )

    def finish(acc: Column) -> Column:
        return F.filter(matches, lambda match: ~array_contains(acc.losers, match.piece))

    null_match = get(matches, -1)
    empty_indices = array().cast("array<int>")
    return aggregate(
        matches,
        struct(null_match.alias("last"), empty_indices.alias("losers")),
        merge,
        finish,
    )


def _apply_replacements(matches: Column, segments: Column) -> Column:
    def get_segment_index(match_index: Column | int) -> Column:
        return coalesce(get(matches, match_index).piece, size(segments) + 1)

    def replace_match(match: Column, match_index: Column) -> Column:
        original = _join_pieces(
            segments, match.piece, get_segment_index(match_index + 1)
        )
        return concat(match.pseudonym, substr(original, match["size"] + 1))

    return concat(
        _join_pieces(segments, lit(1), get_segment_index(0)),
        array_join(transform(matches, replace_match), ""),
    )


def pseudonymize(
    docs: DataFrame,
    secret: str,
    text_column: str = "text",
    found_column: str | None = None,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Replace PII throughout each text with pseudonyms. With ``inverse`` and the same secret, restore the originals.

    The default formats are e-mail and IP addresses, card, bank account, phone and social security numbers, and dates.
    Values that fail validation are left unchanged. If set, ``found_column`` lists the ``kind`` and ``pseudonym`` of
    each replacement. If adjacent numbers happen to form a second valid card number, the earlier one is replaced.
    A pseudonym can form one too, so such a text may not round-trip.

    Keys derived from the secret appear in query plans, so treat event logs as being as sensitive as the secret.

    Null text stays null, and null or empty text has no matches. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through; an existing ``found_column`` is replaced.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    (result_column,) = make_temp_column_names("result")
    text = col(text_column)
    combined_pattern = "|".join(
        f"(?:{pattern})" for fmt in formats for pattern in fmt.patterns
    )
    split_pattern = (
        rf"(?s)(?<![0-9A-Za-z])(?=((?:{combined_pattern}).{{0,{_LOOKAHEAD}}}))"
    )

    def build_result(matches: Column, segments: Column) -> Column:
        found = transform(
            matches, lambda match: match.dropFields("rank", "size", "piece")
        )
        return struct(
            substr(_apply_replacements(matches, segments), lit(2)).alias("text"),
            found.alias("found"),
        )

    def rewrite_text(candidates: Column) -> Column:
        def resolve_and_replace(segments: Column) -> Column:
            return let(
                _drop_overlapping_matches(candidates, segments),
                lambda matches: build_result(matches, segments),
            )

        # Prepend a space so that there is always a segment before the first split point.
        return when(
            size(candidates) > 0,
            let(split(concat(lit(" "), text), split_pattern), resolve_and_replace),
        )

    valid_matches = _find_valid_matches(
        regexp_extract_all(text, lit(split_pattern), 1), formats, secret, inverse
    )
    # The rlike prefilter is much cheaper than full matching and rules out most texts.
    result_df = docs.withColumn(
        result_column, when(text.rlike("[0-9@]"), let(valid_matches, rewrite_text))
    )
    outputs = {text_column: coalesce(col(result_column).text, text)}
    if found_column:
        outputs[found_column] = coalesce(col(result_column).found, array())
    return result_df.withColumns(outputs).drop(result_column)
