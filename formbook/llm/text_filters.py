"""Five common document quality filters, and an audit of them against quality and toxicity labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
)

from formbook.llm.filter_audit import FilterAudit, audit_filters
from formbook.operators.merge import with_lookup
from formbook.sources.scratch import materialize

DUPLICATE_FILTER = "E"


@dataclass(frozen=True)
class TextFilters:
    """Thresholds for the text quality filters.

    A document fails:

    - A if it has too few words.
    - B if its ratio of distinct words is too low.
    - C if its ratio of uppercase letters (A-Z) to all code points is too high.
    - D if it matches the ``symbols`` pattern.
    - E if it is an exact duplicate of a document with a smaller id.

    Words are split on ASCII whitespace and are case-sensitive. A ratio exactly at its threshold passes.
    """

    min_words: int = 50
    min_distinct_percent: int = 65
    max_capital_percent: int = 5
    symbols: str = "[#$%&*|]"

    def failures(self, text: Column) -> dict[str, Column]:
        """Return the failure conditions for filters A to D. They depend only on ``text``, which must not be null."""
        words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
        word_count, distinct_count = (
            size(array).cast("long") for array in (words, array_distinct(words))
        )
        uppercase_count = regexp_count(text, lit("[A-Z]")).cast("long")
        return {
            "A": word_count < self.min_words,
            "B": 100 * distinct_count < self.min_distinct_percent * word_count,
            "C": 100 * uppercase_count
            > self.max_capital_percent * length(text).cast("long"),
            "D": text.rlike(self.symbols),
        }


def audit_text_filters(
    docs_df: DataFrame,
    labels_df: DataFrame,
    filters: TextFilters = TextFilters(),
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> FilterAudit:
    """Audit the five filters on the full text of every document, with ``good_lost`` and ``toxic_lost`` counts.

    ``labels_df`` has the id column, ``quality`` and ``toxic``. Texts are scanned once, and only their digests are
    shuffled. Duplicates are detected across all sources, even if another filter removes the first occurrence.

    A null text or source is treated as an empty string. A row with a null id is unlabelled and excluded from duplicate
    detection. Repeated rows are each counted, and rows tied for the smallest id all pass E. A document is good or toxic
    if any of its label rows has the value 1. Other columns are ignored, and empty input produces an empty audit.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    text_failures = filters.failures(text)
    flagged_df = docs_df.select(
        col(id_column).alias("id"),
        coalesce(col(source_column).cast("string"), lit("")).alias("source"),
        unhex(sha2(text, 256)).alias("digest"),
        *(condition.alias(name) for name, condition in text_failures.items()),
    )
    flagged_df = materialize(flagged_df, "filter-verdicts")
    first_ids_df = flagged_df.groupBy("digest").agg(F.min("id").alias("first_id"))
    doc_labels_df = labels_df.groupBy(col(id_column).alias("id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    labelled_df = with_lookup(
        with_lookup(flagged_df, first_ids_df, ["digest"]),
        doc_labels_df.filter(col("id").isNotNull()),
        ["id"],
    )
    failures = {
        **{name: col(name) for name in text_failures},
        DUPLICATE_FILTER: col("id") > col("first_id"),
    }
    return audit_filters(
        labelled_df,
        failures,
        col("source"),
        {"good_lost": col("good"), "toxic_lost": col("toxic")},
    )
