"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, pseudonymization and packing.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from formbook.llm.decontamination import drop_contaminated
from formbook.llm.language import fit_language_model, filter_by_language_score
from formbook.llm.near_duplicates import drop_near_duplicates
from formbook.llm.packing import decompose_documents
from formbook.llm.pseudonyms import pseudonymize
from formbook.llm.queries import (
    END_ID,
    LANGUAGE_VOCABULARY,
    PACKING_TOKENIZER,
    get_pseudonym_secret,
)
from formbook.llm.vocabularies import get_tokenizer_path
from formbook.sources.scratch import run_stages
from formbook.sources.store import Store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and keep texts with probability above 0.5 of a known language.

    Drops texts that are null, contain no letters, or score higher under the background model (such as gibberish and
    unseen scripts). Unlabelled documents are still eligible, but if no document has a label, no language is known and
    the result is empty. Duplicate rows and extra columns are preserved.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs, get_tokenizer_path(LANGUAGE_VOCABULARY))
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest-id document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Duplicate rows are collapsed to one. Rows with no id or no words are always kept, and extra columns are preserved.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table anywhere in their full text.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together,
    and extra columns are preserved.
    """
    return drop_contaminated(docs, Store(spark, sf_dir).load("benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` (null for a null text). No rows are dropped."""
    return pseudonymize(docs, get_pseudonym_secret(spark)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its token ids, bucketed by ``length``.

    Every row is packed; a null or empty text yields only the end token id. Extra columns are dropped.
    """
    return decompose_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory. Empty input gives empty output.

    Each stage's intermediate output and temporary tables are deleted as soon as they have been consumed.
    """

    def apply_stage(stage: Stage, docs: DataFrame) -> DataFrame:
        return stage(spark, docs, sf_dir)

    documents = Store(spark, sf_dir).load("documents")
    return run_stages(
        documents, [(name, partial(apply_stage, stage)) for name, stage in STAGES]
    )
