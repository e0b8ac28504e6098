"""Predefined corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from formbook.llm.chat import render_per_speaker
from formbook.llm.decontamination import find_leaks
from formbook.llm.importance import compute_importance_ranks
from formbook.llm.language import fit_language_model, identify_languages
from formbook.llm.lm_scoring import score_texts, train_text_model
from formbook.llm.near_duplicates import NearDuplicateConfig, find_near_duplicate_groups
from formbook.llm.packing import decompose_documents, assign_sequence_ids
from formbook.llm.pseudonyms import pseudonymize
from formbook.llm.repeats import remove_byte_spans, find_duplicate_spans
from formbook.llm.search import build_index, quantize, top_inner_products
from formbook.llm.sharding import assign_shards, get_shard_id
from formbook.llm.text_filters import audit_text_filters
from formbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_links,
    classify_urls,
)
from formbook.llm.vocabularies import get_tokenizer_path
from formbook.sources.store import Store

log = logging.getLogger(__name__)

NUM_SHARDS = 16
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

SECRET_CONFIG_KEY = "spark.formbook.pseudonyms.secret"
DEMO_SECRET = "public trial secret"


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, falling back to a public demo secret whose pseudonyms anyone can reverse."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can reverse the pseudonyms", SECRET_CONFIG_KEY
        )
    return secret or DEMO_SECRET


def _is_in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest assigning documents to 16 shards, including each document's shard after resharding to 17."""
    manifest = (
        Store(spark, data_dir)
        .load("documents")
        .select(
            "doc_id",
            (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
            crc32(col("text").cast("binary")).alias("text_crc32"),
            lit("key").alias("law"),
        )
    )
    return assign_shards(manifest, NUM_SHARDS).withColumn(
        "grown_shard", get_shard_id(col("doc_id"), NUM_SHARDS + 1)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    docs = (
        Store(spark, data_dir)
        .load("documents")
        .withColumn("held_out", _is_in_fold(3, 1))
    )
    model = fit_language_model(
        docs.filter(~col("held_out")), get_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def classify_page_urls(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation computed from ``links``."""
    return classify_urls(pages, URL_RULES, links).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``classify_page_urls`` with the links extracted from the pages' HTML."""
    pages = Store(spark, data_dir).load("pages")
    return classify_page_urls(pages, extract_host_links(pages))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = quantize(Store(spark, data_dir).load("embeddings"))
    return top_inner_products(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        Store(spark, data_dir).load("documents"), NearDuplicateConfig(percent=85)
    )


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training sample for each of its participants."""
    return render_per_speaker(Store(spark, data_dir).load("conversations"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack document chunks into sequences of up to 4,096 tokens, replacing their token ids with a checksum."""
    chunks = decompose_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return assign_sequence_ids(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents."""
    return build_packing_manifest(Store(spark, data_dir).load("documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on the corpus, with a seventh held out."""
    docs = Store(spark, data_dir).load("documents")
    held_out = _is_in_fold(7, 2)
    model = train_text_model(docs.filter(~held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text, its pseudonyms, and whether the public demo secret was used."""
    secret = get_pseudonym_secret(spark)
    docs = pseudonymize(
        Store(spark, data_dir).load("documents"), secret, found_column="pseudonyms"
    )
    is_demo_secret = lit(secret == DEMO_SECRET).alias("by_trial_secret")
    return docs.select(
        "doc_id",
        "text",
        size("pseudonyms").alias("n_replaced"),
        "pseudonyms",
        is_demo_secret,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, listing the matched items and their positions."""
    store = Store(spark, data_dir)
    docs = find_leaks(store.load("documents"), store.load("benchmark"))
    return docs.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight with the benchmark as the target, and rank the sampled quarter."""
    store = Store(spark, data_dir)
    ranks = compute_importance_ranks(store.load("documents"), store.load("benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 400 bytes, and hash the remaining bytes."""
    docs = find_duplicate_spans(Store(spark, data_dir).load("documents"))
    text = coalesce("text", lit(""))
    spans = col("repeats")
    return docs.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_byte_spans(text, spans), 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what the five quality filters remove at each step of all 120 filter orderings."""
    store = Store(spark, data_dir)
    return audit_text_filters(store.load("documents"), store.load("labels")).steps()
