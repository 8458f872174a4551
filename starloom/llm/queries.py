"""Queries that run each corpus operator with production settings on an input folder's full tables.

Models exclude a deterministic subset of documents from training and flag it as ``held_out``,
so the output can also be used to evaluate them on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, greatest, length, lit, sha2

from starloom.llm import bpe, quality_rules
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.expressions import text_or_empty, remove_whitespace
from starloom.llm.jaccard_join import assign_similarity_clusters
from starloom.llm.language_id import fit_language_profiles
from starloom.llm.language_model import fit_language_model
from starloom.llm.mixing import MixConfig, cyclic_weights, plan_mix
from starloom.llm.quality_classifier import fit_quality_model
from starloom.llm.tables import DOCUMENTS, LABELS, PAGES
from starloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from starloom.llm.training import is_held_out
from starloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_url_rules,
    mine_rules,
)
from starloom.operators.joins import lookup_join
from starloom.sources.tables import InputFolder

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
MIX_CONFIG = MixConfig(cyclic_weights((1, 2, 3)), total_share=1.0, max_copies=3)
URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)

_TOXICITY_HOLDOUT = {"folds": 3, "remainder": 1}


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labels of two thirds of the corpus's documents."""
    corpus = InputFolder(spark, folder)
    labels = corpus.read(LABELS).filter(~is_held_out(**_TOXICITY_HOLDOUT))
    return fit_toxicity_model(corpus.read(DOCUMENTS), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored_df = toxicity_model(spark, folder).score(
        InputFolder(spark, folder).read(DOCUMENTS)
    )
    return _select_predictions(
        scored_df, is_held_out(**_TOXICITY_HOLDOUT), TOXICITY_THRESHOLD
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    plan_df = plan_mix(InputFolder(spark, folder).read(DOCUMENTS), MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, distances from reference prose and ``kept`` flag."""
    docs = InputFolder(spark, folder).read(DOCUMENTS)
    return quality_rules.apply_quality_rules(
        docs, quality_rules.fit_references(docs)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reference_lang", "class_distance", "word_distance"),
    )


def exact_dedup_options() -> dict[str, Column]:
    """Return deduplication options that ignore whitespace and keep the longest duplicate."""
    return {
        "content": remove_whitespace(text_or_empty()),
        "prefer": length(text_or_empty()),
    }


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical document, duplicate group size and content checksum."""
    checksum = {"text_sha256": lambda content: sha2(content, 256)}
    docs = InputFolder(spark, folder).read(DOCUMENTS)
    return find_exact_duplicates(docs, **exact_dedup_options(), describe=checksum)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the language tags."""
    docs = InputFolder(spark, folder).read(DOCUMENTS)
    held_out = is_held_out(4, 2)
    predictions = fit_language_profiles(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model fit on four fifths of the corpus."""
    docs = InputFolder(spark, folder).read(DOCUMENTS)
    held_out = is_held_out(5, 1)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, training on four fifths of the labels."""
    corpus = InputFolder(spark, folder)
    held_out = is_held_out(5, 0)
    model = fit_quality_model(
        corpus.read(DOCUMENTS), corpus.read(LABELS).filter(~held_out)
    )
    return _select_predictions(
        model.score(corpus.read(DOCUMENTS)), held_out, QUALITY_THRESHOLD
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode(InputFolder(spark, folder).read(DOCUMENTS), vocabulary)
    token_ids = col("token_ids")
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard similarity on word 5-grams."""
    return assign_similarity_clusters(InputFolder(spark, folder).read(DOCUMENTS))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the listed rules, falling back to mined rules.

    Labels join on ``page_id = doc_id``. Toxic or low-quality pages are the blocked examples.
    """
    corpus = InputFolder(spark, folder)
    pages = corpus.read(PAGES)
    should_block = greatest(col("toxic") == 1, col("quality") == 0)
    labels_by_page = corpus.read(LABELS).groupBy(col("doc_id").alias("page_id"))
    examples = lookup_join(
        pages,
        labels_by_page.agg(F.max(should_block).alias("blocked")),
        "page_id",
        "inner",
    )
    return apply_url_rules(pages, URL_RULES, mine_rules(examples)).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )
