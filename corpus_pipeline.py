"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every
stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.llm import bpe, queries
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.expressions import text_or_empty
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.mixing import mix
from starloom.llm.tables import DOCUMENTS
from starloom.sources.scratch import ScratchScope, materialize
from starloom.sources.tables import InputFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the corpus labels.

    Nothing is dropped if there are no labels. Null text is scored as an empty string, and
    duplicate rows are either all kept or all dropped.
    """
    return queries.toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID.

    Null, empty and whitespace-only texts count as duplicates of each other.
    """
    return drop_exact_duplicates(docs, **queries.exact_dedup_options())


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 on word 5-grams. Texts with fewer
    than five words, including empty ones, only match texts with the same words.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times, keeping its ID, to match the target source weights.

    The null source is ordered last. A text with no words gets only the number of copies guaranteed
    for its source.
    """
    return mix(docs, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with its BPE token IDs and flag whether they decode to the original text.

    Null or empty text produces no tokens.
    """
    vocabulary = bpe.read_vocabulary()
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary, into="round_trip")
    matches_original = col("round_trip") == text_or_empty().cast("binary")
    return decoded_df.withColumn("round_trip", matches_original).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty table gives an empty result.

    Each intermediate result is materialized as Parquet under ``spark.checkpoint.dir``, after which
    all earlier scratch files are deleted. Extra columns pass through every stage.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = InputFolder(spark, sf_dir).read(DOCUMENTS)
    with ScratchScope(spark) as scratch:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
            scratch.free(keep_last=1)
        return scratch.keep(final_stage(spark, docs, sf_dir))
