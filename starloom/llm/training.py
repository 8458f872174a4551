"""Holdout splitting and training data sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from starloom.operators.dedup import first_per_key

# Models store one profile per language. More distinct tags than this indicate a mislabelled column.
MAX_LANGUAGES = 1_000


def is_held_out(folds: int, remainder: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % folds`` equals ``remainder``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(remainder)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows of ``doc_id``, ``text`` and ``label``.

    Null ids and labels other than 0 and 1 are ignored. Documents with conflicting labels are
    dropped, and duplicate ids are resolved by keeping the text that sorts first.
    """
    consistent_labels = (
        labels.filter(col(label_col).cast("double").isin(0, 1))
        .select("doc_id", col(label_col).cast("int").alias("label"))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return first_per_key(examples, ["doc_id"], "text")


def validate_language_count(count: int) -> None:
    """Raise ``ValueError`` if ``count`` exceeds `MAX_LANGUAGES`."""
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} distinct values."
        )
