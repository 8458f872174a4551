"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The feature lexicon is mined from the labelled data, so it covers the same languages. An example's
own label must not leak into its features, or the trees would overfit to the lexicon. Examples are
therefore split into folds, and each fold is featurized with its out-of-fold lexicon. The trees are
trained on all but one fold, which is held out for calibration.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    pmod,
    struct,
    when,
)

from starloom.llm.expressions import json_literal, unpack_row
from starloom.llm.toxicity_features import (
    INSULTS,
    STRENGTH_THRESHOLDS,
    Lexicon,
    features_of,
    terms_of,
    to_whole_word_terms,
)
from starloom.llm.training import sample_labelled_examples
from starloom.llm.workers import make_text_udf, sanitized_text
from starloom.operators.summaries import union_all
from starloom.sources.scratch import ScratchScope, materialize

NUM_FOLDS = 5
# Smoothing pseudo-counts: clean texts for every term, and toxic texts for each known insult.
CLEAN_PRIOR, INSULT_PRIOR = 2, 12
# Weight of a toxic example that contains a known insult, as the insult already explains the label.
EXPLAINED_WEIGHT = 0.125
# Isotonic regression has flat segments. Blending in the raw tree score preserves the ranking there.
TIE_BREAK_WEIGHT = 0.001


def _extract_features(spark: SparkSession, lexicon: Lexicon) -> Column:
    features_udf = make_text_udf(
        spark, partial(features_of, lexicon=lexicon), "array<double>"
    )
    return array_to_vector(features_udf(sanitized_text())).alias("features")


def _with_tree_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn(
        "tree_score", vector_to_array("probability")[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Predicts ``base_rate`` if there was too little data to fit trees."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, without a shuffle.

        The score depends only on the text, so identical texts get identical scores. Null is
        treated as an empty string.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.base_rate))
        features_df = docs.select(
            struct("*").alias("row"), _extract_features(docs.sparkSession, self.lexicon)
        )
        scored_df = self.calibration.transform(
            _with_tree_score(self.trees, features_df)
        )
        score = (1 - TIE_BREAK_WEIGHT) * col("calibrated") + TIE_BREAK_WEIGHT * col(
            "tree_score"
        )
        return unpack_row(scored_df, "row", struct(score.alias("score")))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, with their original columns."""
        scored_df = self.score(docs.select(struct("*").alias("document"), "text"))
        return scored_df.filter(col("score") < threshold).select("document.*")


def _mine_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return each fold's out-of-fold lexicon, followed by the lexicon of all examples."""
    spark = examples.sparkSession
    terms = make_text_udf(spark, terms_of, "array<bigint>")(sanitized_text())
    insults = json_literal(to_whole_word_terms(INSULTS).tolist(), "array<bigint>")
    is_toxic_with_insult = (col("label") == 1) & arrays_overlap("terms", insults)
    occurrences_df = (
        examples.withColumn("terms", array_distinct(terms))
        .withColumn(
            "weight", when(is_toxic_with_insult, EXPLAINED_WEIGHT).otherwise(1.0)
        )
        .select(explode_outer("terms"), "fold", "label", "weight")
    )
    prior_cols = explode(insults), lit(-1), lit(1), lit(float(INSULT_PRIOR))
    prior_df = spark.range(1, numPartitions=1).select(*prior_cols)

    def out_of_fold_strength(fold: int) -> Column:
        weight = when(col("fold") != fold, col("weight")).otherwise(0.0)
        return F.sum(weight * col("label")) / (F.sum(weight) + CLEAN_PRIOR)

    top_terms = (
        occurrences_df.union(prior_df)
        .toDF("term", "fold", "label", "weight")
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(array(*map(out_of_fold_strength, range(NUM_FOLDS + 1))).alias("strengths"))
        .filter(array_max("strengths") >= STRENGTH_THRESHOLDS[0])
        .orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    strengths = (
        top_terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return [
        Lexicon(
            top_terms["term"].to_numpy()[column >= STRENGTH_THRESHOLDS[0]],
            column[column >= STRENGTH_THRESHOLDS[0]],
        )
        for column in strengths.T
    ]


def _fit_calibrator(
    trees: GBTClassificationModel, examples: DataFrame
) -> IsotonicRegressionModel:
    # Anchor points (0, 0) and (1, 1) keep the curve increasing even if the fold lacks a class.
    anchors_df = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", "int(id)"
    )
    points_df = (
        _with_tree_score(trees, examples)
        .select("tree_score", "label")
        .union(anchors_df)
    )
    return IsotonicRegression(featuresCol="tree_score", predictionCol="calibrated").fit(
        points_df
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 30_000,
    max_terms: int = 50_000,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_examples`` rows from `sample_labelled_examples`.

    The lexicon holds the ``max_terms`` strongest terms. If the training folds contain fewer than
    two classes, the model predicts the smoothed fraction of toxic examples for every text (0.5 if
    there are no examples).
    """
    spark = docs.sparkSession
    fold = pmod(F.hash("doc_id"), lit(NUM_FOLDS))
    with ScratchScope(spark):
        sample_df = sample_labelled_examples(docs, labels, label_col, max_examples)
        examples = materialize(sample_df.withColumn("fold", fold))
        base_rate, classes = examples.agg(
            (count_if(col("label") == 1) + 1) / (count("*") + 2),
            collect_set(when(col("fold") > 0, col("label"))),
        ).first()
        if len(classes) < 2:
            return ToxicityModel(base_rate)

        *out_of_fold_lexicons, lexicon = _mine_lexicons(examples, max_terms)
        features_df = union_all(
            examples.filter(col("fold") == fold_id).select(
                "doc_id", "fold", "label", _extract_features(spark, fold_lexicon)
            )
            for fold_id, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        # The featurized sample is small enough for one partition. Sort for deterministic training.
        features_df = materialize(
            features_df.repartition(1).sortWithinPartitions("doc_id")
        )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.2,
            maxBins=128,
            minInstancesPerNode=2,
            seed=0,
        )
        trees = classifier.fit(features_df.filter("fold > 0"))
        calibration = _fit_calibrator(trees, features_df.filter("fold = 0"))
    return ToxicityModel(base_rate, lexicon, trees, calibration)
