"""Hand-coded feedback labels: agreement, distributions and a text classifier.

Codes are compared in lower case. A comment coded by one coder twice holds copies
of one coding, so codings are first reduced to one per (comment, coder).
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlake.functions.text import is_blank
from peerlake.operators.extract import distinct_comments
from peerlake.operators.ordering import with_row_positions
from peerlake.session import materialize
from peerlake.sinks import fs

CODES = ("praise", "problem", "solution", "question", "off_topic")


def codings(codes: DataFrame) -> DataFrame:
    """One coding per (comment, coder), code lower-cased."""
    return (codes.withColumn("code", F.lower(F.trim(F.col("code"))))
            .dropDuplicates(["comment_id", "coder_id"]))


def coder_agreement(codes: DataFrame) -> DataFrame:
    """Observed agreement and Scott's pi over comments coded by exactly two coders.

    One pipeline, no join: each double-coded comment contributes its two codes,
    both tagged with whether they agree; per-code counts then give the expected
    agreement (sum of squared code shares) in the same final aggregate.
    """
    pairs = (codings(codes).groupBy("comment_id")
             .agg(F.count(F.lit(1)).alias("_coders"), F.min("code").alias("_a"), F.max("code").alias("_b"))
             .where(F.col("_coders") == 2))
    per_code = (pairs.select(F.explode(F.array("_a", "_b")).alias("code"),
                             (F.col("_a") == F.col("_b")).cast("long").alias("_agree"))
                .groupBy("code").agg(F.count(F.lit(1)).alias("_n"), F.sum("_agree").alias("_agree")))
    total = F.sum("_n")
    summary = per_code.agg(
        (F.coalesce(total, F.lit(0)) / 2).cast("bigint").alias("double_coded"),
        (F.sum("_agree").cast("double") / total).alias("observed"),
        (F.sum(F.pow("_n", F.lit(2.0))) / F.pow(total, F.lit(2.0))).alias("expected"))
    pi = F.when(F.col("expected") == 1, F.lit(None).cast("double")).otherwise(
        (F.col("observed") - F.col("expected")) / (F.lit(1.0) - F.col("expected")))
    return summary.select("double_coded", "observed", "expected", pi.alias("scott_pi"))


def latest_codes(codes: DataFrame) -> DataFrame:
    """Per comment, the coding with the latest coded_at_utc (NULL oldest), ties to the
    smaller coder_id: (comment_id, code)."""
    order = Window.partitionBy("comment_id").orderBy(F.col("coded_at_utc").desc_nulls_last(),
                                                     F.col("coder_id").asc())
    return (codes.withColumn("code", F.lower(F.trim(F.col("code"))))
            .withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1).select("comment_id", "code"))


def code_distribution_per_course(extract: DataFrame, codes: DataFrame) -> DataFrame:
    """Per course and code: hand-coded comments and their share of the course's coded ones."""
    comments = extract.select("CourseID", F.col("CommentID").alias("comment_id")).distinct()
    coded = (comments.join(latest_codes(codes), "comment_id", "inner")
             .groupBy("CourseID", "code").agg(F.count(F.lit(1)).alias("coded")))
    per_course = Window.partitionBy("CourseID")
    return coded.withColumn("share", F.col("coded") / F.sum("coded").over(per_course))


def next_coding_batch(extract: DataFrame, codes: DataFrame, seed: int, one_in: int = 25, twice_in: int = 4) -> DataFrame:
    """Draw comments for hand-coding and share them among the coders: (CommentID, coder_id, CourseID, Comment).

    From each course one in ``one_in`` of its comments with usable text that nobody has coded is drawn, rounded up. One
    in ``twice_in`` of all drawn, rounded down, goes to two coders. The coders of ``codes`` get equally many rows, to
    within one. ``seed`` decides the draw, whatever the tables' order or partitions. With fewer than two coders this raises.
    """
    coders = codes.where("coder_id is not null").select("coder_id").distinct()
    coders = materialize(coders.withColumn("place", F.row_number().over(Window.orderBy("coder_id")) - 1), "coders")
    n_coders = coders.count()
    if n_coders < 2:
        raise ValueError(f"comments to be coded twice need two coders; the codes have {n_coders}")
    comments = extract.select("CommentID", "CourseID", "Comment").where(~is_blank(F.col("Comment"))).dropDuplicates(["CommentID"])
    open_ids = (comments.select("CommentID", "CourseID").join(codes.select(F.col("comment_id").alias("CommentID")), "CommentID", "left_anti")
                .withColumn("draw", F.xxhash64("CommentID", F.lit(seed), F.lit("draw"))))
    # Only ids are ranked, and a large course is ranked by many tasks.
    ranked = with_row_positions(open_ids, [F.col("CourseID"), F.col("draw"), F.col("CommentID")], "position")
    courses = ranked.groupBy("CourseID").agg(F.min("position").alias("start"), F.ceil(F.count("*") / one_in).alias("wanted"))
    drawn = ranked.join(courses, "CourseID").where("position - start < wanted").select(
        "CommentID", F.xxhash64("CommentID", F.lit(seed), F.lit("share")).alias("share"))
    drawn = materialize(with_row_positions(drawn, [F.col("share"), F.col("CommentID")], "n"), "drawn")
    twice = drawn.count() // twice_in
    turns = F.when(F.col("n") < twice, F.array(F.col("n") * 2, F.col("n") * 2 + 1)).otherwise(F.array(F.col("n") + twice))
    dealt = (drawn.select("CommentID", F.explode(turns).alias("turn"))
             .select("CommentID", (F.col("turn") % n_coders).alias("place")).join(coders, "place"))
    return dealt.join(comments, "CommentID").select("CommentID", "coder_id", "CourseID", "Comment")


def gold_labels(codes: DataFrame) -> DataFrame:
    """Comments whose codings all agree: (comment_id, code)."""
    return (codings(codes).groupBy("comment_id")
            .agg(F.min("code").alias("code"), F.max("code").alias("_other"))
            .where(F.col("code") == F.col("_other")).select("comment_id", "code"))


def is_held_out(comment_id) -> F.Column:
    """Gold-labelled comments kept out of training to measure accuracy."""
    return (comment_id % 5) == 0


def scorable_comments(comments: DataFrame) -> DataFrame:
    """Distinct comments with usable text: (comment_id, text)."""
    return (distinct_comments(comments).where(~is_blank(F.col("comment")))
            .select(F.col("id").alias("comment_id"), F.col("comment").alias("text")))


def code_classifier_pipeline(num_features: int = 1 << 15, smoothing: float = 0.1) -> Pipeline:
    """Words, word pairs and ``?``/``!`` marks, hashed into counts, into multinomial
    naive Bayes. Training is one distributed aggregation over the labelled rows and
    the model is a small per-class table, so scoring stays a narrow map."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[\p{L}\p{Nd}]+|[?!]",
                       gaps=False, toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=num_features),
        HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=num_features),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_features"),
        StringIndexer(inputCol="code", outputCol="_label", handleInvalid="keep"),
        NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def train_code_classifier(comments: DataFrame, codes: DataFrame) -> PipelineModel:
    """Fit the classifier on gold-labelled comments that are not held out."""
    train = (scorable_comments(comments).join(gold_labels(codes), "comment_id", "inner")
             .where(~is_held_out(F.col("comment_id"))))
    return code_classifier_pipeline().fit(train)


def predict_codes(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """One predicted code per usable comment: (CommentID, code)."""
    labels = [s for s in model.stages if hasattr(s, "labelsArray")][0].labelsArray[0]
    scored = model.transform(scorable_comments(comments).withColumn("code", F.lit(None).cast("string")))
    to_code = IndexToString(inputCol="prediction", outputCol="_predicted", labels=list(labels))
    return to_code.transform(scored).select(F.col("comment_id").alias("CommentID"),
                                            F.col("_predicted").alias("code"))


def keep_model(model: PipelineModel, root: str) -> None:
    """Save a fitted model in a new folder under ``root`` and then list it there as the latest."""
    spark = SparkSession.active()
    path = f"{root}/{uuid.uuid4().hex}"
    model.write().save(path)
    (spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("kept_at"))
     .write.mode("append").parquet(f"{root}/kept"))


def kept_model(spark: SparkSession, root: str) -> PipelineModel | None:
    """The latest model that :func:`keep_model` listed under ``root``, or None."""
    if not fs.exists(spark, f"{root}/kept"):
        return None
    return PipelineModel.load(spark.read.parquet(f"{root}/kept").agg(F.max_by("path", "kept_at")).first()[0])


def held_out_accuracy(predictions: DataFrame, codes: DataFrame) -> DataFrame:
    """Share of held-out gold labels the predictions match (one row)."""
    gold = gold_labels(codes).where(is_held_out(F.col("comment_id")))
    return (gold.join(predictions.withColumnRenamed("code", "_p"),
                      F.col("comment_id") == F.col("CommentID"), "left")
            .agg(F.count(F.lit(1)).alias("held_out"),
                 F.avg((F.col("code") == F.col("_p")).cast("double")).alias("accuracy")))


def predicted_flag_update(latest: DataFrame, stored_rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """The ledger with ``isPredicted`` set for courses whose stored comments now carry a
    machine-predicted code; other rows are copied unchanged."""
    predicted = (stored_rows.select("CourseID", "CommentID")
                 .join(predictions.select("CommentID"), "CommentID", "left_semi")
                 .select("CourseID").distinct().withColumn("_hit", F.lit(True)))
    return (latest.join(predicted, "CourseID", "left")
            .withColumn("isPredicted", F.col("isPredicted") | F.coalesce(F.col("_hit"), F.lit(False)))
            .select("CourseID", "Course", "CommentCount", "CourseUploadTime", "isPredicted"))
