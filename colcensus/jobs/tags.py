"""Jobs that classify content using models trained on manually labeled cells and columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from colcensus.functions import named
from colcensus.jobs.estate import JobOutput, read_all_columns, read_table
from colcensus.operators.column_tagging import (
    extract_column_features,
    predict_column_tags,
    train_column_tagger,
)
from colcensus.operators.tagging import predict_tags, tag_columns, train_tagger
from colcensus.workspace import materialize

log = logging.getLogger(__name__)

# Hold out labeled cells or columns whose ID is a multiple of 5 as the test set for measuring accuracy.
_SPLIT = "CASE WHEN content_tag IS NULL THEN 'untagged' WHEN {} % 5 = 0 THEN 'test' ELSE 'train' END"


def learn_value_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a content tagger, tag every cell, then save and log the test accuracy."""
    job_output = JobOutput(spark, output)
    model = job_output.table("model")
    predictions = job_output.table("predictions")
    accuracy = job_output.table("accuracy")
    cells = read_table(spark, data_dir, "tagged_cells").withColumn(
        "split", expr(_SPLIT.format("cell_id"))
    )

    model.replace(
        train_tagger(cells.where("split = 'train'"), "cell_text", "content_tag")
    )
    predictions.replace(
        predict_tags(cells, "cell_text", model.read()).drop("cell_text")
    )
    test_predictions = predictions.read().where("split = 'test'")
    accuracy.replace(
        test_predictions.agg(
            *named(
                test_cells="count(1)",
                accuracy="avg(int(predicted_tag <=> content_tag))",
            )
        )
    )
    log.info("%d held-out cells were tagged with accuracy %s", *accuracy.read().first())
    return predictions.read().select("cell_id", "split", "predicted_tag")


def learn_column_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a column-level tagger, tag every column, then save the test accuracy."""
    job_output = JobOutput(spark, output)
    model = job_output.table("model")
    predictions = job_output.table("predictions")
    cells = read_table(spark, data_dir, "tagged_columns")
    label_aggs = named(cells="count(1)", content_tag="min(content_tag)")
    split = expr(_SPLIT.format("column_id"))
    columns = materialize(
        cells.groupBy("column_id").agg(*label_aggs).withColumn("split", split)
    )
    features = extract_column_features(
        cells.groupBy("column_id", expr("cell_text AS text")).agg(
            *named(freq="count(1)")
        )
    )

    train_labels = columns.where("split = 'train'").selectExpr(
        "column_id", "content_tag AS tag"
    )
    model.replace(train_column_tagger(features, train_labels))
    predictions.replace(
        columns.join(predict_column_tags(features, model.read()), "column_id", "left")
    )
    accuracy_aggs = named(
        test_columns="count(1)", accuracy="avg(int(predicted_tag <=> content_tag))"
    )
    job_output.table("accuracy").replace(
        predictions.read().where("split = 'test'").agg(*accuracy_aggs)
    )
    return predictions.read()


def tag_sensitive_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag every string column in the person-related tables and flag those containing personal data (PII)."""
    model = JobOutput(spark, output).table("model")
    model.replace(
        train_tagger(
            read_table(spark, data_dir, "tagged_cells"), "cell_text", "content_tag"
        )
    )
    columns = read_all_columns(
        spark, data_dir, "members", "employees", "till_imports", "member_surveys"
    )
    return tag_columns(columns.strings(), model.read())
