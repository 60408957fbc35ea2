"""Column-level semantic type classification (including ids, counts and categories), trained on labeled columns.

A single cell cannot distinguish a five-digit id from a postal code, or a surname from a job title.
A column's distribution of shapes, lengths, prefixes and suffixes can, together with its distinct
ratio and numeric sparsity. The model is naive Bayes over these features, with columns weighted
equally regardless of row count. Like the cell-level tagger, it is a table of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, xxhash64

from colcensus.functions import named, shape_mask
from colcensus.operators.frames import lookup_join
from colcensus.workspace import materialize

# Smoothing term: the share assumed for a feature never observed in a tag's training columns.
_UNSEEN_SHARE = 0.002


def extract_column_features(counts_df: DataFrame) -> DataFrame:
    """Compute and materialize ``(column_id, feature, share)`` from value counts ``(column_id, text, freq)``.

    Blank values are ignored, so an entirely blank column has no features.
    """
    values_df = materialize(
        counts_df.selectExpr("column_id", "trim(text) AS text", "freq").where(
            "text != ''"
        )
    )
    numeric_expr = "if(text RLIKE '^[0-9]+$', try_cast(text AS double), NULL)"
    agg_exprs = named(
        cells="sum(freq)",
        variety="int(4 * count(1) / sum(freq))",
        sparseness=f"int(least(log10(1 + nvl(max({numeric_expr}) - min({numeric_expr}), 1E30) / count(1)), 20))",
    )
    column_stats_df = materialize(values_df.groupBy("column_id").agg(*agg_exprs))
    value_features = {
        "shape": shape_mask("text"),
        "length": expr("if(length(text) < 12, length(text), -int(log2(length(text))))"),
        "opening": expr("left(text, 1)"),
        "last_but_one": expr("left(right(text, 2), 1)"),
        "ending": expr("lower(right(text, 3))"),
    }
    feature_hashes = array(
        *(xxhash64(lit(name), feature) for name, feature in value_features.items())
    )
    grouped_by_feature = values_df.select(
        "column_id", "freq", explode(feature_hashes).alias("feature")
    ).groupBy("column_id", "feature")
    feature_counts_df = lookup_join(
        grouped_by_feature.agg(*named(freq="sum(freq)")), column_stats_df, ["column_id"]
    )
    column_features_expr = "explode(array(xxhash64('variety', variety), xxhash64('sparseness', sparseness)))"
    column_features_df = column_stats_df.selectExpr(
        "column_id", column_features_expr, "1D"
    )
    return materialize(
        feature_counts_df.selectExpr(
            "column_id", "feature", "freq / cells AS share"
        ).union(column_features_df)
    )


def train_column_tagger(features_df: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Train a ``(feature, tag, weight)`` model on the columns that have a ``(column_id, tag)`` label."""
    tag_counts_df = materialize(tags_df.groupBy("tag").agg(*named(columns="count(1)")))
    tagged_df = lookup_join(features_df, materialize(tags_df), ["column_id"], "inner")
    shares_df = lookup_join(
        tagged_df.groupBy("feature", "tag").agg(*named(share="sum(share)")),
        tag_counts_df,
        ["tag"],
    )
    return shares_df.selectExpr(
        "feature", "tag", f"log1p(share / columns / {_UNSEEN_SHARE}) AS weight"
    )


def predict_column_tags(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return ``(column_id, predicted_tag)`` for each column with at least one feature in the stored model."""
    grouped_by_tag = lookup_join(features_df, model_df, ["feature"], "inner").groupBy(
        "column_id", "tag"
    )
    scores_df = grouped_by_tag.agg(*named(score="round(sum(share * weight), 9)"))
    return scores_df.groupBy("column_id").agg(
        *named(predicted_tag="min(struct(-score, tag)).tag")
    )
