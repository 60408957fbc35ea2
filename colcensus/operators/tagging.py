"""Learn semantic tags, such as email, phone number or money, from manually labeled cells.

The model is a table of rules, each mapping one *context* (a feature of the text) to its most
frequent training tag. The most specific context with a matching rule takes precedence:

1. ``ending``: the shape and last four characters, which distinguish a town from a surname;
2. ``length``: the shape and length, which distinguish a postal code from a phone number;
3. ``shape``: each run of ASCII digits, uppercase or lowercase letters collapsed to one symbol;
4. ``outline``: the shape, ignoring case, script, padding and word count;
5. ``any``: the fallback, which matches any text.

Rows at the ``pair`` level hold letter bigram counts per tag. These distinguish a column of names
from a categorical column whose values have the same shape.

Training only computes counts, so it takes two scans, is deterministic and produces a model that
can be queried with SQL.
"""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    translate,
    trim,
    when,
    xxhash64,
)

from colcensus.functions import column_named, named, shape_mask
from colcensus.operators.columns import ColumnSet
from colcensus.operators.frames import fits_broadcast, lookup_join
from colcensus.operators.parallelism import spread
from colcensus.workspace import materialize

# Contact tags are identifiable by format alone; name tags share formats with IDs and categorical values.
CONTACT_TAGS = ("email", "phone", "street")
NAME_TAGS = ("person", "city", "postal_code")

# Minimum share of name examples that must have a shape for it to count as common.
_COMMON_SHAPE_MIN_SHARE = 0.05
# Above this cardinality a column is not categorical, so even unfamiliar values are treated as names.
_MAX_CATEGORICAL_VALUES = 200
# Integers are treated as IDs if they cover at least _DENSE_RANGE of their range, or if none is
# zero-padded and less than _FIXED_WIDTH_SHARE of them have the most common length.
_DENSE_RANGE, _FIXED_WIDTH_SHARE = 0.5, 0.9


def train_tagger(examples: DataFrame, text_column: str, tag_column: str) -> DataFrame:
    """Train a model of ``(level, context, tag, support, confidence, shortest, longest)`` on labeled rows."""
    training_df = spread(
        examples.select(_text_or_empty(text_column), column_named(tag_column)).toDF(
            "text", "tag"
        )
    ).where("tag IS NOT NULL")
    contexts = {**_build_context_hashes(col("text")), "any": lit(0).cast("bigint")}
    tag_counts = (
        training_df.withColumns({**contexts, "characters": length("text")})
        .unpivot(["tag", "characters"], list(contexts), "level", "context")
        .groupBy("level", "context", "tag")
        .agg(
            *named(
                votes="count(1)", shortest="min(characters)", longest="max(characters)"
            )
        )
    )
    candidate_rules = tag_counts.groupBy("level", "context").agg(
        *named(
            best="min(struct(-votes, tag, votes, shortest, longest))",
            support="sum(votes)",
        )
    )
    # Fine-grained contexts are numerous and have low support, so require a clear margin to override a shape rule.
    rules = candidate_rules.where(
        "level NOT IN ('ending', 'length') OR 2 * best.votes - support >= 2"
    ).selectExpr(
        "level",
        "context",
        "best.tag",
        "support",
        "best.votes / support AS confidence",
        "best.shortest",
        "best.longest",
    )
    bigram_counts = (
        training_df.select("tag", explode(_extract_bigrams(col("text"))).alias("pair"))
        .groupBy("tag", conv(F.hex("pair"), 16, 10).cast("bigint").alias("context"))
        .agg(*named(level="'pair'", support="count(1)"))
    )
    return rules.unionByName(bigram_counts, allowMissingColumns=True)


def predict_tags(df: DataFrame, text_column: str, model: DataFrame) -> DataFrame:
    """Add ``predicted_tag`` and ``recognized`` columns using a stored model.

    ``recognized`` is true if the text length is within the matching rule's training range.
    Otherwise the predicted tag is only a best guess.
    """
    contexts = _build_context_hashes(_text_or_empty(text_column))
    join_keys = [f"_{level}" for level in contexts]
    rule_columns = [f"_{level}_rule" for level in contexts]
    df = df.withColumns(dict(zip(join_keys, contexts.values())))
    can_broadcast = fits_broadcast(model)
    for level, join_key, rule_column in zip(contexts, join_keys, rule_columns):
        rules = model.where(f"level = '{level}'").selectExpr(
            "context", "struct(tag, shortest, longest)"
        )
        # A lookup against a large table reads its input twice, so materialize it to avoid recomputing earlier joins.
        df = lookup_join(
            df if can_broadcast else materialize(df),
            rules.toDF(join_key, rule_column),
            [join_key],
        )

    fallback_tag = model.where("level = 'any'").agg(F.min("tag")).first()[0]
    matched_rule = coalesce(*rule_columns)
    prediction_columns = {
        "predicted_tag": coalesce(matched_rule["tag"], lit(fallback_tag)),
        "recognized": length(_text_or_empty(text_column))
        .between(matched_rule["shortest"], matched_rule["longest"])
        .eqNullSafe(True),
    }
    return df.withColumns(prediction_columns).drop(*join_keys, *rule_columns)


def tag_columns(
    columns: ColumnSet,
    model: DataFrame,
    contact_tags: Collection[str] = CONTACT_TAGS,
    name_tags: Collection[str] = NAME_TAGS,
    min_share: float = 0.5,
) -> DataFrame:
    """Return each column's dominant tag, exact share of PII-like cells and sensitivity flag.

    A column is sensitive if that share is at least ``min_share`` and no column-level exemption
    applies. ``excused_as`` records the exemption: ``identifier`` for integers that densely cover
    their range or vary in length, or ``choices`` for low-cardinality words whose shapes or spellings
    do not resemble the names seen in training. The model is applied once per distinct value.
    """
    value_counts = (
        columns.counts().where(columns.filled).select("column_id", "text", "freq")
    )
    derived_columns = {
        "tag": expr("if(recognized, predicted_tag, NULL)"),
        "digits": when(col("text").rlike(r"\A[0-9]+\z"), length("text")),
        **_build_name_features(model, name_tags),
    }
    tag_stats = (
        predict_tags(value_counts, "text", model)
        .withColumns(derived_columns)
        .groupBy("column_id", "tag", "digits")
        .agg(
            *named(
                cells="sum(freq)",
                distinct_values="count(1)",
                low="min(if(digits > 0, try_cast(text AS double), NULL))",
                high="max(if(digits > 0, try_cast(text AS double), NULL))",
                padded="count_if(digits > 1 AND startswith(text, '0'))",
                usual_cells="sum(if(usual_shape, freq, 0))",
                oddness="sum(oddness)",
            )
        )
        .withColumn("is_contact", col("tag").isin(list(contact_tags)))
        .withColumn("is_name", col("tag").isin(list(name_tags)))
        .selectExpr(
            "*",
            *(
                f"sum(cells) OVER (PARTITION BY column_id, {key}) AS {key}_cells"
                for key in ("tag", "digits")
            ),
        )
    )
    column_stats = tag_stats.groupBy("column_id").agg(
        *named(
            fill_count="sum(cells)",
            cardinality="sum(distinct_values)",
            best="min(if(tag IS NULL, NULL, struct(-tag_cells, tag, tag_cells)))",
            personal_cells="sum(if(is_contact OR is_name, cells, 0))",
            number_cells="sum(if(digits > 0, cells, 0))",
            dense=f"max(high) > min(low) AND sum(distinct_values) >= {_DENSE_RANGE} * (max(high) - min(low))",
            ragged=f"""sum(padded) = 0
                AND max(if(digits > 0, digits_cells, 0)) < {_FIXED_WIDTH_SHARE} * sum(if(digits > 0, cells, 0))""",
            word_cells="sum(if(is_name AND digits IS NULL, cells, 0))",
            familiar="2 * sum(if(is_name, usual_cells, 0)) >= sum(if(is_name, cells, 0)) AND sum(oddness) <= 0",
        )
    )
    exemption_sql = f"""CASE
        WHEN personal_cells < {min_share} * fill_count THEN NULL
        WHEN 2 * number_cells > fill_count AND (dense OR ragged) THEN 'identifier'
        WHEN 2 * word_cells > personal_cells AND NOT familiar AND cardinality <= {_MAX_CATEGORICAL_VALUES}
            THEN 'choices'
        END"""
    return columns.complete(
        column_stats.withColumn("excused_as", expr(exemption_sql))
    ).selectExpr(
        "table_name",
        "field",
        "nvl(fill_count, 0) AS fill_count",
        "nvl(cardinality, 0) AS cardinality",
        "best.tag AS top_tag",
        "best.tag_cells / fill_count AS top_tag_share",
        "personal_cells / fill_count AS personal_share",
        "excused_as",
        f"nvl(personal_cells >= {min_share} * fill_count AND excused_as IS NULL, false) AS is_sensitive",
    )


def _build_name_features(
    model: DataFrame, name_tags: Collection[str]
) -> dict[str, Column]:
    """Build features for ``text``: whether it has a common name shape, and its excess of unseen bigrams.

    The share of bigrams seen only once in the name examples estimates the expected rate of unseen
    bigrams (Good, 1953). At most 20 shapes and 676 ASCII letter bigrams are collected to the driver.
    """
    name_model = model.where(col("tag").isin(list(name_tags)))
    text = col("text")
    shape_rules = name_model.where("level = 'shape'")
    example_count = shape_rules.select(F.sum("support")).first()[0] or 0
    common_shapes = shape_rules.where(
        col("support") >= _COMMON_SHAPE_MIN_SHARE * example_count
    ).collect()

    bigram_counts = dict(
        name_model.where("level = 'pair'").groupBy("context").sum("support").collect()
    )
    known_bigrams = [context.to_bytes(2, "big").decode() for context in bigram_counts]
    max_unseen_rate = (
        2
        * sum(count == 1 for count in bigram_counts.values())
        / max(sum(bigram_counts.values()), 1)
        + 0.02
    )
    bigrams = _extract_bigrams(text)
    return {
        "usual_shape": _build_context_hashes(text)["shape"].isin(
            [row.context for row in common_shapes]
        ),
        "oddness": size(F.filter(bigrams, lambda bigram: ~bigram.isin(known_bigrams)))
        - max_unseen_rate * size(bigrams),
    }


def _extract_bigrams(text: Column) -> Column:
    lower_case = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lower_case, lit("(?=([a-z]{2}))"))


def _text_or_empty(name: str) -> Column:
    return coalesce(column_named(name), lit(""))


def _build_context_hashes(text: Column) -> dict[str, Column]:
    """Return the contexts of ``text`` from most to least specific, hashed to give rules a fixed size."""
    shape_hash = xxhash64(shape_mask(text))
    trimmed = trim(text)
    token_mask = regexp_replace(
        regexp_replace(trimmed, r"[\p{L}\p{M}]+", "a"), r"\p{Nd}+", "9"
    )
    return {
        "ending": xxhash64(shape_hash, substring(trimmed, -4, 4)),
        "length": xxhash64(shape_hash, length(text)),
        "shape": shape_hash,
        "outline": xxhash64(regexp_replace(token_mask, "a a a(?: a)++", "a a a a")),
    }
