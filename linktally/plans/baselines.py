"""Linear models of the log score: a baseline for the neural network, and interpretable author and domain effects.

Both models have one coefficient per author and per domain. The number of coefficients grows with the data, and MLlib's
regressions would store and broadcast them as a single vector. Here they are kept in DataFrames and updated
alternately, with one aggregation per factor.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    nvl2,
    octet_length,
    sqrt,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from linktally.functions.columns import TIME_FEATURE_COUNT, time_features
from linktally.functions.matrices import sum_over_batches, to_matrix
from linktally.operators.partitioning import (
    BYTES_PER_FIELD,
    lookup_join,
    prepare_lookup_join,
)
from linktally.operators.titles import TitleEncoder
from linktally.plans.dataset import (
    clean_posts,
    count_entities,
    assign_entity_ids,
    with_entity_ids,
    with_random_split,
)
from linktally.sources import schemas
from linktally.sources.storage import ensure_checkpoint_dir


def train_linear_baseline(
    spark: SparkSession,
    data_dir: str,
    penalty: float = 10.0,
    tolerance: float = 1e-6,
    max_passes: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Fit a linear score model on the neural network's features and train/test split, and predict for every post.

    Uses ridge regression with backfitting over three blocks: the dense weights (title vector and time features), the
    author terms and the domain terms. Each block is solved exactly, jointly with the intercept, with the other two held
    fixed. Training stops when a pass reduces the regularized loss per post by less than ``tolerance``, and raises
    ``ArithmeticError`` if it has not converged after ``max_passes``.
    """
    ensure_checkpoint_dir(spark)
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    encoder = TitleEncoder(
        spark.read.schema(schemas.WORD_VECTORS).parquet(
            f"{data_dir}/word_vectors.parquet"
        )
    )

    clean_df = clean_posts(posts, rules).drop("url", "comments").checkpoint()
    id_maps, id_counts = assign_entity_ids(count_entities(clean_df))
    split_df = with_random_split(
        clean_df.filter(isnotnull("time")), {"train": 0.9, "test": 0.1}, seed
    )
    features_df, pool = encoder.prepare_pooling(
        with_entity_ids(split_df, id_maps, id_counts)
    )
    examples = features_df.select(
        "id",
        "split",
        log1p("score").alias("actual_log_score"),
        "author_id",
        "domain_id",
        "title_input",
        time_features(timestamp_seconds("time")).alias("time_features"),
    ).checkpoint()
    is_train = col("split") == "train"
    target = col("actual_log_score")

    def build_design_matrix(title_inputs: pa.Array, times: pa.Array) -> np.ndarray:
        return np.hstack(
            [
                pool(title_inputs)[1],
                to_matrix(times, TIME_FEATURE_COUNT),
                np.ones((len(times), 1)),
            ]
        )

    def compute_xtx(title_inputs: pa.Array, times: pa.Array) -> np.ndarray:
        design_matrix = build_design_matrix(title_inputs, times)
        return design_matrix.T @ design_matrix

    def compute_xty(
        title_inputs: pa.Array, times: pa.Array, residuals: pa.Array
    ) -> np.ndarray:
        return residuals.to_numpy() @ build_design_matrix(title_inputs, times)

    def predict_dense_term(weights: np.ndarray) -> Column:
        @arrow_udf("double")
        def weighted_sum(title_inputs: pa.Array, times: pa.Array) -> pa.Array:
            return pa.array(build_design_matrix(title_inputs, times) @ weights)

        return weighted_sum("title_input", "time_features")

    # The dense normal equations have only a few hundred unknowns. The intercept (last column) is not regularized.
    width = encoder.width + TIME_FEATURE_COUNT + 1
    xtx = sum_over_batches(
        examples.filter(is_train).select("title_input", "time_features"),
        compute_xtx,
        (width, width),
    )
    xtx += np.diag([penalty] * (width - 1) + [1e-9])

    lookup_bytes = {
        factor: 2 * BYTES_PER_FIELD * (count + 1) for factor, count in id_counts.items()
    }
    entity_terms = zeroifnull("author_term") + zeroifnull("domain_term")
    fitted_df = examples.withColumns({"author_term": lit(0.0), "domain_term": lit(0.0)})
    terms = {}
    n_posts, total = col("posts"), col("total")
    n_train, loss = max(xtx[-1, -1], 1), math.inf
    for _ in range(max_passes):
        partial_residuals = fitted_df.filter(is_train).select(
            "title_input", "time_features", target - entity_terms
        )
        weights = np.linalg.solve(
            xtx, sum_over_batches(partial_residuals, compute_xty, (width,))
        )

        residual = (target - predict_dense_term(weights)).alias("residual")
        residuals = (
            examples.filter(is_train)
            .select("author_id", "domain_id", residual)
            .checkpoint()
        )
        fitted_df = examples
        squared_weights = weights[:-1] @ weights[:-1]
        for factor, other_factor in (("author", "domain"), ("domain", "author")):
            factor_df = residuals
            partial_residual = col("residual")
            if other_factor in terms:
                factor_df = lookup_join(
                    residuals,
                    terms[other_factor],
                    f"{other_factor}_id",
                    lookup_bytes[other_factor],
                )
                partial_residual -= col(f"{other_factor}_term")
            observation = Observation()
            optimal_shift = zeroifnull(
                F.sum(total / (n_posts + penalty))
                / F.sum(n_posts / (n_posts + penalty))
            )
            sums = (
                factor_df.groupBy(f"{factor}_id")
                .agg(
                    F.count("*").alias("posts"),
                    F.sum(partial_residual).alias("total"),
                    F.sum(partial_residual**2).alias("squares"),
                )
                .observe(observation, optimal_shift.alias("shift"))
                .checkpoint()
            )
            bias_shift = observation.get["shift"]
            term = (total - n_posts * bias_shift) / (n_posts + penalty)
            terms[factor] = sums.select(f"{factor}_id", term.alias(f"{factor}_term"))
            fitted_df = lookup_join(
                fitted_df, terms[factor], f"{factor}_id", lookup_bytes[factor]
            )

            entity_sse = col("squares") - (term + bias_shift) * (
                2 * total - n_posts * (term + bias_shift)
            )
            sse, squared_terms = sums.agg(
                zeroifnull(F.sum(entity_sse)), zeroifnull(F.sum(term**2))
            ).first()
            squared_weights += squared_terms

        previous_loss = loss
        loss = (sse + penalty * squared_weights) / n_train
        if previous_loss - loss < tolerance:
            prediction = predict_dense_term(weights) + entity_terms + bias_shift
            return fitted_df.select(
                "id", "split", target, prediction.alias("predicted_log_score")
            )
    raise ArithmeticError(
        f"The linear model has not converged after {max_passes} passes"
    )


def shrunk_author_domain_effects(
    spark: SparkSession,
    data_dir: str,
    penalty: float = 2.0,
    tolerance: float = 2e-3,
    max_steps: int = 500,
) -> DataFrame:
    """Model each clean post's log score as a bias plus author and domain effects, shrinking rare ones to zero.

    This is a lasso on two crossed factors: it minimizes half the squared error plus ``penalty`` times the L1 norm of
    the effects. Null authors get no effect. With one factor fixed, the other's effects have a closed-form solution, so
    each block update is one aggregation over the (author, domain) pairs.

    To speed up convergence, the bias is updated jointly with each factor, and the domain effects are extrapolated
    (Chambolle and Pock, *A remark on accelerated block coordinate descent*, 2015). Training stops when no domain
    changes its posts' fitted values by more than ``tolerance`` in Euclidean norm, and raises ``ArithmeticError`` if it
    has not converged after ``max_steps``.
    """
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, not {penalty}")
    ensure_checkpoint_dir(spark)
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    examples = (
        clean_posts(posts, rules)
        .select("id", "author", "domain", log1p("score").alias("target"))
        .checkpoint()
    )
    pairs = (
        examples.groupBy("author", "domain")
        .agg(F.count("*").alias("posts"), F.sum("target").alias("total"))
        .checkpoint()
    )
    (bias,) = pairs.agg(zeroifnull(F.sum("total") / F.sum("posts"))).first()
    n_posts = col("posts")
    total = col("total")
    residual_sum = col("excess")

    def clip_residual(factor: str, residual: Column) -> Column:
        """Clip an entity's residual sum to ``[-penalty, penalty]``, unless the entity is null.

        The clipped value drives the bias update; the soft-thresholded remainder determines the entity's effect.
        """
        return nvl2(
            factor, greatest(least(residual, lit(penalty)), lit(-penalty)), residual
        )

    def compute_effect(factor: str, bias_change: float) -> Column:
        residual = residual_sum - n_posts * bias_change
        return (residual - clip_residual(factor, residual)) / n_posts

    # Metrics observed while checkpointing each block update. The bias is updated by one step of iteratively reweighted
    # least squares (IRLS), weighting each entity by the fraction of its residual that its effect does not explain.
    metric_exprs = {}
    for factor in ("author", "domain"):
        irls_weight = n_posts * coalesce(
            try_divide(clip_residual(factor, residual_sum), residual_sum), lit(1.0)
        )
        metric_exprs[factor] = [
            zeroifnull(
                F.sum(clip_residual(factor, residual_sum)) / F.sum(irls_weight)
            ).alias("bias_change"),
            zeroifnull(F.sum(octet_length(factor) + 3 * BYTES_PER_FIELD)).alias(
                "size_in_bytes"
            ),
        ]
    # "settled" is the previous step's domain effect; "ahead" is its extrapolated value, used in the author update.
    updated = compute_effect("domain", 0.0)
    lookahead = col("ahead")
    previous = col("settled")
    metric_exprs["domain"] += [
        zeroifnull(F.max(sqrt(n_posts) * F.abs(updated - lookahead))).alias("movement"),
        (F.sum(n_posts * (lookahead - updated) * (updated - previous)) > 0).alias(
            "overshot"
        ),
    ]

    join_authors, join_domains = (
        prepare_lookup_join(pairs, factor) for factor in ("author", "domain")
    )
    pairs_with_domains = pairs.withColumns({"ahead": lit(0.0), "settled": lit(0.0)})
    domains = pairs_with_domains.select("domain", "ahead", "settled")
    momentum_steps = 0
    for _ in range(max_steps):
        observation = Observation()
        author_sums = (
            pairs_with_domains.groupBy("author")
            .agg(
                F.sum(n_posts).alias("posts"),
                F.sum(total - n_posts * lookahead).alias("total"),
            )
            .withColumn("excess", total - n_posts * bias)
            .observe(observation, *metric_exprs["author"])
            .checkpoint()
        )
        author_metrics = observation.get
        bias += author_metrics["bias_change"]
        authors = author_sums.select(
            "author",
            compute_effect("author", author_metrics["bias_change"]).alias(
                "author_effect"
            ),
        )
        # Most authors have too few posts for a nonzero effect, so filter them out to keep the lookup table small.
        authors = authors.filter(col("author_effect") != 0)

        observation = Observation()
        domain_sums = (
            join_authors(authors, author_metrics["size_in_bytes"])
            .unionByName(domains, allowMissingColumns=True)
            .groupBy("domain")
            .agg(
                F.sum(n_posts).alias("posts"),
                F.sum(total - n_posts * zeroifnull("author_effect")).alias("total"),
                F.max(lookahead).alias("ahead"),
                F.max(previous).alias("settled"),
            )
            .withColumn("excess", total - n_posts * bias)
            .observe(observation, *metric_exprs["domain"])
            .checkpoint()
        )
        domain_metrics = observation.get
        bias += domain_metrics["bias_change"]

        momentum_steps = 0 if domain_metrics["overshot"] else momentum_steps + 1
        domain_effect = compute_effect("domain", domain_metrics["bias_change"])
        extrapolated = domain_effect + max(momentum_steps - 1, 0) / (
            momentum_steps + 2
        ) * (domain_effect - previous)
        domains = domain_sums.select(
            "domain", extrapolated.alias("ahead"), domain_effect.alias("settled")
        )
        pairs_with_domains = join_domains(domains, domain_metrics["size_in_bytes"])
        if domain_metrics["movement"] + abs(domain_metrics["bias_change"]) < tolerance:
            break
    else:
        raise ArithmeticError(f"The effects have not converged after {max_steps} steps")

    fitted_df = lookup_join(
        examples, authors, "author", author_metrics["size_in_bytes"]
    ).fillna({"author_effect": 0.0})
    return lookup_join(
        fitted_df, domains, "domain", domain_metrics["size_in_bytes"]
    ).select(
        "id",
        "author",
        "domain",
        lit(bias).alias("bias"),
        "author_effect",
        previous.alias("domain_effect"),
        (bias + col("author_effect") + previous).alias("fitted_log_score"),
    )
