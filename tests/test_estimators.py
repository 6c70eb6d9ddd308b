"""Test the score model's Spark ML pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import isnotnull, timestamp_seconds

from linktally.plans.estimators import DomainResolver, ScoreNetwork
from tests.helpers import collect_column


def predictions(model, posts_df) -> list[float]:
    return collect_column(model.transform(posts_df).orderBy("id"), "prediction")


def test_saved_pipeline_reproduces_predictions_in_new_session_and_resumes_training(
    spark, planted_dir, folder
):
    posts_df = spark.read.parquet(f"{planted_dir}/posts.parquet").filter(
        isnotnull("time")
    )
    network = ScoreNetwork(
        vectors_dir=planted_dir,
        hidden_dimensions=[16],
        epochs=1,
        learning_rate=0.01,
        workers=2,
    )
    Pipeline(
        stages=[DomainResolver(f"{planted_dir}/suffix_rules.parquet"), network]
    ).save(f"{folder}/unfitted")
    pipeline = Pipeline.load(f"{folder}/unfitted")
    fitted = pipeline.fit(posts_df)
    fitted.save(f"{folder}/fitted")

    new_session = spark.newSession()
    loaded = PipelineModel.read().session(new_session).load(f"{folder}/fitted")
    resolver, model = loaded.stages
    reloaded_df = new_session.read.parquet(f"{planted_dir}/posts.parquet").filter(
        isnotnull("time")
    )
    reloaded_df = reloaded_df.withColumn("time", timestamp_seconds("time"))

    assert model.model_dir.startswith(f"{folder}/fitted")
    assert loaded.transform(reloaded_df).columns == [
        *posts_df.columns,
        "domain",
        "prediction",
    ]
    assert np.allclose(
        predictions(loaded, reloaded_df),
        predictions(fitted, posts_df),
        rtol=0,
        atol=1e-9,
    )
    with pytest.raises(ValueError, match="cannot be saved there"):
        model.write().overwrite().save(model.model_dir.removesuffix("/data"))

    resolved_df = resolver.transform(reloaded_df)
    resumed_predictions = predictions(model.resume(resolved_df, epochs=2), resolved_df)
    uninterrupted_predictions = predictions(
        pipeline.fit(posts_df, {pipeline.getStages()[1].epochs: 2}), posts_df
    )
    assert np.allclose(
        resumed_predictions, uninterrupted_predictions, rtol=0, atol=1e-9
    )
    labels = np.log1p(collect_column(posts_df.orderBy("id"), "score"))
    assert np.mean(np.square(resumed_predictions - labels)) < 0.2 * labels.var()
