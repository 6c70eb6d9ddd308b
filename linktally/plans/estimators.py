"""Spark ML ``Pipeline`` stages for the score model, with standard support for tuning, saving and loading.

A saved model includes its latest checkpoint, so a loaded model can both predict and resume training.
"""

from dataclasses import asdict, fields
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    now,
    struct,
    timestamp_seconds,
)
from pyspark.sql.types import NumericType

from linktally.operators.links import with_domain
from linktally.plans.dataset import save_dataset
from linktally.plans.scoring import ScoreModel
from linktally.plans.training import NetworkSettings, fit_score_model
from linktally.sources import schemas
from linktally.sources.storage import Location, scratch_dir

MODEL_TABLES = (
    "word_vectors",
    "entity_vectors",
    "model_layers",
    "checkpoint_log",
    "training_log",
)


def copy_model(spark: SparkSession, model_dir: str, target_dir: str) -> None:
    """Copy a trained model, its logs and its latest checkpoint to a new directory. The copy runs on the executors."""
    latest = (
        spark.read.parquet(f"{model_dir}/checkpoint_log.parquet")
        .orderBy(desc("saved_at"))
        .first()
    )
    checkpoint_paths = [
        f"checkpoints/{latest.run_id}/{part}"
        for part in ("fixed", f"epoch-{latest.epoch}")
    ]
    for table in [*(f"{name}.parquet" for name in MODEL_TABLES), *checkpoint_paths]:
        spark.read.parquet(f"{model_dir}/{table}").write.parquet(
            f"{target_dir}/{table}"
        )


class DomainResolver(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a ``domain`` column with the registrable domain of each row's ``url``, or null if it has none."""

    rules_path = Param(
        Params._dummy(), "rules_path", "the table of public suffix rules"
    )

    def __init__(self, rules_path: str | None = None) -> None:
        super().__init__()
        self._set(rules_path=rules_path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rules = dataset.sparkSession.read.schema(schemas.SUFFIX_RULES).parquet(
            self.getOrDefault(self.rules_path)
        )
        return with_domain(dataset, rules)


class _NetworkParams(HasPredictionCol):
    """Shared params: one per :class:`NetworkSettings` field, plus the word vector directory and the key column."""

    vectors_dir = Param(
        Params._dummy(),
        "vectors_dir",
        "the folder of the word vectors that training starts from",
    )
    key_col = Param(
        Params._dummy(), "key_col", "a column that tells the rows to be scored apart"
    )

    def __init__(self, **kwargs: Any) -> None:
        defaults = asdict(NetworkSettings())
        super().__init__()
        for name in defaults:
            setattr(self, name, Param(self, name, f"see NetworkSettings.{name}"))
        self._params = None
        self._setDefault(key_col="id", **defaults)
        self._set(**kwargs)

    def _train(
        self, posts: DataFrame, resume_dir: str | None = None
    ) -> "ScoreNetworkModel":
        """Train in a new directory, either from scratch or from a copy of the model in ``resume_dir``."""
        spark = posts.sparkSession
        dataset_dir = scratch_dir(spark, "dataset")
        model_dir = scratch_dir(spark, "model")
        valid_posts = posts.filter(
            (col("score") >= 0) & isnotnull("title") & isnotnull("domain")
        )
        int_cols = [
            col("id").cast("bigint"),
            col("score").cast("int"),
            col("time").cast("bigint").cast("int"),
        ]
        save_dataset(
            valid_posts.select(*int_cols, "title", "author", "domain"), dataset_dir
        )
        if resume_dir:
            copy_model(spark, resume_dir, model_dir)

        settings = NetworkSettings(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(NetworkSettings)
            }
        )
        fit_score_model(
            spark,
            dataset_dir,
            self.getOrDefault(self.vectors_dir),
            model_dir,
            settings,
            resume=True,
        )
        model = self._copyValues(ScoreNetworkModel())
        model.model_dir = model_dir
        return model


class ScoreNetwork(
    _NetworkParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the score model to posts with an ``id``, ``title``, ``domain``, ``author``, ``time`` and ``score``.

    Posts without a title, domain, time or non-negative score are dropped, and 10% of the rest are held out.
    """

    def _fit(self, dataset: DataFrame) -> "ScoreNetworkModel":
        return self._train(dataset)


class ScoreNetworkModel(
    _NetworkParams, Model, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the predicted ``ln(score + 1)`` to every row. The ``time`` column may be a timestamp or epoch seconds."""

    model_dir: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_epoch_seconds = isinstance(dataset.schema["time"].dataType, NumericType)
        time = (timestamp_seconds("time") if is_epoch_seconds else col("time")).alias(
            "time"
        )
        key = col(self.getOrDefault(self.key_col)).alias("id")
        inputs = dataset.select(
            struct("*").alias("given"), key, "title", "domain", "author", time
        )
        inputs = inputs.withColumn("time", coalesce("time", now()))
        scored = ScoreModel(dataset.sparkSession, self.model_dir).predict(inputs)
        return scored.select("given.*", col("predicted").alias(self.getPredictionCol()))

    def resume(self, dataset: DataFrame, epochs: int) -> "ScoreNetworkModel":
        """Resume training on the same posts up to epoch ``epochs``, as if uninterrupted, and return a new model."""
        return self.copy({self.epochs: epochs})._train(dataset, self.model_dir)

    def write(self) -> "_ModelWriter":
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> "_ModelReader":
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def save(self, path: str) -> None:
        source, target = (
            Location(self.sparkSession, directory).path
            for directory in (self.instance.model_dir, path)
        )
        if source.startswith(f"{target}/"):
            raise ValueError(
                "A loaded model reads its tables from where it was saved, so it cannot be saved there"
            )
        super().save(path)

    def saveImpl(self, path: str) -> None:
        copy_model(self.sparkSession, self.instance.model_dir, f"{path}/data")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ScoreNetworkModel:
        model = super().load(path)
        model.model_dir = f"{path}/data"
        return model
