"""Model persistence. Models are always saved with their preprocessing so they can score raw rows."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from tabreg.runtime import map_concurrently


def chain_stages(*steps: Transformer) -> PipelineModel:
    """Flatten fitted stages and pipelines into a single `PipelineModel`."""
    stages = []
    for step in steps:
        stages += step.stages if isinstance(step, PipelineModel) else [step]
    return PipelineModel(stages)


def save_model(model: Transformer, path: str) -> None:
    """Save a model as a pipeline, so one loader handles all model types. Overwrites `path`."""
    chain_stages(model).write().overwrite().save(path)


def save_models(
    spark: SparkSession, models: Mapping[str, Transformer], output_dir: str
) -> dict[str, str]:
    """Save each model to `output_dir/<name>` and return the paths by name."""
    paths = {name: f"{output_dir}/{name}" for name in models}
    map_concurrently(spark, lambda name: save_model(models[name], paths[name]), models)
    return paths


def load_model(path: str) -> PipelineModel:
    """Load a model saved by `save_model`."""
    return PipelineModel.load(path)
