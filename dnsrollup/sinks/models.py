"""Model persistence."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def replace_model(model: PipelineModel | None, path: str) -> PipelineModel | None:
    """Overwrite the model at ``path`` and return the reloaded model.

    If ``model`` is None, save an empty pipeline so no stale model remains alongside the new scores.
    """
    (model or PipelineModel([])).write().overwrite().save(path)
    return PipelineModel.load(path) if model else None
