"""Persist Spark ML models and their evaluation metrics in a store, so retraining replaces them atomically."""

import logging
import uuid

from pyspark.ml import Model

from grantloom.storage.store import TableStore

logger = logging.getLogger(__name__)


def save_model(store: TableStore, model: Model) -> None:
    """Save ``model`` as the store's current model."""
    store.state["model"] = f"model/{uuid.uuid4().hex}"
    store.state.pop("quality", None)
    model.save(get_model_path(store))
    store.commit()


def get_model_path(store: TableStore) -> str:
    """Return the path of the store's current model."""
    return f"{store.folder}/{store.state['model']}"


def log_metrics(store: TableStore, **metrics: float | None) -> None:
    """Log the current model's holdout metrics and save them in the store under ``quality``."""
    logger.info("quality of the model in %s: %s", store.folder, metrics)
    store.state["quality"] = metrics
    store.commit()
