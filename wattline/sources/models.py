"""Persistence for trained anomaly models. A model has a small, fixed size, so it is written atomically as one file."""

import json

import pyarrow as pa
from pyspark.sql import SparkSession

from wattline.operators.anomalies import AnomalyModel, Scaling
from wattline.operators.isolation_trees import NODES
from wattline.sources.storage import Folder

_MODEL_FILENAME = "anomaly_model.json"


def save_anomaly_model(spark: SparkSession, model: AnomalyModel, path: str) -> None:
    """Save the scaling parameters, forest and cutoff to a directory that does not already contain a model."""
    payload = {
        "scaling": vars(model.scaling),
        "cutoff": model.cutoff,
        "nodes": model.nodes.to_pydict(),
    }
    Folder(spark, path).create_text(_MODEL_FILENAME, json.dumps(payload))


def load_anomaly_model(spark: SparkSession, path: str) -> AnomalyModel | None:
    """Load the model from a directory, or return None if none has been saved."""
    model_dir = Folder(spark, path)
    if not model_dir.exists(_MODEL_FILENAME):
        return None
    payload = json.loads(model_dir.read_text(_MODEL_FILENAME))
    scaling = payload["scaling"]
    return AnomalyModel(
        Scaling(scaling["rows"], tuple(scaling["means"]), tuple(scaling["scales"])),
        pa.Table.from_pydict(payload["nodes"], NODES),
        payload["cutoff"],
    )
