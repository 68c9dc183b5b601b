"""Save and load fitted models, each as a single self-contained JSON document."""

import json
from dataclasses import asdict, fields, is_dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from newsloom.errors import InvalidInputError, MissingInputError
from newsloom.sources import files


class FittedModel:
    """Marker base class for fitted model dataclasses. Model size depends on the parameters, not the corpus size."""


Model = TypeVar("Model", bound=FittedModel)


def save_model(spark: SparkSession, model: FittedModel, path: str) -> None:
    """Save a model, atomically replacing an existing one. Raise if `path` holds anything other than a saved model."""
    if not isinstance(model, FittedModel):
        raise InvalidInputError(
            f"Only a fitted model can be saved, not a {type(model).__name__}; call fit first"
        )
    if files.exists(spark, path):
        _read_json(spark, path)
    document = {"kind": type(model).__name__, "model": asdict(model)}
    files.write_text(spark, path, json.dumps(document, default=np.ndarray.tolist))


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a saved model of the given class."""
    if not files.exists(spark, path):
        raise MissingInputError(f"No saved model at {path}; fit and save one first")
    document = _read_json(spark, path)
    if document["kind"] != model_class.__name__:
        raise InvalidInputError(
            f"{path} holds a {document['kind']}, not a {model_class.__name__}"
        )
    return _deserialize(model_class, document["model"])


def _read_json(spark: SparkSession, path: str) -> dict:
    text = files.read_text(spark, path) if files.is_file(spark, path) else ""
    if not text.startswith('{"kind"'):
        raise InvalidInputError(f"{path} holds something other than a saved model")
    return json.loads(text)


def _deserialize(target_type: type, value: object):
    if is_dataclass(target_type):
        field_types = {field.name: field.type for field in fields(target_type)}
        return target_type(
            **{
                name: _deserialize(field_types[name], raw_value)
                for name, raw_value in value.items()
            }
        )
    return np.array(value, np.float64) if target_type is np.ndarray else value
