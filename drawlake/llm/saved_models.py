"""Persist fitted models to shared storage so they can be reused across runs.

Each model is stored as a small Parquet table with one row per field. Arrays are serialized in NumPy's ``.npy``
format and all other values as JSON; nothing is pickled.
"""

import io
import json
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from drawlake.llm.language import LanguageModel
from drawlake.llm.main_text import TreeModel
from drawlake.llm.quality_ranking import Ranker
from drawlake.llm.quality_rules import IsolationForest
from drawlake.llm.secret_scan import SecretForest

type Model = IsolationForest | LanguageModel | Ranker | SecretForest | TreeModel

_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "field": pa.string(),
        "array": pa.binary(),
        "json": pa.string(),
    }
)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new directory. Fails if ``path`` already exists."""
    class_name = type(model).__name__
    rows = [
        {"kind": class_name, "field": field.name}
        | _encode_field(getattr(model, field.name))
        for field in fields(model)
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA)).coalesce(
        1
    ).write.parquet(path)


def load_model[M: Model](spark: SparkSession, model_cls: type[M], path: str) -> M:
    """Load a model written by `save_model`. Fails if ``path`` does not contain a model of type ``model_cls``."""
    rows = (
        spark.read.parquet(path).select(*_SCHEMA.names).take(len(fields(model_cls)) + 1)
    )
    if sorted((row.kind, row.field) for row in rows) != sorted(
        (model_cls.__name__, field.name) for field in fields(model_cls)
    ):
        raise ValueError(f"{path} holds no {model_cls.__name__}")
    return model_cls(**{row.field: _decode_field(row.array, row.json) for row in rows})


def _encode_field(value: object) -> dict[str, bytes | str]:
    if not isinstance(value, np.ndarray):
        return {"json": json.dumps(value)}
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return {"array": buffer.getvalue()}


def _decode_field(array_bytes: bytes | None, json_text: str | None) -> object:
    if array_bytes is not None:
        return np.load(io.BytesIO(array_bytes), allow_pickle=False)
    value = json.loads(json_text)
    return tuple(value) if isinstance(value, list) else value
