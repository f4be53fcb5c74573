"""Versioned model store: weights and scaling statistics under one epoch-second version.

``<root>/weights/version=V`` holds one row per parameter (name, shape, values), and
the optimiser's state, with which training continues.  ``<root>/scalers/version=V``
has the 197 (pos, min, max) rows.  A version is published once both are written;
scoring loads the newest published version.

Statistics may be saved before their model is trained.  A model that was scaled by
exactly these then takes their version.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from strainmap.network import net
from strainmap.operators.prepare import Scaler, scaler_frame
from strainmap.plans.common import next_version, versions, version_path, write_version
from strainmap.session import join_path


@dataclass
class Model:
    params: dict
    scaler: Scaler
    version: int | None = None
    #: First and second moments of the parameters, and steps taken.
    optimiser: tuple[dict, dict, int] | None = None


def _weights(root: str) -> str:
    return join_path(root, "weights")


def _scalers(root: str) -> str:
    return join_path(root, "scalers")


def published_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(set(versions(spark, _weights(root))) & set(versions(spark, _scalers(root))))


def _read_scaler(spark: SparkSession, root: str, version: int) -> Scaler:
    return Scaler.from_rows([(r.pos, r.min_value, r.max_value)
                             for r in spark.read.parquet(version_path(_scalers(root), version)).collect()])


def save_scaler(spark: SparkSession, scaler: Scaler, root: str, version: int) -> int:
    """Write statistics under a version above every stored one, for the model that will be trained with them."""
    v = max(next_version(spark, _weights(root), version), next_version(spark, _scalers(root), version))
    write_version(scaler_frame(spark, scaler).coalesce(1), _scalers(root), v)
    return v


def save_model(spark: SparkSession, model: Model, root: str, version: int) -> int:
    """Write the weights under the version of the newest statistics if those are the model's and have no model yet.

    Otherwise the statistics are written first, under a version above every stored one.
    """
    saved, taken = versions(spark, _scalers(root)), versions(spark, _weights(root), complete_only=False)
    waiting = saved and saved[-1] > max(taken, default=0) and _read_scaler(spark, root, saved[-1]) == model.scaler
    v = saved[-1] if waiting else save_scaler(spark, model.scaler, root, version)
    arrays = dict(model.params)
    if model.optimiser:
        first, second, steps = model.optimiser
        arrays |= {f"first:{k}": a for k, a in first.items()} | {f"second:{k}": a for k, a in second.items()}
        arrays["steps"] = np.array([steps])
    rows = [(name, [int(d) for d in a.shape], [float(x) for x in a.ravel()]) for name, a in arrays.items()]
    write_version(spark.createDataFrame(rows, "name string, shape array<int>, values array<double>").coalesce(1), _weights(root), v)
    model.version = v
    return v


def load_model(spark: SparkSession, root: str, version: int | None = None) -> Model | None:
    """A published version (the newest by default), or None when none is published."""
    found = published_versions(spark, root)
    if not found:
        return None
    v = found[-1] if version is None else version
    arrays = {r.name: np.asarray(r.values, dtype=np.float64).reshape(r.shape)
              for r in spark.read.parquet(version_path(_weights(root), v)).collect()}
    first, second = ({k.split(":")[1]: a for k, a in arrays.items() if k.startswith(part)} for part in ("first:", "second:"))
    return Model(params={k: a for k, a in arrays.items() if ":" not in k and k != "steps"}, scaler=_read_scaler(spark, root, v),
                 version=v, optimiser=(first, second, int(arrays["steps"][0])) if "steps" in arrays else None)


def parameter_names_match(model: Model) -> bool:
    return set(model.params) == set(net.PARAM_NAMES)
