"""Fitted-model store: fit once per (pipeline settings, training data) and reuse.

A fit is saved with Spark ML persistence under the session's shared folder, next
to a fingerprint of its training rows (row count and an order-free hash sum).
A later request with the same key and fingerprint loads the saved model instead
of refitting; any change to the data or the settings gives a new fit.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import threading
from collections import OrderedDict

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.session import work_path
from quintal.sources.tables import read_text, write_text


def fingerprint(df: DataFrame) -> dict:
    """Row count and the sum of 64-bit row hashes: equal for equal multisets."""
    cols = [F.col(c) for c in df.columns]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h"),
    ).first()
    return {"rows": int(row["n"]), "hash": str(row["h"])}


# Version of the stored pipelines; raise it when a stage changes what it computes,
# so fits stored by an older version are not reused.
FIT_FORMAT = 7

# Fitted models already loaded in this process, by store digest (most recent last).
_LOADED: "OrderedDict[str, PipelineModel]" = OrderedDict()
_LOADED_LIMIT = 64

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock(name: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(name, threading.Lock())


def key_digest(key: dict) -> str:
    return hashlib.sha1(json.dumps(key, sort_keys=True, default=str).encode()).hexdigest()[:16]


def fit_cached(spark: SparkSession, key: dict, pipeline: Pipeline, train: DataFrame, store: str = "fits") -> PipelineModel:
    """Load the stored fit of these settings on these training rows, else fit and
    store it.  The store is addressed by the settings and the rows' fingerprint,
    so any job asking for the same model on the same rows reuses one fit, and
    concurrent requests for it fit once."""
    fp = fingerprint(train)
    digest = key_digest({"format": FIT_FORMAT, "settings": key, "rows": fp})
    with _lock(digest):
        if digest in _LOADED:
            _LOADED.move_to_end(digest)
            return _LOADED[digest]
        model = _fit_cached(spark, digest, fp, pipeline, train, store)
        _LOADED[digest] = model
        while len(_LOADED) > _LOADED_LIMIT:
            _LOADED.popitem(last=False)
        return model


def _fit_cached(spark: SparkSession, digest: str, fp: dict, pipeline: Pipeline, train: DataFrame, store: str) -> PipelineModel:
    base = work_path(spark, store, digest)
    stored = read_text(spark, posixpath.join(base, "fingerprint"))
    if stored is not None and json.loads(stored) == fp:
        try:
            return PipelineModel.load(posixpath.join(base, "model"))
        except Exception:
            pass
    model = pipeline.fit(train)
    model.write().overwrite().save(posixpath.join(base, "model"))
    write_text(spark, posixpath.join(base, "fingerprint"), json.dumps(fp))
    return model
