"""Models whose fitted parts stay in a table: trees or ensembles of trees, one row for each.

The parts grow with the training rows, so they never pass through the driver.  Fitting tasks write
them to a folder of their own; scoring tasks read them one after another for some hundred thousand
rows at a time.  A prediction is the mean over all parts, weighted by the rows each was fitted on.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.session import fresh_path, open_folder

FEWEST_SHARDS = 4
ROWS_PER_PASS = 200_000
PARTS = "parts"


def shard_count(rows: int, rows_per_shard: int) -> int:
    """Shards for that many training rows; small tables get several too, so that one method serves all sizes."""
    return max(FEWEST_SHARDS, -(-rows // rows_per_shard))


def stored_parts(fitted: DataFrame) -> str:
    """Write fitted parts to a new folder and return it."""
    folder = fresh_path(fitted.sparkSession, "trees")
    fitted.write.parquet(posixpath.join(folder, PARTS))
    return folder


def read_parts(folder: str) -> Iterator[dict]:
    """The fitted parts in ``folder``, a few in memory at a time."""
    files, root = open_folder(posixpath.join(folder, PARTS))
    for info in sorted(files.get_file_info(fs.FileSelector(root)), key=lambda info: info.path):
        if info.base_name.endswith(".parquet"):
            with files.open_input_file(info.path) as source:
                for batch in pq.ParquetFile(source).iter_batches(batch_size=8):
                    yield from batch.to_pylist()


class TreeParams(HasInputCols, HasLabelCol, HasPredictionCol):
    numericCols = Param(Params._dummy(), "numericCols", "number columns; inputCols holds category indices",
                        TypeConverters.toListString)


class TreeTableModel(Model, TreeParams, MLWritable, MLReadable):
    """Predicts with the parts in ``folder``; subclasses say what one part makes of some rows."""

    def __init__(self, folder: str | None = None):
        super().__init__()
        self._setDefault(predictionCol="prediction")
        self.folder = folder

    def part_values(self):
        """A function of a part and the input columns, which gives the part's value for every row."""
        raise NotImplementedError

    def parts(self) -> DataFrame:
        return SparkSession.getActiveSession().read.parquet(posixpath.join(self.folder, PARTS))

    def _transform(self, df: DataFrame) -> DataFrame:
        folder, values = self.folder, self.part_values()

        def score(batches: list[tuple[pd.Series, ...]]) -> pd.Series:
            columns = [np.concatenate([b[k].to_numpy(dtype=float) for b in batches]) for k in range(len(batches[0]))]
            total, out = 0, np.zeros(len(columns[0]))
            for part in read_parts(folder):
                total += part["rows"]
                out += part["rows"] * values(part, columns)
            return pd.Series(out / total if total else np.full(len(out), np.nan))

        @F.pandas_udf("double")
        def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            waiting, rows = [], 0
            for batch in batches:
                waiting.append(batch)
                rows += len(batch[0])
                if rows >= ROWS_PER_PASS:
                    yield score(waiting)
                    waiting, rows = [], 0
            if waiting:
                yield score(waiting)

        numbers = [F.col(c).cast("double") for c in self.getOrDefault(self.numericCols)]
        return df.withColumn(self.getPredictionCol(), predict(*self.getInputCols(), *numbers))

    def write(self) -> "TreeTableWriter":
        return TreeTableWriter(self)

    @classmethod
    def read(cls) -> "TreeTableReader":
        return TreeTableReader(cls)


class TreeTableWriter(DefaultParamsWriter):
    """Params as usual, and a copy of the parts beside them."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.parts().write.parquet(posixpath.join(path, PARTS))


class TreeTableReader(DefaultParamsReader):
    def load(self, path: str) -> TreeTableModel:
        model = super().load(path)
        model.folder = path
        return model
