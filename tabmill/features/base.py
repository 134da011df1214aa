"""Base classes and helpers for feature stages."""

import json
import time

from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)

from tabmill.sources.tables import literal_table


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value is saved as JSON."""
    return Param(Params._dummy(), name, doc)


class StageWriter(DefaultParamsWriter):
    """Writes the standard single-line ``pyspark.ml`` metadata without launching a Python task per core."""

    def saveImpl(self, path: str) -> None:
        stage = self.instance
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": {
                stage_param.name: value
                for stage_param, value in stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        literal_table(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        ).write.text(f"{path}/metadata")


class ColumnStage(
    HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Base stage configured by keyword arguments. Overwrites ``inputCols`` unless ``outputCols`` is set."""

    defaults: dict[str, object] = {}

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def write(self) -> StageWriter:
        return StageWriter(self)

    def output_names(self) -> list[str]:
        """Return the output column names."""
        return (
            self.getOutputCols()
            if self.isDefined(self.outputCols)
            else self.getInputCols()
        )

    def column_params(self) -> dict[str, list[str]]:
        """Return the column params that an estimator passes to its model."""
        return {"inputCols": self.getInputCols(), "outputCols": self.output_names()}
