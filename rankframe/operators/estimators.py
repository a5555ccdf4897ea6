"""Spark ML wrappers: a max-abs scaler and the listwise ranker.

Both follow the ``Estimator`` / ``Model`` protocol, so they compose in a
``Pipeline`` and persist with ``save`` / ``load``. The ranker's model keeps the
scale statistics it was trained with, so scoring new data never refits them.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from rankframe.functions.vectors import scaled_vector
from rankframe.operators.features import fit_max_abs
from rankframe.operators.listwise import QueryLayout, listwise_train
from rankframe.operators.scoring import model_inputs
from rankframe.functions.vectors import dot_literal


class _ScaleParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "array<double> feature column",
                        typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "scaled output column",
                      typeConverter=TypeConverters.toString)
    maxAbs = Param(Params._dummy(), "maxAbs", "max absolute value per feature",
                   typeConverter=TypeConverters.toListFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", outputCol="scaled")


class MaxAbsScaling(Estimator, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the max absolute value of every feature; the model divides by it."""

    @keyword_only
    def __init__(self, featuresCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MaxAbsScalingModel":
        stats = fit_max_abs(dataset, self.getOrDefault(self.featuresCol))
        model = MaxAbsScalingModel(featuresCol=self.getOrDefault(self.featuresCol),
                                   outputCol=self.getOrDefault(self.outputCol))
        return model._set(maxAbs=stats)


class MaxAbsScalingModel(Model, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, featuresCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.featuresCol)
        return dataset.withColumn(self.getOrDefault(self.outputCol),
                                  scaled_vector(col, self.getOrDefault(self.maxAbs)))


class _ListNetParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "raw feature column",
                        typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "relevance label column",
                     typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "score column",
                          typeConverter=TypeConverters.toString)
    iterations = Param(Params._dummy(), "iterations", "gradient steps",
                       typeConverter=TypeConverters.toInt)
    step = Param(Params._dummy(), "step", "step size", typeConverter=TypeConverters.toFloat)
    weights = Param(Params._dummy(), "weights", "bias first", typeConverter=TypeConverters.toListFloat)
    maxAbs = Param(Params._dummy(), "maxAbs", "training scale statistics",
                   typeConverter=TypeConverters.toListFloat)
    losses = Param(Params._dummy(), "losses", "loss before each step",
                   typeConverter=TypeConverters.toListFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="score",
                         iterations=10, step=1e-4)


class ListNet(Estimator, _ListNetParams, DefaultParamsReadable, DefaultParamsWritable):
    """Linear top-one ListNet trained by full-batch gradient descent.

    Input rows need ``qid`` and ``doc_id`` besides the feature and label
    columns; features are max-abs scaled on the training rows.
    """

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "score", iterations: int = 10, step: float = 1e-4):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ListNetModel":
        docs = dataset.select("qid", "doc_id",
                              dataset[self.getOrDefault(self.labelCol)].alias("label"),
                              dataset[self.getOrDefault(self.featuresCol)].alias("features"))
        stats = fit_max_abs(docs)
        layout = QueryLayout(docs, stats)
        try:
            run = listwise_train(layout, self.getOrDefault(self.iterations),
                                 self.getOrDefault(self.step))
        finally:
            layout.release()
        model = ListNetModel(featuresCol=self.getOrDefault(self.featuresCol),
                             predictionCol=self.getOrDefault(self.predictionCol))
        final = run.final if run.weights else [0.0] * (len(stats) + 1)
        return model._set(weights=final, maxAbs=stats, losses=run.losses)


class ListNetModel(Model, _ListNetParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, featuresCol: str = "features", predictionCol: str = "score"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x = model_inputs(dataset, self.getOrDefault(self.maxAbs),
                         self.getOrDefault(self.featuresCol), "_x")
        return x.withColumn(self.getOrDefault(self.predictionCol),
                            dot_literal("_x", self.getOrDefault(self.weights))).drop("_x")
