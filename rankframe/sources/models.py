"""Linear model weights: the model text files and their table form.

A saved model is a folder of part files holding one weight per line, the bias
first, then features 1..d. Lines carry no index, so the order is the file name
order and then the line order. The table form is
``model string, feature_idx int, weight double`` with feature_idx 0 the bias.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_NAME_PATTERN = r"(?:^|/)models/(.+?)/part-"
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def model_load(model_files: DataFrame) -> DataFrame:
    """Weights from rows ``path, line_no, value`` of model text files.

    The model name is the path segment between ``models/`` and ``/part-``.
    Blank lines are skipped; a value that is not a number fails the job.
    """
    lines = (model_files.dropDuplicates(["path", "line_no"])
             .select(F.regexp_extract("path", _NAME_PATTERN, 1).alias("model"), "path", "line_no",
                     F.regexp_replace("value", r"^\s+|\s+$", "").alias("value"))
             .where(F.col("value") != F.lit("")))
    w = Window.partitionBy("model").orderBy("path", "line_no")
    # Checked explicitly, so a bad value fails the job whatever the ANSI setting.
    checked = F.when(F.col("value").rlike(_NUMBER), F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("model weight is not a number: "), F.col("value"))))
    return lines.select("model",
                        (F.row_number().over(w) - 1).cast("int").alias("feature_idx"),
                        (checked.cast("double") + F.lit(0.0)).alias("weight"))


def read_model_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ``path, line_no, value`` from model folders ``<folder>/models/<name>/part-*``.

    Each part file is read whole (a model file holds one line per feature) and
    split into numbered lines, so line order never depends on file splits.
    """
    files = (spark.read.text(f"{folder.rstrip('/')}/models/*/part-*", wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), "value"))
    return (files.select("path", F.posexplode(F.split("value", "\n")).alias("_pos", "value"))
            .select("path", (F.col("_pos") + 1).cast("int").alias("line_no"), "value"))


def model_save(weights: Sequence[float] | DataFrame, path: str, spark: SparkSession | None = None,
               model: str | None = None) -> None:
    """Write one model as text, one weight per line, bias first, in one part file."""
    if not isinstance(weights, DataFrame):
        weights = weights_frame(spark, {model or "model": list(weights)})
    elif model is not None and "model" in weights.columns:
        weights = weights.where(F.col("model") == F.lit(model))
    (weights.repartition(1).sortWithinPartitions("feature_idx")
     .select(F.col("weight").cast("string").alias("value"))
     .write.mode("overwrite").text(path))


def weights_frame(spark: SparkSession, models: Mapping[str, Sequence[float]]) -> DataFrame:
    """The table form of literal weights."""
    rows = [(name, k, float(w)) for name, ws in models.items() for k, w in enumerate(ws)]
    return spark.createDataFrame(rows, "model string, feature_idx int, weight double")


def collect_models(weights: DataFrame, names: Sequence[str] | None = None,
                   width: int | None = None) -> dict[str, list[float]]:
    """Bring model weights to the driver as lists, bias first, by model name.

    There is one weight per feature and model, so this is for a few models; ``linear_score`` takes the table itself
    for any number. With ``width`` every model must have exactly that many weights.
    """
    if names is not None:
        weights = weights.where(F.col("model").isin(*names))
    out: dict[str, list[float]] = {}
    for r in weights.orderBy("model", "feature_idx").collect():
        out.setdefault(r["model"], []).append(float(r["weight"]))
    if names is not None:
        missing = [m for m in names if m not in out]
        if missing:
            raise ValueError(f"models not found: {missing}")
        out = {m: out[m] for m in names}
    if width is not None:
        for m, ws in out.items():
            if len(ws) != width:
                raise ValueError(f"model {m!r} has {len(ws)} weights; the features need {width}")
    return out
