"""End-to-end jobs: training, evaluation, pointwise ranking and exports.

Each job takes DataFrames of input rows and, where it writes, an output
folder. Only data the size of the feature width (scale statistics, weights,
gradients) reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe import FEATURE_WIDTH
from rankframe.operators.features import fit_max_abs, stats_frame
from rankframe.operators.listwise import QueryLayout, TrainingRun, listwise_train
from rankframe.operators.metrics import graded_ndcg, mean_ndcg, positional_ndcg
from rankframe.operators.ranking import DEFAULT_MAX_GROUP_ROWS, rank_within_groups
from rankframe.operators.pointwise import rank_candidates, score_candidates
from rankframe.operators.scoring import linear_score
from rankframe.sources.candidates import candidates_read
from rankframe.sources.exports import candidate_lines, metrics_export, training_lines, write_lines
from rankframe.sources.judgments import current_judgments, judgments_quarantine, split_documents
from rankframe.sources.letor import letor_read
from rankframe.sources.models import model_save
from rankframe.sources.rankings import distinct_ranking_lines, rankings_export, rankings_read
from rankframe.session import child_names, materialize


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Jobs return what they wrote, so a result that is both saved and returned
    is computed once.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def judged_file(lines: DataFrame, file: str | None, width: int | None = FEATURE_WIDTH) -> DataFrame:
    """Documents of one judged text file (all files when ``file`` is None).

    Vectors have ``width`` features whichever of them the file names; with None, as
    many as it names.

    The parsed documents are written once to the shared scratch folder, since
    every job passes over them several times.
    """
    chosen = lines if file is None else lines.where(F.col("file") == F.lit(file))
    return materialize(letor_read(chosen, width), "judged-docs")


def weights_table(spark: SparkSession, weights: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(k, float(w) + 0.0) for k, w in enumerate(weights)],
                                 "feature_idx int, weight double")


def train_listwise(docs: DataFrame, iterations: int = 10, step: float = 1e-4,
                   max_abs: Sequence[float] | None = None) -> tuple[TrainingRun, list[float]]:
    """Fit the scale on ``docs`` and run listwise gradient descent from zero.

    ``docs`` is written once first: the scale fit and the layout each pass
    over it, and it is usually the result of a deduplicating shuffle.
    """
    docs = materialize(docs.select("qid", "doc_id", "label", "features"), "train-docs")
    stats = list(max_abs) if max_abs is not None else fit_max_abs(docs)
    layout = QueryLayout(docs.select("qid", "doc_id", "label", "features"), stats)
    try:
        run = listwise_train(layout, iterations, step)
    finally:
        layout.release()
    return run, stats


# ----- listwise jobs over judged text --------------------------------------

def train_job(lines: DataFrame, out_dir: str, iterations: int = 10, step: float = 1e-4,
              file: str = "train.txt", name: str = "listwise",
              width: int | None = FEATURE_WIDTH) -> DataFrame:
    """Judged text lines -> model text and scale table.

    The model is written to ``<out_dir>/models/<name>/`` as one weight per
    line, bias first; the scale statistics to ``<out_dir>/scale``.
    """
    spark = lines.sparkSession
    docs = judged_file(lines, file, width)
    run, stats = train_listwise(docs, iterations, step)
    final = run.final if run.weights else [0.0] * (len(stats) + 1)
    model_save(final, os.path.join(out_dir, "models", name), spark)
    stats_frame(spark, stats).write.mode("overwrite").parquet(os.path.join(out_dir, "scale"))
    return weights_table(spark, final)


def evaluate_job(lines: DataFrame, weights: Sequence[float], out_dir: str | None = None,
                 file: str = "test.txt", k: int = 5, width: int | None = FEATURE_WIDTH) -> DataFrame:
    """Mean positional NDCG@k of one model on judged text lines (scale refitted).

    Without any lines of the file there are 0 queries and the mean is null.
    """
    spark = lines.sparkSession
    docs = judged_file(lines, file, width)
    stats = fit_max_abs(docs, width=width)
    scores = linear_score(docs, {"model": list(weights)}, stats)
    per_query = positional_ndcg(scores, docs, k)
    if out_dir is None:
        return mean_ndcg(per_query)
    metrics_export(per_query, os.path.join(out_dir, "per_query"))
    per_query = spark.read.parquet(os.path.join(out_dir, "per_query", "table"))
    metrics_export(mean_ndcg(per_query), os.path.join(out_dir, "mean_ndcg"), "mean_ndcg")
    return spark.read.parquet(os.path.join(out_dir, "mean_ndcg", "table"))


# ----- pointwise ranking of candidate lines -------------------------------

def pointwise_job(candidate_lines_df: DataFrame, models: Mapping[str, Sequence[float]],
                  out_dir: str | None = None, width: int = FEATURE_WIDTH,
                  max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Candidates -> ``qid, model, rank, doc_id`` per named model, best first, and ranking text."""
    candidates = candidates_read(candidate_lines_df.dropDuplicates(["value"]))
    ranked = rank_candidates(score_candidates(candidates, models, width), max_group_rows)
    if out_dir is not None:
        ranked = write_table(ranked, os.path.join(out_dir, "ranked"))
        rankings_export(ranked, os.path.join(out_dir, "rankings"))
    return ranked


# ----- grading external ranking lists -------------------------------------

def ranking_entries(ranking_lines_df: DataFrame) -> DataFrame:
    """``line_id, qid, model, rank, doc_id`` per list entry."""
    lists = rankings_read(distinct_ranking_lines(ranking_lines_df))
    return lists.select("line_id", "qid", "model", F.posexplode("doc_ids").alias("_pos", "doc_id")) \
        .withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos")


def join_judgments(ranking_lines_df: DataFrame, judged: DataFrame) -> DataFrame:
    """``qid, model, rank, doc_id, label`` for each entry of lists whose qid is judged."""
    entries = ranking_entries(ranking_lines_df)
    qids = judged.select("qid").distinct()
    return (entries.join(qids, "qid", "left_semi")
            .join(judged.select("qid", "doc_id", "label"), ["qid", "doc_id"], "left")
            .select("qid", "model", "rank", "doc_id", "label"))


def _graded_lists(ranking_lines_df: DataFrame, judged: DataFrame, k: int, metric: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Per list: ``line_id, qid, model, ndcg``; plus the lists left out for repeats."""
    lists = rankings_read(distinct_ranking_lines(ranking_lines_df))
    lists = lists.join(judged.select("qid").distinct(), "qid", "left_semi")
    repeats = F.size(F.array_distinct("doc_ids")) < F.size("doc_ids")
    repeated = lists.where(repeats).select("line_id", "qid", "model").distinct()
    # Ranks beyond k add nothing, so only the first k ids meet the judgments.
    entries = (lists.where(~repeats)
               .select("line_id", "qid", "model", F.posexplode_outer(F.slice("doc_ids", 1, k)).alias("_pos", "doc_id"))
               .withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos"))
    sizes = judged.groupBy("qid").agg(F.count(F.lit(1)).alias("n_docs"))
    if metric == "positional":
        ideal = rank_within_groups(judged.select("qid", "doc_id", "label"), ["qid"],
                                   [F.col("label").desc(), F.col("doc_id").asc()], "ideal")
        gains = (entries.join(ideal.select("qid", "doc_id", "ideal"), ["qid", "doc_id"], "left")
                 .join(sizes, "qid"))
        gain = F.coalesce((F.col("n_docs") - F.col("ideal") + F.lit(1)).cast("double"), F.lit(0.0))
        term = gain / F.greatest(F.lit(1.0), F.log2(F.col("rank").cast("double")))
        per = gains.groupBy("line_id", "qid", "model").agg(
            F.first("n_docs").alias("n_docs"),
            F.sum(F.when(F.col("rank") <= F.lit(k), term).otherwise(F.lit(0.0))).alias("dcg"))
        from rankframe.operators.metrics import positional_idcg
        per = per.withColumn("idcg", positional_idcg(F.col("n_docs"), k))
    else:
        labelled = entries.join(judged.select("qid", "doc_id", "label"), ["qid", "doc_id"], "left")
        gain = F.coalesce(F.pow(F.lit(2.0), F.col("label").cast("double")) - F.lit(1.0), F.lit(0.0))
        term = gain / F.log2(F.col("rank").cast("double") + F.lit(1.0))
        per = labelled.groupBy("line_id", "qid", "model").agg(
            F.sum(F.when(F.col("rank") <= F.lit(k), term).otherwise(F.lit(0.0))).alias("dcg"))
        from rankframe.operators.metrics import graded_discount, graded_gain
        from rankframe.operators.ranking import top_k_per_group
        top = top_k_per_group(judged.select("qid", "doc_id", "label"), ["qid"],
                              [F.col("label").desc(), F.col("doc_id").asc()], k, "rank")
        idcg = top.groupBy("qid").agg(
            F.sum(graded_gain(F.col("label")) / graded_discount(F.col("rank"))).alias("idcg"))
        per = per.join(idcg, "qid")
    ndcg = F.when(F.col("idcg") > 0, F.coalesce(F.col("dcg"), F.lit(0.0)) / F.col("idcg")) \
        .otherwise(F.lit(0.0))
    return per.select("line_id", "qid", "model", ndcg.alias("ndcg")), repeated


def pointwise_evaluate_job(judged_lines_df: DataFrame, ranking_lines_df: DataFrame,
                           out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Mean positional NDCG@k per list name of external rankings against judged test lines.

    Gains come from the best-first ideal order (``n - ideal + 1``); ids the
    query lacks gain 0; lists that repeat an id are left out and reported.
    """
    judged = judged_file(judged_lines_df, "test.txt")
    per_list, repeated = _graded_lists(ranking_lines_df, judged, k, "positional")
    result = per_list.groupBy("model").agg(F.count(F.lit(1)).alias("n_queries"),
                                           F.avg("ndcg").alias("mean_ndcg"))
    if out_dir is not None:
        repeated.write.mode("overwrite").parquet(os.path.join(out_dir, "left_out_repeated"))
        (result.orderBy("model")
         .select(F.concat_ws("\t", "model", F.col("n_queries").cast("string"),
                             F.col("mean_ndcg").cast("string")).alias("value"))
         .coalesce(1).write.mode("overwrite").text(os.path.join(out_dir, "mean_ndcg")))
    return result


def pointwise_evaluate_graded(judged_lines_df: DataFrame, ranking_lines_df: DataFrame,
                              k: int = 5) -> DataFrame:
    """Mean graded NDCG@k per list name of external rankings against judged test lines."""
    judged = judged_file(judged_lines_df, "test.txt")
    per_list, _ = _graded_lists(ranking_lines_df, judged, k, "graded")
    return per_list.groupBy("model").agg(F.count(F.lit(1)).alias("n_queries"),
                                         F.avg("ndcg").alias("mean_ndcg"))


def rankings_coverage(ranking_lines_df: DataFrame, judged: DataFrame) -> DataFrame:
    """Per list name: lists, unknown qids, and empty, repeating, unjudged, incomplete lists."""
    lists = rankings_read(distinct_ranking_lines(ranking_lines_df))
    sizes = judged.groupBy("qid").agg(F.count(F.lit(1)).alias("_judged"))
    known = lists.join(sizes, "qid", "left")
    entries = (known.where(F.col("_judged").isNotNull())
               .select("line_id", "qid", "model", F.explode(F.array_distinct("doc_ids")).alias("doc_id"))
               .join(judged.select("qid", "doc_id", F.lit(True).alias("_j")), ["qid", "doc_id"], "left")
               .groupBy("line_id", "model")
               .agg(F.sum(F.col("_j").isNull().cast("long")).alias("_unjudged"),
                    F.sum(F.col("_j").isNotNull().cast("long")).alias("_covered")))
    per = known.join(entries, ["line_id", "model"], "left")
    is_known = F.col("_judged").isNotNull()
    return per.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.sum((~is_known).cast("long")).alias("n_unknown_qid"),
        F.sum((is_known & (F.size("doc_ids") == 0)).cast("long")).alias("n_empty"),
        F.sum((is_known & (F.size(F.array_distinct("doc_ids")) < F.size("doc_ids"))).cast("long"))
        .alias("n_repeats"),
        F.sum((is_known & (F.coalesce(F.col("_unjudged"), F.lit(0)) > 0)).cast("long"))
        .alias("n_unjudged"),
        F.sum((is_known & (F.coalesce(F.col("_covered"), F.lit(0)) < F.col("_judged"))).cast("long"))
        .alias("n_incomplete"))


# ----- exports ------------------------------------------------------------

def export_job(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Training lines from train.txt and candidate lines from test.txt, each scaled on its own."""
    training = training_lines(judged_file(lines, "train.txt"))
    candidates = candidate_lines(judged_file(lines, "test.txt"))
    if out_dir is not None:
        training = write_table(training, os.path.join(out_dir, "training-table"))
        candidates = write_table(candidates, os.path.join(out_dir, "candidates-table"))
        write_lines(training, os.path.join(out_dir, "training"))
        write_lines(candidates, os.path.join(out_dir, "candidates"))
    return (training.select(F.lit("training").alias("kind"), "qid", "doc_id", "line")
            .unionByName(candidates.select(F.lit("candidates").alias("kind"), "qid", "doc_id", "line")))


# ----- jobs over the judgments table --------------------------------------

def train_from_table(judgments: DataFrame, out_dir: str | None = None, iterations: int = 10,
                     step: float = 1e-4, split: str = "train") -> DataFrame:
    """Listwise model from the current valid judgments of one split."""
    spark = judgments.sparkSession
    docs = split_documents(current_judgments(judgments), split)
    run, stats = train_listwise(docs, iterations, step)
    final = run.final if run.weights else [0.0] * (len(stats) + 1)
    result = weights_table(spark, final)
    if out_dir is not None:
        judgments_quarantine(judgments).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine"))
        result = write_table(result, os.path.join(out_dir, "weights"))
        stats_frame(spark, stats).write.mode("overwrite").parquet(os.path.join(out_dir, "scale"))
    return result


def _recorded_iterations(spark: SparkSession, state_dir: str, width: int) -> dict[int, list[float]]:
    records = [n for n in child_names(spark, state_dir) if n.startswith("iteration=")]
    records = [f"{state_dir}/{n}" for n in records if "_SUCCESS" in child_names(spark, f"{state_dir}/{n}")]
    if not records:
        return {}
    rows = spark.read.option("basePath", state_dir).parquet(*records).collect()
    by_iter: dict[int, dict[int, float]] = {}
    for r in rows:
        by_iter.setdefault(int(r["iteration"]), {})[int(r["feature_idx"])] = float(r["weight"])
    return {t: [ws[k] for k in range(width)] for t, ws in by_iter.items()
            if len(ws) == width and all(k in ws for k in range(width))}


def train_resume(judgments: DataFrame, state_dir: str, iterations: int = 10, step: float = 1e-4,
                 split: str = "train") -> DataFrame:
    """Listwise training that records each finished iteration and resumes from the last one.

    Weights after iteration t are written to ``<state_dir>/iteration=t``; a run
    started again with the same arguments continues from the largest complete
    record and ends with the weights of an uninterrupted run.
    """
    spark = judgments.sparkSession
    docs = materialize(split_documents(current_judgments(judgments), split)
                       .select("qid", "doc_id", "label", "features"), "train-docs")
    stats = fit_max_abs(docs)
    width = len(stats) + 1
    done = _recorded_iterations(spark, state_dir, width)
    done = {t: w for t, w in done.items() if t <= iterations}
    # Only a gap-free prefix of records can be continued.
    last = 0
    while last + 1 in done:
        last += 1
    start = done[last] if last else [0.0] * width

    def record(t: int, w: list[float]) -> None:
        (spark.createDataFrame([(k, float(x)) for k, x in enumerate(w)], "feature_idx int, weight double")
         .coalesce(1).write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/iteration={t}"))

    final = start
    if last < iterations:
        layout = QueryLayout(docs.select("qid", "doc_id", "label", "features"), stats)
        try:
            run = listwise_train(layout, iterations, step, start=start, first_iteration=last + 1,
                                 on_iteration=record)
        finally:
            layout.release()
        final = run.final
    return spark.createDataFrame([(k, float(w) + 0.0, int(iterations)) for k, w in enumerate(final)],
                                 "feature_idx int, weight double, iteration int")


def score_and_grade(docs: DataFrame, models: Mapping[str, Sequence[float]] | DataFrame,
                    stats: Sequence[float], k: int = 5) -> DataFrame:
    """``qid, model, n_docs, ndcg_positional, ndcg_graded`` of every model."""
    scores = linear_score(docs, models, stats, keep=["label"])
    pos = positional_ndcg(scores, docs, k).select("qid", "model", "n_docs",
                                                  F.col("ndcg").alias("ndcg_positional"))
    gra = graded_ndcg(scores, docs, k).select("qid", "model", F.col("ndcg").alias("ndcg_graded"))
    return pos.join(gra, ["qid", "model"])


def evaluate_from_table(judgments: DataFrame, models: Mapping[str, Sequence[float]] | DataFrame,
                        out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Per-query positional and graded NDCG@k of every model on the current test judgments."""
    docs = materialize(split_documents(current_judgments(judgments), "test"), "test-docs")
    per_query = score_and_grade(docs, models, fit_max_abs(docs, width=FEATURE_WIDTH), k)
    if out_dir is not None:
        per_query = write_table(per_query, os.path.join(out_dir, "per_query"))
        (per_query.groupBy("model").agg(F.count(F.lit(1)).alias("n_queries"),
                                        F.avg("ndcg_positional").alias("mean_positional"),
                                        F.avg("ndcg_graded").alias("mean_graded"))
         .write.mode("overwrite").parquet(os.path.join(out_dir, "per_model")))
    return per_query


def evaluate_with_train_scale(judgments: DataFrame, models: Mapping[str, Sequence[float]] | DataFrame,
                              out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Models evaluated on test judgments scaled with the training split's statistics."""
    spark = judgments.sparkSession
    current = materialize(current_judgments(judgments), "current")
    stats = fit_max_abs(split_documents(current, "train"), width=FEATURE_WIDTH)
    per_query = score_and_grade(split_documents(current, "test"), models, stats, k)
    result = per_query.groupBy("model").agg(F.count(F.lit(1)).alias("n_queries"),
                                            F.avg("ndcg_positional").alias("mean_positional"),
                                            F.avg("ndcg_graded").alias("mean_graded"))
    if out_dir is not None:
        stats_frame(spark, stats).write.mode("overwrite").parquet(os.path.join(out_dir, "scale"))
        result = write_table(result, os.path.join(out_dir, "metrics"))
    return result


def step_size_sweep(judgments: DataFrame, steps: Sequence[float] = (1e-6, 1e-5, 1e-4),
                    iterations: int = 10, k: int = 5) -> DataFrame:
    """Train with each step on 'train', report final loss and NDCG@k on 'vali'."""
    spark = judgments.sparkSession
    current = materialize(current_judgments(judgments), "current")
    train = split_documents(current, "train").select("qid", "doc_id", "label", "features")
    vali = split_documents(current, "vali")
    stats = fit_max_abs(train)
    vali_stats = fit_max_abs(vali, width=len(stats))
    layout = QueryLayout(train, stats)
    finals = {}
    try:
        for step in steps:
            run = listwise_train(layout, iterations, step)
            final = run.final if run.weights else [0.0] * layout.width
            finals[step] = (final, layout.loss_and_gradient(final)[0])
    finally:
        layout.release()
    models = {f"step={s!r}": w for s, (w, _) in finals.items()}
    per_query = score_and_grade(vali, models, vali_stats, k)
    means = {r["model"]: r for r in per_query.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ndcg_positional").alias("p"),
        F.avg("ndcg_graded").alias("g")).collect()}
    rows = []
    for s, (_, loss) in finals.items():
        m = means.get(f"step={s!r}")
        rows.append((float(s), float(loss), None if m is None else float(m["p"]),
                     None if m is None else float(m["g"]), 0 if m is None else int(m["n"])))
    return spark.createDataFrame(rows, "step double, final_loss double, mean_positional double, "
                                       "mean_graded double, n_queries long")

