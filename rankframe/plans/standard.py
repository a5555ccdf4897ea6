"""Every job run with its default parameters over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
(``<tables_dir>/<name>.parquet``) and returns the job's result as a DataFrame.
Jobs that write (models, text exports, metric tables, stream sinks) write
into a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe import FEATURE_WIDTH, SPLITS
from rankframe.operators import features as feat
from rankframe.operators import metrics as met
from rankframe.operators import queries as qry
from rankframe.operators.listwise import QueryLayout
from rankframe.operators.listwise import listwise_train as run_listwise
from rankframe.operators.pairwise import pairwise_train as fit_pairs
from rankframe.operators.pointwise import (best_model_lists, pointwise_rank as rank_pointwise,
                                           pointwise_train_linear as fit_linear,
                                           pointwise_train_logistic as fit_logistic,
                                           rank_by_probability)
from rankframe.operators.ranking import (direction_order, ideal_ranking as rank_ideal,
                                         rank_by_score as rank_scores, top_k_per_group)
from rankframe.operators.retrieval import retrieve_candidates as retrieve, retrieved_lines
from rankframe.operators.scoring import label_softmax as softmax_labels
from rankframe.operators.scoring import linear_score as score_linear
from rankframe.operators.scoring import score_softmax as softmax_scores
from rankframe.operators.significance import model_significance as compare_signs
from rankframe.operators.tuning import tune_for_ndcg as tune_weights
from rankframe.plans import experiments, jobs
from rankframe.session import materialize, read_table, scratch_path
from rankframe.sources import candidates as cand
from rankframe.sources import judgments as jdg
from rankframe.sources.current_table import merge_judgments, read_current, write_current
from rankframe.sources.exports import candidate_lines, letor_lines, printed_features, training_lines, write_lines
from rankframe.sources.letor import judged_lines_profile as profile_lines
from rankframe.sources.letor import letor_read as read_letor
from rankframe.sources.models import collect_models, model_load as load_models, model_save
from rankframe.sources.rankings import fuse_rankings as fuse_lists, rankings_export
from rankframe.sources.rankings import rankings_read as read_rankings
from rankframe.streaming import judgments as stream

DEFAULT_AS_OF = "2026-06-01T00:00:00Z"
LISTWISE_MODEL = "listwise-a"
POINTWISE_MODELS = ("lir", "lr")


# ----- shared inputs ---------------------------------------------------------

def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jdg.current_judgments(read_table(spark, tables_dir, "judgments"))


def _split(spark: SparkSession, tables_dir: str, split: str | None) -> DataFrame:
    return jdg.split_documents(_current(spark, tables_dir), split)


def _models(spark: SparkSession, tables_dir: str, names=None) -> dict[str, list[float]]:
    return collect_models(load_models(read_table(spark, tables_dir, "model_files")), names,
                          width=FEATURE_WIDTH + 1)


def _all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weights of every saved model, as a table."""
    return load_models(read_table(spark, tables_dir, "model_files"))


def _scale(docs: DataFrame) -> list[float]:
    """The largest absolute values over ``docs``, 0 for each feature where there are no documents."""
    return feat.fit_max_abs(docs, width=FEATURE_WIDTH)


def _judged(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    return jobs.judged_file(read_table(spark, tables_dir, "judged_lines"), file)


def _scores(spark: SparkSession, tables_dir: str, split: str = "test") -> tuple[DataFrame, DataFrame]:
    docs = materialize(_split(spark, tables_dir, split), f"{split}-docs")
    return score_linear(docs, _all_models(spark, tables_dir), _scale(docs), keep=["label"]), docs


# ----- judgments table -------------------------------------------------------

def current_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir)


def current_judgments_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return jdg.current_judgments(read_table(spark, tables_dir, "judgments"), as_of=as_of)


def judgments_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jdg.judgments_quarantine(read_table(spark, tables_dir, "judgments"))


def judgment_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jdg.judgment_conflicts(read_table(spark, tables_dir, "judgments"))


def judgments_merge(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Build the table from rows before the cutoff, then merge the rest in, twice."""
    rows = read_table(spark, tables_dir, "judgments")
    cutoff = F.lit(cutoff).cast("timestamp")
    path = scratch_path(spark, "current-table")
    write_current(jdg.current_judgments(rows.where(F.col("judged_at") < cutoff)), path)
    batch = rows.where(F.col("judged_at") >= cutoff)
    merge_judgments(spark, path, batch)
    merge_judgments(spark, path, batch)
    return read_current(spark, path)


# ----- features ----------------------------------------------------------------

def feature_max_abs(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    return feat.feature_max_abs(_split(spark, tables_dir, split))


def unpivot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.unpivot_features(_current(spark, tables_dir))


def max_abs_scale(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    docs = _split(spark, tables_dir, split)
    return feat.max_abs_scale(docs, _scale(docs)).select("qid", "doc_id", "features")


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.feature_summary(_current(spark, tables_dir))


def feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.feature_quantiles(_current(spark, tables_dir))


def feature_label_correlation(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    return feat.feature_label_correlation(_split(spark, tables_dir, split))


def approx_feature_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.approx_feature_cardinality(_current(spark, tables_dir))


def feature_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.feature_drift_by_month(_current(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """Correlation of every two features, to find redundant ones."""
    return feat.feature_correlations(materialize(_split(spark, tables_dir, split), "correlated"), FEATURE_WIDTH)


# ----- queries and splits ------------------------------------------------------

def query_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qry.query_groups(_current(spark, tables_dir))


def query_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qry.query_profile(_current(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qry.label_distribution(_current(spark, tables_dir))


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qry.split_leakage(_current(spark, tables_dir))


def largest_queries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return qry.largest_queries(_current(spark, tables_dir), n)


def relevance_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which scaled features set each query's relevant documents apart."""
    docs = materialize(_current(spark, tables_dir), "current")
    return qry.relevance_contrast(feat.max_abs_scale(docs))


def approx_distinct_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qry.approx_distinct_docs(_current(spark, tables_dir))


# ----- text sources ------------------------------------------------------------

def letor_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_letor(read_table(spark, tables_dir, "judged_lines"))


def judged_lines_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_lines(read_table(spark, tables_dir, "judged_lines"))


def contradictory_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qry.contradictory_duplicates(_judged(spark, tables_dir))


def training_export(spark: SparkSession, tables_dir: str, file: str = "train.txt") -> DataFrame:
    base = scratch_path(spark, "training-export")
    lines = jobs.write_table(training_lines(_judged(spark, tables_dir, file)), base + "/table")
    write_lines(lines, base + "/text")
    return lines


def candidates_export(spark: SparkSession, tables_dir: str, file: str = "test.txt") -> DataFrame:
    base = scratch_path(spark, "candidates-export")
    lines = jobs.write_table(candidate_lines(_judged(spark, tables_dir, file)), base + "/table")
    write_lines(lines, base + "/text")
    return lines


def export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.export_job(read_table(spark, tables_dir, "judged_lines"),
                           scratch_path(spark, "export"))


def letor_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current judgments as LETOR text, in one folder of part files for each split."""
    base = scratch_path(spark, "letor-export")
    current = materialize(_current(spark, tables_dir), "current")
    lines = jobs.write_table(letor_lines(current), base + "/table")
    for split in SPLITS:
        write_lines(lines.where(F.col("file") == f"{split}.txt"), f"{base}/{split}.txt")
    return lines


def candidates_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cand.candidates_read(read_table(spark, tables_dir, "candidate_lines"))


def candidates_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cand.candidates_quarantine(read_table(spark, tables_dir, "candidate_lines"))


def rankings_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_rankings(read_table(spark, tables_dir, "ranking_lines"))


def model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_models(read_table(spark, tables_dir, "model_files"))


def join_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.join_judgments(read_table(spark, tables_dir, "ranking_lines"),
                               _judged(spark, tables_dir, "test.txt"))


def rankings_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.rankings_coverage(read_table(spark, tables_dir, "ranking_lines"),
                                  _judged(spark, tables_dir, "test.txt"))


def fuse_rankings(spark: SparkSession, tables_dir: str, lists: Sequence[str] = ("LIR", "LR")) -> DataFrame:
    """One consensus ranking per query from the named lists, also written as ranking lines."""
    base = scratch_path(spark, "fused")
    fused = jobs.write_table(fuse_lists(read_table(spark, tables_dir, "ranking_lines"), lists), base + "/table")
    rankings_export(fused.withColumn("model", F.lit("fused")), base + "/text")
    return fused


# ----- listwise jobs -----------------------------------------------------------

def train_job(spark: SparkSession, tables_dir: str, iterations: int = 10, step: float = 1e-4) -> DataFrame:
    return jobs.train_job(read_table(spark, tables_dir, "judged_lines"),
                          scratch_path(spark, "train-job"), iterations, step)


def evaluate_job(spark: SparkSession, tables_dir: str, model: str = LISTWISE_MODEL) -> DataFrame:
    weights = _models(spark, tables_dir, [model])[model]
    return jobs.evaluate_job(read_table(spark, tables_dir, "judged_lines"), weights,
                             scratch_path(spark, "evaluate-job"))


def train_from_table(spark: SparkSession, tables_dir: str, iterations: int = 10, step: float = 1e-4) -> DataFrame:
    return jobs.train_from_table(read_table(spark, tables_dir, "judgments"),
                                 scratch_path(spark, "train-from-table"), iterations, step)


def train_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None, iterations: int = 10,
                 step: float = 1e-4) -> DataFrame:
    """Train with progress kept in ``state_dir``; a later call with the same folder goes on from there."""
    return jobs.train_resume(read_table(spark, tables_dir, "judgments"),
                             state_dir or scratch_path(spark, "train-state"), iterations, step)


def evaluate_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.evaluate_from_table(read_table(spark, tables_dir, "judgments"),
                                    _all_models(spark, tables_dir),
                                    scratch_path(spark, "evaluate-from-table"))


def evaluate_with_train_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.evaluate_with_train_scale(read_table(spark, tables_dir, "judgments"),
                                          _all_models(spark, tables_dir),
                                          scratch_path(spark, "evaluate-train-scale"))


def step_size_sweep(spark: SparkSession, tables_dir: str, steps: Sequence[float] = (1e-6, 1e-5, 1e-4),
                    iterations: int = 10) -> DataFrame:
    return jobs.step_size_sweep(read_table(spark, tables_dir, "judgments"), steps, iterations)


def listwise_vs_pointwise(spark: SparkSession, tables_dir: str, penalty: float = 1e-3) -> DataFrame:
    """Listwise, linear and logistic models trained on the same lines and graded on the test lines."""
    return experiments.listwise_vs_pointwise(read_table(spark, tables_dir, "judged_lines"),
                                             scratch_path(spark, "experiment"), penalty)


def cross_validate(spark: SparkSession, tables_dir: str, folds: int = 5, iterations: int = 10,
                   step: float = 1e-4) -> DataFrame:
    """How far the quality of listwise training depends on the choice of training queries."""
    return experiments.cross_validate(_current(spark, tables_dir), folds, iterations, step)


def blend_models(spark: SparkSession, tables_dir: str, a: str = LISTWISE_MODEL, b: str = "lir") -> DataFrame:
    """Mixes of two saved models graded on the validation queries; the best one is saved."""
    models = _models(spark, tables_dir, list(dict.fromkeys([a, b])))
    return experiments.blend_models(_split(spark, tables_dir, "vali"), models[a], models[b],
                                    scratch_path(spark, "blend"))


def penalty_sweep(spark: SparkSession, tables_dir: str,
                  penalties: Sequence[float] = (1e-4, 1e-3, 1e-2, 1e-1, 1.0)) -> DataFrame:
    """Linear and logistic models of several penalties graded on the validation lines."""
    return experiments.penalty_sweep(read_table(spark, tables_dir, "judged_lines"), penalties)


def compare_feature_scaling(spark: SparkSession, tables_dir: str, iterations: int = 10, step: float = 1e-4) -> DataFrame:
    """The listwise model on features scaled over all documents and within each query."""
    current = materialize(_current(spark, tables_dir), "current")
    return experiments.compare_feature_scaling(jdg.split_documents(current, "train"), jdg.split_documents(current, "test"),
                                               scratch_path(spark, "scaling"), iterations, step)


def select_features(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The few features that a linear model needs most, with its quality after each."""
    current = materialize(_current(spark, tables_dir), "current")
    return experiments.select_features(jdg.split_documents(current, "train"), jdg.split_documents(current, "vali"), k)


def tune_for_ndcg(spark: SparkSession, tables_dir: str, model: str = LISTWISE_MODEL, rounds: int = 5,
                  changes: Sequence[float] = (-0.1, -0.03, -0.01, 0.01, 0.03, 0.1)) -> DataFrame:
    """A saved model tuned weight by weight for NDCG@5 on the training queries, also saved as text."""
    weights = _models(spark, tables_dir, [model])[model]
    current = materialize(_current(spark, tables_dir), "current")
    tuned, history = tune_weights(jdg.split_documents(current, "train"), jdg.split_documents(current, "vali"),
                                  weights, rounds, changes)
    model_save(tuned, scratch_path(spark, "models/tuned"), spark)
    return spark.createDataFrame(
        history, "round int, feature_idx int, change double, mean_train double, mean_vali double")


def pairwise_train(spark: SparkSession, tables_dir: str, penalty: float = 1e-3) -> DataFrame:
    """A linear model trained on pairs of differently judged documents, also saved as text."""
    docs = _train_docs(spark, tables_dir)
    weights = fit_pairs(docs, _scale(docs), penalty)
    model_save(weights, scratch_path(spark, "models/pairwise"), spark)
    return spark.createDataFrame([("pairwise", k, w) for k, w in enumerate(weights)],
                                 "model string, feature_idx int, weight double")


def _train_docs(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    return materialize(_split(spark, tables_dir, split)
                       .select("qid", "doc_id", "label", "features"), "train-docs")


def _train_run(spark: SparkSession, tables_dir: str, split: str, iterations: int, step: float):
    docs = _train_docs(spark, tables_dir, split)
    stats = feat.fit_max_abs(docs)
    layout = QueryLayout(docs, stats)
    try:
        return run_listwise(layout, iterations, step)
    finally:
        layout.release()


def listwise_train(spark: SparkSession, tables_dir: str, split: str = "train", iterations: int = 10,
                   step: float = 1e-4) -> DataFrame:
    run = _train_run(spark, tables_dir, split, iterations, step)
    rows = [(t + 1, k, float(w) + 0.0) for t, ws in enumerate(run.weights) for k, w in enumerate(ws)]
    return spark.createDataFrame(rows, "iteration int, feature_idx int, weight double")


def training_loss_history(spark: SparkSession, tables_dir: str, split: str = "train", iterations: int = 10,
                          step: float = 1e-4) -> DataFrame:
    run = _train_run(spark, tables_dir, split, iterations, step)
    rows = [(t + 1, float(l), float(g)) for t, (l, g) in enumerate(zip(run.losses, run.grad_norms))]
    return spark.createDataFrame(rows, "iteration int, loss double, grad_norm double")


def _listwise_layout(spark: SparkSession, tables_dir: str, split: str, model: str):
    docs = _train_docs(spark, tables_dir, split)
    stats = feat.fit_max_abs(docs)
    weights = _models(spark, tables_dir, [model])[model]
    return QueryLayout(docs, stats), weights


def listwise_loss(spark: SparkSession, tables_dir: str, split: str = "train",
                  model: str = LISTWISE_MODEL) -> DataFrame:
    layout, weights = _listwise_layout(spark, tables_dir, split, model)
    # The per-query table is small: write it so the layout can be released.
    path = scratch_path(spark, "listwise-loss")
    layout.per_query_loss(weights).write.mode("overwrite").parquet(path)
    layout.release()
    return spark.read.parquet(path)


def listwise_gradient(spark: SparkSession, tables_dir: str, split: str = "train",
                      model: str = LISTWISE_MODEL) -> DataFrame:
    layout, weights = _listwise_layout(spark, tables_dir, split, model)
    try:
        _, grad = layout.loss_and_gradient(weights)
    finally:
        layout.release()
    return spark.createDataFrame([(k, float(g)) for k, g in enumerate(grad)],
                                 "feature_idx int, gradient double")


# ----- scoring and ranking -----------------------------------------------------

def linear_score(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _scores(spark, tables_dir, split)[0].select("qid", "doc_id", "model", "score")


def label_softmax(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    return softmax_labels(_split(spark, tables_dir, split))


def score_softmax(spark: SparkSession, tables_dir: str, split: str = "train", model: str = LISTWISE_MODEL) -> DataFrame:
    docs = materialize(_split(spark, tables_dir, split), "softmax-docs")
    weights = _models(spark, tables_dir, [model])[model]
    return softmax_scores(docs, weights, _scale(docs))


def rank_by_score(spark: SparkSession, tables_dir: str, split: str = "test", direction: str = "desc") -> DataFrame:
    return rank_scores(_scores(spark, tables_dir, split)[0], direction)


def ideal_ranking(spark: SparkSession, tables_dir: str, split: str = "test", direction: str = "desc") -> DataFrame:
    return rank_ideal(_split(spark, tables_dir, split), direction)


def top_k_per_query(spark: SparkSession, tables_dir: str, k: int = 5, split: str = "test") -> DataFrame:
    scores = _scores(spark, tables_dir, split)[0]
    return top_k_per_group(scores, ["qid", "model"], direction_order("score", "desc"), k, "rank") \
        .select("qid", "model", F.col("rank").cast("int"), "doc_id", "score", "label")


def pointwise_rank(spark: SparkSession, tables_dir: str, split: str = "test",
                   models: Sequence[str] = POINTWISE_MODELS) -> DataFrame:
    docs = _split(spark, tables_dir, split)
    return rank_pointwise(docs, _models(spark, tables_dir, list(models)), _scale(docs))


# ----- metrics -------------------------------------------------------------------

def ndcg_per_query(spark: SparkSession, tables_dir: str, split: str = "test", k: int = 5) -> DataFrame:
    scores, docs = _scores(spark, tables_dir, split)
    return met.positional_ndcg(scores, docs, k)


def graded_ndcg(spark: SparkSession, tables_dir: str, split: str = "test", k: int = 5) -> DataFrame:
    scores, docs = _scores(spark, tables_dir, split)
    return met.graded_ndcg(scores, docs, k)


def model_comparison(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    scores, docs = _scores(spark, tables_dir, split)
    result = met.model_comparison(met.positional_ndcg(scores, docs), met.graded_ndcg(scores, docs))
    path = scratch_path(spark, "model-comparison")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def query_size_buckets(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Mean NDCG@5 of every saved model by query size, to see whether large queries drive the mean."""
    docs = materialize(_split(spark, tables_dir, split), f"{split}-docs")
    return met.query_size_buckets(jobs.score_and_grade(docs, _all_models(spark, tables_dir), _scale(docs)))


def ndcg_curve(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    scores, docs = _scores(spark, tables_dir, split)
    return met.ndcg_curve(met.graded_ndcg_at(scores, docs, range(1, 11)))


def single_feature_ndcg(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return met.single_feature_ndcg(materialize(_split(spark, tables_dir, split), "feature-docs"))


def worst_queries(spark: SparkSession, tables_dir: str, split: str = "test", model: str = LISTWISE_MODEL,
                  n: int = 20) -> DataFrame:
    docs = materialize(_split(spark, tables_dir, split), "worst-docs")
    scores = score_linear(docs, _models(spark, tables_dir, [model]), _scale(docs), keep=["label"])
    return met.worst_queries(met.graded_ndcg(scores, docs), n)


def model_overlap_at_k(spark: SparkSession, tables_dir: str, split: str = "test", k: int = 5) -> DataFrame:
    scores, docs = _scores(spark, tables_dir, split)
    names = [r["model"] for r in _all_models(spark, tables_dir).select("model").distinct().collect()]
    return met.model_overlap_at_k(scores, docs, names, k)


def query_wins(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    scores, docs = _scores(spark, tables_dir, split)
    return met.query_wins(met.graded_ndcg(scores, docs))


def model_significance(spark: SparkSession, tables_dir: str, split: str = "test", k: int = 5) -> DataFrame:
    """Whether the saved models' graded NDCG differs by more than the chance choice of queries."""
    return compare_signs(graded_ndcg(spark, tables_dir, split, k))


# ----- retrieval ---------------------------------------------------------------

def retrieve_candidates(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The documents that match each benchmark text's words best, also written as candidate lines."""
    base = scratch_path(spark, "retrieval")
    found = jobs.write_table(retrieve(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"), k), base + "/table")
    write_lines(retrieved_lines(found), base + "/text")
    return found


# ----- pointwise -----------------------------------------------------------------

def _pointwise_fit(spark: SparkSession, tables_dir: str, fit, name: str) -> DataFrame:
    docs = _split(spark, tables_dir, "train")
    weights = fit(docs, feat.fit_max_abs(docs))
    model_save(weights, scratch_path(spark, f"models/{name}"), spark)
    return spark.createDataFrame([(name, k, float(w) + 0.0) for k, w in enumerate(weights)],
                                 "model string, feature_idx int, weight double")


def pointwise_train_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pointwise_fit(spark, tables_dir, fit_linear, "lir")


def pointwise_train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pointwise_fit(spark, tables_dir, fit_logistic, "lr")


def pointwise_job(spark: SparkSession, tables_dir: str, models: Sequence[str] = POINTWISE_MODELS) -> DataFrame:
    return jobs.pointwise_job(read_table(spark, tables_dir, "candidate_lines"),
                              _models(spark, tables_dir, list(models)),
                              scratch_path(spark, "pointwise-job"))


def pointwise_best_model_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "candidate_lines").dropDuplicates(["value"])
    models = _models(spark, tables_dir, list(POINTWISE_MODELS))
    return best_model_lists(cand.candidates_read(lines), models["lir"], models["lr"])


def rank_candidates_by_logistic_probability(spark: SparkSession, tables_dir: str, file: str = "test.txt",
                                            model: str = "lr") -> DataFrame:
    """The exported candidates of ``file`` ranked by a logistic model, with its calibration per query."""
    docs = printed_features(_judged(spark, tables_dir, file))
    return rank_by_probability(docs, _models(spark, tables_dir, [model])[model])


def pointwise_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.pointwise_evaluate_job(read_table(spark, tables_dir, "judged_lines"),
                                       read_table(spark, tables_dir, "ranking_lines"),
                                       scratch_path(spark, "pointwise-evaluate"))


def pointwise_evaluate_graded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.pointwise_evaluate_graded(read_table(spark, tables_dir, "judged_lines"),
                                          read_table(spark, tables_dir, "ranking_lines"))


# ----- streaming -----------------------------------------------------------------

def _stream_source(tables_dir: str) -> tuple[str, None]:
    """The judgments table as a stream source, be it one file or a folder of files.

    A stream source must be a folder or a pattern; this pattern matches just the one name.
    """
    return f"{tables_dir.rstrip('/')}/judgments.parque[t]", None


def judgments_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-ingest")
    stream.ingest(spark, *_stream_source(tables_dir), f"{base}/current", f"{base}/quarantine",
                  f"{base}/checkpoint")
    return read_current(spark, f"{base}/current")


def daily_judgment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "daily-counts")
    stream.daily_counts(spark, *_stream_source(tables_dir), f"{base}/counts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/counts")


def stream_feature_max_abs(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-max-abs")
    stream.running_max_abs(spark, *_stream_source(tables_dir), f"{base}/stats", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/stats")


def stream_scoring(spark: SparkSession, tables_dir: str, model: str = LISTWISE_MODEL) -> DataFrame:
    base = scratch_path(spark, "stream-scoring")
    stats = _scale(_split(spark, tables_dir, "train"))
    weights = _models(spark, tables_dir, [model])[model]
    stream.score_stream(spark, *_stream_source(tables_dir), f"{base}/scores", f"{base}/checkpoint",
                        weights, stats)
    return spark.read.parquet(f"{base}/scores")
