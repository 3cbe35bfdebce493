"""Evaluation of binary sentiment predictions.

``pred`` is any table with ``label`` (0/1), ``prediction`` (0/1) and, for the
ranking metrics, ``score``; ``by`` names grouping columns (model, fold, ...),
so one job evaluates many models at once. Counting metrics are one grouped
aggregation of the four confusion cells; ranking metrics aggregate per
distinct score first and then take ordered running sums (see ``ordering``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.ordering import quantile_buckets, running_totals
from revlens.session import materialize

CELLS = ("tn", "fp", "fn", "tp")


def _div0(a: Column, b: Column) -> Column:
    """a / b, with 0 for a zero denominator."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def confusion_cells_wide(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with the four confusion counts tn, fp, fn, tp."""
    lab, prd = F.col("label"), F.col("prediction")
    return pred.groupBy(*by).agg(
        F.count_if((lab == 0) & (prd == 0)).alias("tn"), F.count_if((lab == 0) & (prd == 1)).alias("fp"),
        F.count_if((lab == 1) & (prd == 0)).alias("fn"), F.count_if((lab == 1) & (prd == 1)).alias("tp"))


def accuracy(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, correct rows and their share per group."""
    out = pred.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    return out.withColumn("accuracy", F.col("correct") / F.col("n"))


def confusion_counts(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per observed (label, prediction) pair."""
    return pred.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Full 2x2 grid per group: rows are true classes (0 first), cells never NULL."""
    cells = confusion_cells_wide(pred, by)
    rows = F.array(
        F.struct(F.lit(0).alias("label"), F.col("tn").alias("pred_negative"), F.col("fp").alias("pred_positive")),
        F.struct(F.lit(1).alias("label"), F.col("fn").alias("pred_negative"), F.col("tp").alias("pred_positive")))
    return cells.select(*by, F.inline(rows))


def _class_stats(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support from the four cells."""
    tn, fp, fn, tp = (F.col(c) for c in CELLS)
    out = cells
    for cls, (right, wrong_pred, wrong_true) in {0: (tn, fn, fp), 1: (tp, fp, fn)}.items():
        p = _div0(right, right + wrong_pred)
        r = _div0(right, right + wrong_true)
        out = (out.withColumn(f"p{cls}", p).withColumn(f"r{cls}", r)
               .withColumn(f"f{cls}", _div0(2 * F.col(f"p{cls}") * F.col(f"r{cls}"),
                                            F.col(f"p{cls}") + F.col(f"r{cls}")))
               .withColumn(f"s{cls}", right + wrong_true))
    return out.withColumn("total", F.col("s0") + F.col("s1"))


def _weighted(name: str) -> Column:
    return _div0(F.col(f"{name}0") * F.col("s0") + F.col(f"{name}1") * F.col("s1"), F.col("total"))


def classification_report(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: NEGATIVE, POSITIVE, accuracy, macro avg and weighted avg rows."""
    st = _class_stats(confusion_cells_wide(pred, by))
    acc = _div0(F.col("tn") + F.col("tp"), F.col("total"))
    null = F.lit(None).cast("double")

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    rows = F.array(
        row("NEGATIVE", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("POSITIVE", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", null, null, acc, F.col("total")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        row("weighted avg", _weighted("p"), _weighted("r"), _weighted("f"), F.col("total")))
    return st.select(*by, F.inline(rows))


def weighted_metrics(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted precision, recall and F1 per group."""
    st = _class_stats(confusion_cells_wide(pred, by))
    return st.select(*by, _weighted("p").alias("precision"), _weighted("r").alias("recall"),
                     _weighted("f").alias("f1"))


def mean_class_accuracy(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean over the labels present of the share of rows predicted right."""
    cells = confusion_cells_wide(pred, by)
    n0, n1 = F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp")
    acc0 = F.when(n0 > 0, F.col("tn") / n0)
    acc1 = F.when(n1 > 0, F.col("tp") / n1)
    present = F.when(n0 > 0, 1).otherwise(0) + F.when(n1 > 0, 1).otherwise(0)
    mean = (F.coalesce(acc0, F.lit(0.0)) + F.coalesce(acc1, F.lit(0.0))) / present
    return cells.select(*by, mean.alias("balanced_accuracy"))


def compare_models(pred: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Rows, accuracy and weighted precision, recall and F1 per model."""
    st = _class_stats(confusion_cells_wide(pred, by))
    return st.select(*by, F.col("total").alias("n"), _div0(F.col("tn") + F.col("tp"), F.col("total")).alias("accuracy"),
                     _weighted("p").alias("precision"), _weighted("r").alias("recall"), _weighted("f").alias("f1"))


def _with_group(pred: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The table and its grouping keys; an ungrouped table gets one constant key."""
    if by:
        return pred, list(by)
    return pred.withColumn("_all", F.lit(0)), ["_all"]


def _without_group(out: DataFrame, by: Sequence[str]) -> DataFrame:
    return out if by else out.drop("_all")


def score_counts(pred: DataFrame, by: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct score (map-side combined)."""
    return pred.groupBy(*by, "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                          F.count_if(F.col("label") == 0).alias("neg"))


def _bucketed_counts(pred: DataFrame, by: Sequence[str], buckets: int | None) -> DataFrame:
    """``score_counts`` with each score's bucket, saved.

    Bucket edges are approximate, so they are taken once: every later step
    reads the same buckets, and none goes back to the scored rows.
    """
    descending = score_counts(pred, by).withColumn("_key", -F.col("score"))
    return materialize(quantile_buckets(descending, by, "_key", buckets))


def _descending_totals(bucketed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Running positives/negatives from the highest score down, per group."""
    return running_totals(bucketed, by, [F.col("_key")], F.col("_bucket"), sums=("pos", "neg")).drop("_key", "_bucket")


def roc_auc(pred: DataFrame, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting half.

    NULL for a group with a single class. Equals the trapezoid area under
    the ROC curve.
    """
    run = _descending_totals(_bucketed_counts(pred, by, buckets), by)
    area = F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2.0))
    agg = run.groupBy(*by).agg(area.alias("_area"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                  F.col("_area") / (F.col("_p") * F.col("_n"))).alias("auc"))


def roc_auc_binned(pred: DataFrame, by: Sequence[str] = (), bins: int = 1000, k: int = 8000) -> DataFrame:
    """AUC from quantile sketches of the scores, in one pass over the rows.

    A sketch of each class's scores takes about 100 KB however many rows there
    are, and sketches merge. Each is read off at ``bins`` equally likely places,
    and the area follows from these few scores, ties counting half. Sketches
    know ranks, not distances, so it does not matter where scores crowd: ranks
    are right to about 0.1% at this ``k``, and the area to about 0.3%. NULL for a
    one-class group.
    """
    out_by = list(by)
    pred, by = _with_group(pred, by)
    score = F.col("score").cast("double")
    classes = {"pos": F.col("label") == 1, "neg": F.col("label") == 0}
    sketches = [F.kll_sketch_agg_double(F.when(c, score), F.lit(k)).alias(name) for name, c in classes.items()]
    found = pred.filter(score.isNotNull()).groupBy(*by).agg(*sketches, *[F.count_if(c).alias(f"n_{name}") for name, c in classes.items()])
    places = F.lit([(i + 0.5) / bins for i in range(bins)])
    read = lambda name: F.when(F.col(f"n_{name}") > 0, F.transform(
        F.kll_sketch_get_quantile_double(name, places),
        lambda v: F.struct(v.alias("score"), F.lit(int(name == "pos")).alias("pos"), F.lit(int(name == "neg")).alias("neg"))))
    grid = F.flatten(F.array_compact(F.array(read("pos"), read("neg"))))
    counts = found.select(*by, F.explode(grid).alias("at")).groupBy(*by, "at.score").agg(F.sum("at.pos").alias("pos"), F.sum("at.neg").alias("neg"))
    above = Window.partitionBy(*by).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)  # at most 2 * bins rows
    area = F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2.0))
    agg = counts.withColumn("pos_cum", F.sum("pos").over(above)).groupBy(*by).agg(
        area.alias("_area"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    out = agg.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                 F.col("_area") / (F.col("_p") * F.col("_n"))).alias("auc_approx"))
    return _without_group(out, out_by)


def roc_curve(pred: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True,
              buckets: int | None = None) -> DataFrame:
    """ROC points per group: ``seq``, threshold, fpr, tpr.

    The first point is (0, 0) at +Infinity, then one per distinct score from
    the highest down. Thinning drops an inner point whose step from the
    previous point is collinear with its step to the next. Neighbours are
    found by equi-joins on the sequence number, not by a one-task window.
    Groups with a single class give no rows.
    """
    out_by = list(by)
    pred, by = _with_group(pred, by)
    counts = _bucketed_counts(pred, by, buckets)
    run = _descending_totals(counts, by).withColumn("_seq", F.col("_seq") + 1)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    totals = totals.filter((F.col("_P") > 0) & (F.col("_N") > 0))
    start = totals.select(*by, F.lit(1).cast("long").alias("_seq"), F.lit(float("inf")).alias("score"),
                          F.lit(0).cast("long").alias("pos_cum"), F.lit(0).cast("long").alias("neg_cum"))
    pts = run.select(*by, "_seq", "score", "pos_cum", "neg_cum").unionByName(start)
    pts = pts.join(totals, list(by), "inner")
    if drop_intermediate:
        prev = pts.select(*by, (F.col("_seq") + 1).alias("_seq"), F.col("pos_cum").alias("_pp"),
                          F.col("neg_cum").alias("_pn"))
        nxt = pts.select(*by, (F.col("_seq") - 1).alias("_seq"), F.col("pos_cum").alias("_np"),
                         F.col("neg_cum").alias("_nn"))
        j = pts.join(prev, list(by) + ["_seq"], "left").join(nxt, list(by) + ["_seq"], "left")
        d1p, d1n = F.col("pos_cum") - F.col("_pp"), F.col("neg_cum") - F.col("_pn")
        d2p, d2n = F.col("_np") - F.col("pos_cum"), F.col("_nn") - F.col("neg_cum")
        inner = F.col("_pp").isNotNull() & F.col("_np").isNotNull()
        collinear = (d1n * d2p) == (d1p * d2n)
        pts = j.filter(~(inner & collinear)).drop("_pp", "_pn", "_np", "_nn")
        pts = running_totals(pts, by, [F.col("_seq")],
                             F.floor(F.col("_seq") / F.lit(1 << 16)), sums=(), seq_name="_kept")
        pts = pts.withColumn("_seq", F.col("_kept"))
    out = pts.select(*by, F.col("_seq").cast("int").alias("seq"), F.col("score").alias("threshold"),
                     (F.col("neg_cum") / F.col("_N")).alias("fpr"), (F.col("pos_cum") / F.col("_P")).alias("tpr"))
    return _without_group(out, out_by)


def score_histogram(pred: DataFrame, by: Sequence[str] = (), bins: int = 50) -> DataFrame:
    """Equal-width histogram of scores per group over the group's own range.

    A constant score widens the range by 0.5 each side; the last bin holds
    the maximum; empty bins are rows with n = 0.
    """
    out_by = list(by)
    pred, by = _with_group(pred, by)
    stats = pred.groupBy(*by).agg(F.min("score").alias("_lo0"), F.max("score").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(*by, F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                         F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    b = F.least(F.floor((F.col("score") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)).cast("int")
    counts = (pred.select(*by, "score").join(F.broadcast(stats), by, "inner").groupBy(*by, b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = stats.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, by + ["bin"], "left")
    out = out.select(*by, "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("left_edge"),
                     (F.col("_lo") + F.col("bin") * F.col("_w")).alias("right_edge"),
                     F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    return _without_group(out, out_by)


def minmax_scale(df: DataFrame, col: str = "score", by: Sequence[str] = (), out: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) per group; NULL for every row when max == min."""
    keys = list(by) or ["_all"]
    src = df if by else df.withColumn("_all", F.lit(0))
    stats = src.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    j = src.join(F.broadcast(stats), keys, "left")  # a row for each group
    scaled = F.when(F.col("_hi") != F.col("_lo"), (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    res = j.withColumn(out, scaled).drop("_lo", "_hi")
    return res if by else res.drop("_all")
