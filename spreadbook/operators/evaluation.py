"""Evaluation of a score against a binary label: AUC, ROC curve, histogram, sweep.

Exact AUC and ROC need running sums over the scores in order.  A running sum
over one unpartitioned window runs in a single task, so :func:`running_sums`
splits each group's distinct scores into ranges at approximate quantiles, sums
each range, turns the small table of range totals into offsets, and finishes
with a window per range.  Work per task stays bounded however many rows a
group holds.  A group with few distinct scores is one range, as it needs no split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.operators.games import form_columns

RANGES = 256
WHOLE_GROUP = 100_000  # groups of up to this many rows are one range


def scored_home_rows(team_games: DataFrame) -> DataFrame:
    """Home rows with a label (covered the spread) and the market's price as stand-in score."""
    return team_games.where(
        F.col("is_home") & F.col("team_win_ats").isNotNull()
        & F.col("team_spread_prob").isNotNull()
    ).select("sport_key", F.col("team_win_ats").alias("label"),
             F.col("team_spread_prob").alias("score"))


def running_sums(df: DataFrame, keys: list[str], order: str, cols: list[str],
                 ranges: int = RANGES, whole: int = WHOLE_GROUP) -> DataFrame:
    """Adds ``{c}_before``: the sum of ``c`` over rows of the group with smaller ``order``.

    ``order`` must be unique within each group.  Also adds ``idx``, the 0-based
    position of the row in its group.
    """
    ps = [k / ranges for k in range(1, ranges)]
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > whole)
    bounds = (df.join(large, keys, "left_semi").groupBy(*keys)
              .agg(F.percentile_approx(order, ps, 10 * ranges).alias("bounds")))
    smaller = F.size(F.filter("bounds", lambda b: b < F.col(order)))
    tagged = df.join(bounds, keys, "left").withColumn(
        "range", F.when(F.col("bounds").isNull(), 0).otherwise(smaller)).drop("bounds")
    totals = tagged.groupBy(*keys, "range").agg(
        F.count(F.lit(1)).alias("range_rows"), *[F.sum(c).alias(f"range_{c}") for c in cols])
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "range",
        F.coalesce(F.sum("range_rows").over(earlier), F.lit(0)).alias("off_rows"),
        *[F.coalesce(F.sum(f"range_{c}").over(earlier), F.lit(0)).alias(f"off_{c}")
          for c in cols])
    inside = Window.partitionBy(*keys, "range").orderBy(order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    return tagged.join(offsets, [*keys, "range"]).select(
        *df.columns,
        (F.col("off_rows") + F.row_number().over(inside) - 1).alias("idx"),
        *[(F.col(f"off_{c}") + F.coalesce(F.sum(c).over(before), F.lit(0))).alias(f"{c}_before")
          for c in cols])


def score_counts(scored: DataFrame, keys: list[str], label: str = "label",
                 score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return scored.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def auc_by(scored: DataFrame, keys: list[str], label: str = "label",
           score: str = "score") -> DataFrame:
    """Exact AUC per group, tied scores counting one half."""
    counts = running_sums(score_counts(scored, keys, label, score), keys, "score", ["neg"])
    wins = F.col("pos") * (F.col("neg_before") + F.col("neg") * F.lit(0.5))
    agg = counts.groupBy(*keys).agg(
        F.sum(wins).alias("wins"), F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"))
    pairs = F.col("positives") * F.col("negatives")
    return agg.select(
        *keys, F.when(pairs > 0, F.col("wins") / pairs).alias("auc"),
        F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))


def screen_features(matchups: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each candidate feature alone relates to the label in the training seasons, per league.

    Each feature uses its own non-null rows. ``correlation`` is null where the feature or the
    label is constant, ``auc`` where a label is absent.
    """
    form = form_columns(cfg)
    candidates = ["team_spread_abs", *form, *[f"opponent_{c}" for c in form]]
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("score")) for c in candidates])
    rows = (matchups.where((F.col("season") != cfg.holdout_season) & F.col(cfg.label).isNotNull())
            .select("sport_key", F.col(cfg.label).cast("double").alias("label"), F.inline(pairs)))
    known = F.col("score").isNotNull()
    label = F.when(known, F.col("label"))
    varied = (F.min("score") < F.max("score")) & (F.min(label) < F.max(label))
    correlation = F.try_divide(F.covar_pop("score", "label"), F.stddev_pop("score") * F.stddev_pop(label))
    keys = ["sport_key", "feature"]
    summary = rows.groupBy(*keys).agg(
        F.count("score").alias("rows"), F.count_if(~known).alias("missing"),
        F.when(varied, correlation).alias("correlation"))
    return summary.join(auc_by(rows.where(known), keys).select(*keys, "auc"), keys, "left")


def roc_auc(scored: DataFrame) -> DataFrame:
    return auc_by(scored, ["sport_key"])


def roc_curve(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """ROC points per group at each distinct score, collinear interior points dropped."""
    keys = keys or ["sport_key"]
    counts = running_sums(score_counts(scored, keys), keys, "score", ["pos", "neg"])
    totals = counts.groupBy(*keys).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("T"))
    pts = counts.join(totals, keys).select(
        *keys, "score", "pos", "neg", "T",
        (F.col("T") - 1 - F.col("idx")).alias("rank"),
        (F.col("N") - F.col("neg_before")).alias("fp"),
        (F.col("P") - F.col("pos_before")).alias("tp"), "P", "N")
    nxt = pts.select(*keys, (F.col("rank") - 1).alias("rank"),
                     F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    interior = (F.col("rank") > 0) & (F.col("rank") < F.col("T") - 1)
    flat = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    kept = (pts.join(nxt, [*keys, "rank"], "left")
            .where(~(interior & F.coalesce(flat, F.lit(False))))
            .withColumn("neg_score", -F.col("score")).withColumn("one", F.lit(1)))
    numbered = running_sums(kept.select(*keys, "neg_score", "score", "fp", "tp", "P", "N", "one"),
                            keys, "neg_score", ["one"])

    def rate(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    body = numbered.select(*keys, (F.col("one_before") + 1).cast("int").alias("point"),
                           F.col("score").alias("threshold"), rate("fp", "N").alias("fpr"),
                           rate("tp", "P").alias("tpr"))
    start = totals.select(*keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                          F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(body)


def score_histogram(scored: DataFrame, keys: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Counts in equal bins spanning each (group, label)'s own score range; all bins listed."""
    keys = (keys or ["sport_key"]) + ["label"]
    rng = scored.groupBy(*keys).agg(F.min("score").alias("lo0"), F.max("score").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    rng = rng.select(*keys, F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(same, F.col("lo0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins

    def edge(k: Column) -> Column:
        return F.col("lo") + (k - 1) * w

    s = F.col("score")
    b0 = F.floor((s - F.col("lo")) / w) + 1
    b = (F.when(s < edge(b0), b0 - 1).when(s >= edge(b0 + 1), b0 + 1).otherwise(b0))
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = (scored.join(rng, keys).select(*keys, b.cast("int").alias("bin"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = rng.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def threshold_sweep(scored: DataFrame, keys: list[str] | None = None, steps: int = 10) -> DataFrame:
    """Betting against the side: wins (label 0), losses (label 1) at or below each threshold."""
    keys = keys or ["sport_key"]
    rng = scored.groupBy(*keys).agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    step = (F.col("hi") - F.col("lo")) / (steps - 1)

    def th(k: Column) -> Column:
        return F.when(k >= steps - 1, F.col("hi")).otherwise(F.col("lo") + k * step)

    s = F.col("score")
    k0 = F.when(step > 0, F.ceil((s - F.col("lo")) / step)).otherwise(F.lit(0))
    k0 = F.least(F.greatest(k0, F.lit(0)), F.lit(steps - 1))
    k = F.when((k0 > 0) & (s <= th(k0 - 1)), k0 - 1).when(s > th(k0), k0 + 1).otherwise(k0)
    first = (scored.join(rng, keys).select(*keys, F.col("label"), k.cast("int").alias("k"))
             .groupBy(*keys, "k").agg(F.count_if(F.col("label") == 0).alias("w"),
                                      F.count_if(F.col("label") == 1).alias("l")))
    grid = rng.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("k"))
    upto = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.join(first, [*keys, "k"], "left").select(
        *keys, "k", th(F.col("k")).alias("threshold"),
        F.sum(F.coalesce("w", F.lit(0))).over(upto).cast("bigint").alias("wins"),
        F.sum(F.coalesce("l", F.lit(0))).over(upto).cast("bigint").alias("losses"))
    n = F.col("wins") + F.col("losses")
    return out.withColumn("win_rate", F.when(n > 0, F.bround(F.col("wins") / n, 3)))


def roc_auc_binned(scored: DataFrame, keys: list[str] | None = None, width: float = 1e-4) -> DataFrame:
    """Approximate AUC from one pass over scores counted in bins of fixed ``width``.

    Scores in one bin count as equal, so the error is at most half the share of
    (positive, negative) pairs that a bin has to itself.  The default suits
    probabilities: at most 10,001 bins a group.
    """
    keys = keys or ["sport_key"]
    binned = (scored.groupBy(*keys, F.floor(F.col("score") / width).alias("bin"))
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    earlier = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("pos") * (F.coalesce(F.sum("neg").over(earlier), F.lit(0)) + 0.5 * F.col("neg"))
    per_bin = binned.select(*keys, "pos", "neg", wins.alias("wins"))
    agg = per_bin.groupBy(*keys).agg(F.sum("wins").alias("wins"), F.sum("pos").alias("positives"),
                                     F.sum("neg").alias("negatives"))
    pairs = F.col("positives") * F.col("negatives")
    return agg.select(*keys, F.when(pairs > 0, F.col("wins") / pairs).alias("auc_approx"),
                      F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))
