"""Splits, rankers and their evaluation over the landed tables.

The model table is computed once per job and checkpointed into the shared
checkpoint folder before any fitting, so repeated fits (folds, seeds, feature
sets) read a materialized table instead of recomputing features.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.functions.sentiment import lexicon_literal
from earlysignal.functions.time import seconds_to_day, to_timestamp_seconds, utc_year_of_day
from earlysignal.operators import backtest as BT
from earlysignal.operators import catalogue as CA
from earlysignal.operators import metrics as ME
from earlysignal.operators import model_table as MT
from earlysignal.operators import models as MO
from earlysignal.operators import splits as SP
from earlysignal.operators.curation import gated_profile
from earlysignal.operators.launch import open_launch
from earlysignal.operators.ranking import numbered_by
from earlysignal.session import ensure_checkpoint_dir, use_utc
from earlysignal.sources.tables import load_lexicon, load_meta, load_reviews

KEY = "parent_asin"
LABEL = "success_label"
SEED = 42
RATING_FEATURES = [
    "avg_rating_28d", "std_rating_28d", "low_star_share_28d", "helpful_share_pos_28d", "rating_slope_28d",
    "rating_trend_enough_reviews", "share_reviews_7d", "share_reviews_14d", "share_1star_28d", "share_2star_28d",
    "share_3star_28d", "share_4star_28d", "share_5star_28d", "neg_share_28d", "neu_share_28d", "pos_share_28d",
    "net_rating_balance_28d", "rating_polarity_28d", "extreme_polarity_28d", "div_rating_28d",
]
SPLIT_NAMES = ["train", "validation", "test"]
SPLIT_FRACTIONS = [0.6, 0.2, 0.2]


def _materialize(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _numeric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept families with numeric features and labels (no text scoring)."""
    use_utc(spark)
    return MT.numeric_block(gated_profile(load_reviews(spark, data_dir)))


def _model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    lex = lexicon_literal(load_lexicon(spark, data_dir))
    return _materialize(MT.model_table(gated_profile(reviews), reviews, lex))


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.feature_matrix(_model_table(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Kept families in seeded, class-balanced 60/20/20 train, validation and test sets."""
    t = _numeric_table(spark, data_dir).select(KEY, F.col(LABEL).cast("int").alias(LABEL))
    return SP.stratified_split(t, KEY, LABEL, SPLIT_NAMES, SPLIT_FRACTIONS, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Kept families in k seeded, class-balanced cross-validation folds."""
    t = _numeric_table(spark, data_dir).select(KEY, F.col(LABEL).cast("int").alias(LABEL))
    return SP.stratified_folds(t, KEY, LABEL, k, seed)


def _baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _numeric_table(spark, data_dir)
    return t.select(KEY, F.col("avg_rating_28d").alias("score"), F.col(LABEL).cast("int").alias(LABEL))


def baseline_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and lift at k of ranking kept families by early mean rating."""
    return ME.rank_metrics(_baseline_scores(spark, data_dir))


def baseline_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision and ROC AUC of ranking kept families by early mean rating."""
    return ME.ranking_quality(_baseline_scores(spark, data_dir))


def _rating_split(spark: SparkSession, data_dir: str, names, fractions, seed: int = SEED) -> DataFrame:
    t = _numeric_table(spark, data_dir)
    return _materialize(SP.stratified_split(t, KEY, LABEL, names, fractions, seed))


def logistic_ranker_ratings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Balanced logistic ranker on the 20 rating-only features; scores of the held-out 25%."""
    t = _rating_split(spark, data_dir, ["train", "test"], [0.75, 0.25], seed)
    ranker = MO.fit_logistic(t.filter("split = 'train'"), RATING_FEATURES)
    return ranker.score(t.filter("split = 'test'"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the rating-only ranker on its test rows."""
    return ME.classification_report(logistic_ranker_ratings(spark, data_dir))


def top_k_candidates(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k held-out families the rating-only ranker scores highest."""
    return ME.top_k_candidates(logistic_ranker_ratings(spark, data_dir), k)


def _split_metrics(scored: DataFrame, split: str) -> DataFrame:
    q = ME.ranking_quality(scored)
    r = ME.rank_metrics(scored, ks=(100,)).select(F.col("precision").alias("precision_at_100"), F.col("lift").alias("lift_at_100"))
    return q.join(r, how="inner").select(F.lit(split).alias("split"), "*")


def evaluate_rating_ranker(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Rating-only logistic ranker fitted on a 60/20/20 split; metrics on validation and test."""
    t = _rating_split(spark, data_dir, SPLIT_NAMES, SPLIT_FRACTIONS, seed)
    ranker = MO.fit_logistic(t.filter("split = 'train'"), RATING_FEATURES)
    parts = [_split_metrics(ranker.score(t.filter(f"split = '{s}'")), s) for s in ("validation", "test")]
    return parts[0].unionByName(parts[1])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage-free features of kept families, keyed, with the success label."""
    return _matrix(spark, data_dir)


def _split_matrix(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    m = _matrix(spark, data_dir)
    return _materialize(SP.stratified_split(m, KEY, LABEL, SPLIT_NAMES, SPLIT_FRACTIONS, seed))


def logistic_ranker(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The recommended ranker: balanced logistic regression on the 34 no-vote features."""
    t = _split_matrix(spark, data_dir, seed)
    cols = MO.feature_sets()["E_multimodal_no_helpful"]
    ranker = MO.fit_logistic(t.filter("split = 'train'"), cols)
    return ranker.score(t.filter("split = 'test'"))


def metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept family, catalogue features that were known at launch."""
    use_utc(spark)
    return CA.metadata_features(gated_profile(load_reviews(spark, data_dir)).filter("keep_product"), load_meta(spark, data_dir))


def launch_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each launch year, how a ranker would have done that knew only outcomes of the years before, without and with catalogue features."""
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    gated = gated_profile(reviews)
    table = MT.model_table(gated, reviews, lexicon_literal(load_lexicon(spark, data_dir)))
    days = gated.select(KEY, seconds_to_day("launch_sec").alias("launch_day"))
    pages = CA.page_attributes(table, load_meta(spark, data_dir))
    rows = _materialize(MO.feature_matrix(table).join(days, KEY).join(pages, KEY).withColumn("launch_year", utc_year_of_day("launch_day")))
    return BT.launch_year_backtest(rows, MO.feature_sets()["E_multimodal_no_helpful"], _materialize)


def score_new_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks launches whose outcome is still open by their chance of success, learned from all families with a known one."""
    use_utc(spark)
    reviews, lex = load_reviews(spark, data_dir), lexicon_literal(load_lexicon(spark, data_dir))
    gated = gated_profile(reviews)
    either = _materialize(MT.model_table(gated, reviews, lex, families=F.col("keep_product") | open_launch()))
    matrix = MO.feature_matrix(either).join(either.select(KEY, "keep_product"), KEY)
    ranker = MO.fit_logistic(matrix.filter("keep_product"), MO.feature_sets()["E_multimodal_no_helpful"])
    scores = _materialize(ranker.score(matrix.filter("NOT keep_product")).select(KEY, "score"))
    launches = gated.select(KEY, to_timestamp_seconds("launch_sec").alias("launch_date"), F.col("e_n").alias("reviews_28d"))
    rows = numbered_by(scores, "score", KEY, "rank").join(launches, KEY).join(either.select(KEY, "avg_rating_28d"), KEY)
    return rows.select(KEY, "launch_date", "reviews_28d", "avg_rating_28d", "score", "rank")


def _boosted(spark: SparkSession, data_dir: str, preset: str, seed: int = SEED) -> DataFrame:
    t = _split_matrix(spark, data_dir, seed)
    ranker = MO.fit_boosted(t.filter("split = 'train'"), MO.feature_sets()["D_multimodal"], preset, seed=seed)
    return ranker.score(t.filter("split = 'test'"))


def boosted_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram-style boosted trees (rate 0.05, depth 6) scoring held-out families."""
    return _boosted(spark, data_dir, "hgb")


def xgb_style_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second boosted-tree preset (1,000 trees, rate 0.05, depth 5, feature sample 0.8) scoring held-out families."""
    return _boosted(spark, data_dir, "xgb")


def _metric_row(scored: DataFrame, **labels) -> DataFrame:
    q = ME.ranking_quality(scored)
    rm = ME.rank_metrics(scored)
    wide = rm.groupBy().pivot("k", [20, 50, 70, 100, 500]).agg(F.first("precision").alias("p"), F.first("lift").alias("l"))
    out = q.join(wide, how="inner")
    for name, val in reversed(list(labels.items())):
        out = out.select(F.lit(val).alias(name), "*")
    return out


#: Fits that run at once. Each tree is a chain of short jobs, so one fit alone leaves most cores idle.
FITS_AT_ONCE = 8


def _fit_and_measure(fits: list[tuple[DataFrame, list[str], str, int, dict]]) -> DataFrame:
    """Test metrics of several rankers, a row each; a fit is its split rows, columns, model, seed and labels of its row."""

    def run(fit: tuple[DataFrame, list[str], str, int, dict]) -> DataFrame:
        rows, cols, model, seed, labels = fit
        train = rows.filter("split = 'train'")
        ranker = MO.fit_logistic(train, cols) if model == "logistic" else MO.fit_boosted(train, cols, model, seed=seed)
        return _materialize(_metric_row(ranker.score(rows.filter("split = 'test'")), **labels))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, fits))


def ablation_study(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Five feature sets under three model types on one split, ranked by P@100 then P@500."""
    t = _split_matrix(spark, data_dir, seed)
    fits = [
        (t, cols, model, seed, dict(feature_set=name, model=model, n_features=len(cols)))
        for name, cols in MO.feature_sets().items() for model in ("logistic", "hgb", "xgb")
    ]
    return _fit_and_measure(fits).orderBy(F.col("100_p").desc(), F.col("500_p").desc())


def seed_robustness(spark: SparkSession, data_dir: str, seeds=(0, 1, 2, 3, 4)) -> DataFrame:
    """Each model type re-split and refitted on five seeds; mean and sample std of each test metric."""
    m = _matrix(spark, data_dir)
    cols = MO.feature_sets()["E_multimodal_no_helpful"]
    models = {"logistic": "logistic", "hgb": "hgb_small", "xgb": "xgb_small"}
    splits = {seed: _materialize(SP.stratified_split(m, KEY, LABEL, SPLIT_NAMES, SPLIT_FRACTIONS, seed)) for seed in seeds}
    rows = _fit_and_measure([(t, cols, preset, seed, dict(seed=seed, model=name)) for seed, t in splits.items() for name, preset in models.items()])
    metrics = [c for c in rows.columns if c not in ("seed", "model", "n", "positives")]
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("seeds"),
        *[F.avg(c).alias(f"{c}_mean") for c in metrics],
        *[F.stddev_samp(c).alias(f"{c}_std") for c in metrics],
    ).orderBy("model")


def _text_scores(t: DataFrame, k: int, seed: int) -> DataFrame:
    """Text-model probabilities of the split families ``t``: out of fold for training families, a refit's for test families."""
    text_cols = MO.feature_sets()["C_text_only"]
    train = _materialize(SP.stratified_folds(t.filter("split != 'test'"), KEY, LABEL, k, seed))

    def scored(fold: int | None) -> DataFrame:
        """The scores of one fold by a model of the others, or those of the test families by a model of all folds."""
        if fold is None:
            known, rows, source = train, t.filter("split = 'test'"), "refit"
        else:
            known, rows, source = train.filter(F.col("fold") != fold), train.filter(F.col("fold") == fold), "oof"
        return MO.fit_logistic(known, text_cols).score(rows).select(KEY, LABEL, F.col("score").alias("p_text"), F.lit(source).alias("source"))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return _materialize(reduce(DataFrame.unionByName, pool.map(scored, [*range(k), None])))


def oof_text_scores(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Out-of-fold text-model probabilities for training families and a refit's for test families."""
    return _text_scores(_split_matrix(spark, data_dir, seed), k, seed)


def _stacked(spark: SparkSession, data_dir: str, seed: int = SEED):
    t = _split_matrix(spark, data_dir, seed)
    x = t.join(_text_scores(t, 5, seed).select(KEY, "p_text"), KEY, "inner")
    cols = MO.tree_stack_columns() + ["p_text"]
    ranker = MO.fit_boosted(x.filter("split != 'test'"), cols, "xgb", seed=seed, featureSubsetStrategy="0.9")
    return ranker, x.filter("split = 'test'"), cols


def stacked_ranker(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Boosted trees on non-text, non-vote features plus the out-of-fold text probability."""
    ranker, test, _ = _stacked(spark, data_dir, seed)
    return ranker.score(test)


def shap_attributions(spark: SparkSession, data_dir: str, max_rows: int = 1500, seed: int = SEED) -> DataFrame:
    """Per-row, per-feature TreeSHAP attributions of the stacked booster's margin for up to 1,500 test families."""
    from earlysignal.operators.explain import attributions

    ranker, test, cols = _stacked(spark, data_dir, seed)
    rows = test.withColumn("_h", F.xxhash64(F.lit(seed), F.col(KEY))).orderBy("_h", KEY).limit(max_rows).drop("_h")
    feats = ranker.preprocessor.transform(rows)
    return _materialize(attributions(feats, ranker.model, cols, KEY))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per feature of the stacked booster, most important first."""
    from earlysignal.operators.explain import feature_importance as importance

    return importance(shap_attributions(spark, data_dir))


def shap_dependence(spark: SparkSession, data_dir: str, bins: int | None = None) -> DataFrame:
    """Feature value and attribution pairs of the stacked booster (binned means with ``bins``)."""
    from earlysignal.operators.explain import dependence

    return dependence(shap_attributions(spark, data_dir), bins)
