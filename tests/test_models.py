"""Test the statistical models against NumPy reference solutions or on a holdout year."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from examlake.operators import fitting, regression
from examlake.operators.group_effects import fit_group_effects
from examlake.operators.skew import repeat_rows
from examlake.plans.models.predictions import (
    HOUSEHOLD_FEATURES,
    REGISTRATION_FEATURES,
    absence_risk_model,
    math_score_prediction,
    predict_absence,
    predict_mathematics,
    school_type_imputation,
)
from examlake.plans.models.schools import SHRINKAGE_PUPILS, school_adjusted_means
from examlake.plans.models.score_structure import (
    cluster_profiles,
    impute_scores,
    missing_score_imputation,
    principal_components,
    score_principal_components,
    score_profile_clusters,
)
from examlake.schema import SCORE_COLUMNS, SUBJECTS
from tests.support import assert_rows, make_record, create_records_df, read_view

COMPLETE_2022_VIEW = "complete WHERE file_year = 2022"


def area_under_curve(probabilities, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = (
        probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


def assert_determined_by_features(predictions, column, features):
    assert np.isfinite(predictions[column]).all()
    assert (
        predictions.groupby(list(features), dropna=False)[column].nunique().max() == 1
    )


def test_math_model_beats_mean_baseline_on_holdout_year(spark, medium_dir):
    predictions = math_score_prediction(spark, medium_dir).toPandas()
    assert len(predictions) == len(read_view("records_2022", medium_dir))
    assert_determined_by_features(predictions, "predicted_score", REGISTRATION_FEATURES)
    training_mean = read_view("scored WHERE file_year = 2021", medium_dir)["mt"].mean()
    actual = predictions["nu_nota_mt"]
    mse = ((actual - predictions["predicted_score"]) ** 2).mean()
    assert mse <= 0.88 * ((actual - training_mean) ** 2).mean()


def test_absence_model_generalises_to_holdout_year(spark, medium_dir):
    predictions = absence_risk_model(spark, medium_dir).toPandas()
    assert_determined_by_features(predictions, "risk", REGISTRATION_FEATURES)
    assert predictions["risk"].mean() == pytest.approx(
        predictions["absent"].mean(), abs=0.07
    )
    assert area_under_curve(predictions["risk"], predictions["absent"]) >= 0.68


def test_school_type_model_generalises_to_holdout_year(spark, medium_dir):
    predictions = school_type_imputation(spark, medium_dir).toPandas()
    assert_determined_by_features(predictions, "private_chance", HOUSEHOLD_FEATURES)
    labelled = predictions[predictions["tp_escola"].isin(["2", "3"])]
    probabilities = labelled["private_chance"]
    is_private = labelled["tp_escola"] == "3"
    assert probabilities.mean() == pytest.approx(is_private.mean(), abs=0.08)
    assert area_under_curve(probabilities, is_private) >= 0.76


def test_models_do_not_overfit_small_training_set(spark, small_dir):
    absence = absence_risk_model(spark, small_dir).toPandas()
    assert area_under_curve(absence["risk"], absence["absent"]) >= 0.58
    schools = (
        school_type_imputation(spark, small_dir)
        .where("tp_escola IN ('2', '3')")
        .toPandas()
    )
    assert (
        area_under_curve(schools["private_chance"], schools["tp_escola"] == "3") >= 0.76
    )


@pytest.mark.parametrize(
    "training",
    [
        [],
        [make_record("1")],
        [make_record("1", tp_sexo="F"), make_record("2", tp_sexo='a="b"')],
    ],
    ids=["no rows", "no features", "one outcome"],
)
def test_predicts_every_row_with_degenerate_training_data(spark, training):
    training = create_records_df(spark, training)
    records_df = create_records_df(
        spark, [make_record(None), make_record("3", tp_sexo="unseen")]
    )
    assert_rows(
        predict_mathematics(training, records_df).select("predicted_score"),
        [(500.0,)] * 2,
    )
    assert (
        predict_absence(training, records_df).where("risk BETWEEN 0 AND 0.5").count()
        == 2
    )


def test_models_work_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    records_df = create_records_df(
        spark, [make_record("1", tp_sexo="F"), make_record("2", 1, 2, 3, 4, None)]
    )
    for predict in (predict_mathematics, predict_absence):
        assert len(predict(records_df, records_df).collect()) == 2


def test_math_model_is_robust_to_extreme_outlier(spark):
    training_df = create_records_df(
        spark, [make_record("1")] * 99 + [make_record("2", *["9" * 200] * 5)]
    )
    predictions_df = predict_mathematics(
        training_df, create_records_df(spark, [make_record("3")])
    )
    assert_rows(predictions_df.select("predicted_score"), [(505.0,)])


def test_fit_linear_handles_high_cardinality_feature(spark):
    category = F.col("id") % 6000
    df = spark.range(6000 * 180).select(
        category.cast("string").alias("kind"), (category % 2 * 400.0)
    )
    predict = regression.fit_linear(
        df.toDF("kind", "value"), ["kind"], F.col("value"), 0.0
    )
    predictions_df = predict(df.toDF("kind", "value").distinct(), "predicted")
    # With 180 rows per category, shrinkage keeps 90% of its deviation from the mean of 200.
    expected = 200 + 0.9 * (F.col("value") - 200)
    assert (
        predictions_df.where(F.abs(F.col("predicted") - expected) < 0.5).count() == 6000
    )


def test_fit_raises_convergence_error_at_iteration_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(fitting, "MOST_STEPS", 1)
    for job in (absence_risk_model, school_adjusted_means, score_profile_clusters):
        with pytest.raises(fitting.ConvergenceError):
            job(spark, awkward_dir)


def test_fit_group_effects_handles_high_cardinality_covariate(spark):
    level = F.col("id") % 1000
    group = F.floor(F.col("id") / 1000) % 2
    df = (
        spark.range(4000)
        .select(level, group, level + 10.0 * group)
        .toDF("a", "group", "value")
    )
    effects_df = fit_group_effects(df, "group", ["a"], "value", 2000).select(
        "group", "adjusted_mean"
    )
    assert_rows(effects_df, [(0, 504.5 - 2.5), (1, 504.5 + 2.5)])


def test_school_effects_match_penalised_least_squares(spark, awkward_dir):
    pupils = read_view(f"{COMPLETE_2022_VIEW} AND co_escola IS NOT NULL", awkward_dir)
    school_dummies = pd.get_dummies(pupils["co_escola"], dtype=float)
    covariate_dummies = pd.get_dummies(
        pupils[["q006", "q002"]], dummy_na=True, dtype=float
    )
    design = np.hstack([school_dummies, covariate_dummies])
    penalty = np.sqrt(SHRINKAGE_PUPILS) * np.eye(
        school_dummies.shape[1], design.shape[1]
    )
    targets = [*pupils["overall"], *[0] * len(penalty)]
    effects = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
    assert_rows(
        school_adjusted_means(spark, awkward_dir),
        [
            (school, len(scores), scores.mean(), pupils["overall"].mean() + effect)
            for (school, scores), effect in zip(
                pupils.groupby("co_escola")["overall"], effects
            )
        ],
    )


def test_principal_components_match_correlation_matrix_svd(spark, awkward_dir):
    correlations = read_view(COMPLETE_2022_VIEW, awkward_dir)[list(SUBJECTS)].corr()
    _, variances, vectors = np.linalg.svd(correlations)
    assert_rows(
        score_principal_components(spark, awkward_dir),
        [
            (component, subject, loading * np.sign(max(vector, key=abs)), variance / 5)
            for component, (variance, vector) in enumerate(zip(variances, vectors), 1)
            for subject, loading in zip(SUBJECTS, vector)
        ],
    )


def test_principal_components_are_empty_when_a_score_is_constant(spark):
    rows = [make_record("1", i, i**2, i % 3, i % 2, 0.1) for i in range(9)]
    assert principal_components(create_records_df(spark, rows)).isEmpty()


def test_imputation_regresses_missing_scores_on_observed_scores(spark, awkward_dir):
    complete = read_view(COMPLETE_2022_VIEW, awkward_dir)[list(SUBJECTS)].to_numpy()
    records = read_view(
        "scored WHERE file_year = 2022 AND nu_inscricao IS NOT NULL", awkward_dir
    )
    expected = []
    for registration, scores in zip(
        records["nu_inscricao"], records[list(SUBJECTS)].to_numpy()
    ):
        observed = ~np.isnan(scores)
        if 0 < observed.sum() < 5:
            design = np.column_stack([np.ones(len(complete)), complete[:, observed]])
            predicted = [1, *scores[observed]] @ np.linalg.lstsq(design, complete)[0]
            expected.append(
                (
                    registration,
                    *np.where(observed, scores, predicted),
                    int(sum(~observed)),
                )
            )
    assert_rows(missing_score_imputation(spark, awkward_dir), expected)


def test_imputation_returns_null_for_collinear_predictors(spark):
    complete = [make_record("1", i / 10, i / 5 + 1, i**2, i % 3, i) for i in range(9)]
    partial = [
        make_record("both", 1, 3, None, None, None),
        make_record("one", 1, None, None, None, None),
    ]
    imputed_df = impute_scores(create_records_df(spark, complete + partial))
    assert_rows(
        imputed_df.select("nu_inscricao", "nu_nota_redacao"),
        [("both", None), ("one", 10.0)],
    )


def squared_distances(points, centroids):
    return ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)


def compute_lloyd_inertia(points, seed):
    centroids = points.drop_duplicates().sample(5, random_state=seed)
    for _ in range(30):
        centroids = points.groupby(
            squared_distances(points, centroids).argmin(axis=1)
        ).mean()
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_clusters_have_low_inertia_and_are_numbered_by_total_score(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    assignments = score_profile_clusters(spark, data_dir).toPandas()
    assert len(assignments) == len(read_view(COMPLETE_2022_VIEW, data_dir))
    assert_determined_by_features(assignments, "cluster_no", SCORE_COLUMNS)

    points = assignments[list(SCORE_COLUMNS)]
    centroids = points.groupby(assignments["cluster_no"]).mean()
    assert list(centroids.sum(axis=1).sort_values().index) == [1, 2, 3, 4, 5]
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) + 1 == assignments["cluster_no"]).mean() >= 0.98
    inertia = distances[assignments.index, assignments["cluster_no"] - 1].sum()
    assert inertia <= 1.03 * min(
        compute_lloyd_inertia(points, seed) for seed in range(20)
    )
    if tables == "medium_dir":
        assert inertia <= 0.37 * ((points - points.mean()) ** 2).to_numpy().sum()


def test_rare_profiles_form_separate_clusters(spark):
    profiles_df = create_records_df(
        spark, [make_record("1", *[score] * 5) for score in (1, 2, 3, 500, 900)]
    )
    copies = F.when(F.col("nu_nota_mt") == "500", 100_000).otherwise(1)
    records_df = repeat_rows(profiles_df.withColumn("copies", copies), "copies")
    clusters_df = cluster_profiles(records_df).select("nu_nota_mt", "cluster_no")
    assert_rows(
        clusters_df.distinct(), [(1.0, 1), (2.0, 2), (3.0, 3), (500.0, 4), (900.0, 5)]
    )
