import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler

from tallyframe.functions.sampling import DEFAULT_SEED, assign_split
from tallyframe.ml.training import repartition_deterministically
from tallyframe.plans.flowers import queries, species
from tallyframe.sources.tables import read_table


@pytest.mark.parametrize(
    "query", [queries.flower_tree_classifier, queries.flower_forest_classifier]
)
def test_classifiers_meet_accuracy_threshold_on_test_split(spark, data_dir, query):
    valid_pdf = read_table(spark, data_dir, "flowers").toPandas().dropna()
    scored_pdf = query(spark, data_dir).toPandas()
    assert sorted(scored_pdf.sample_id) == sorted(valid_pdf.sample_id)
    assert (
        valid_pdf.species.value_counts().index[scored_pdf.label] == scored_pdf.species
    ).all()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert len(test_pdf) / len(scored_pdf) == pytest.approx(0.2, abs=0.03)
    assert scored_pdf.test_accuracy.unique() == pytest.approx(
        [(test_pdf.label == test_pdf.prediction).mean()]
    )
    assert scored_pdf.test_accuracy[0] > 0.92


def test_tuning_reports_full_grid_and_selects_simplest_model_with_best_f1(
    spark, data_dir
):
    report = queries.flower_forest_tuning(spark, data_dir).collect()
    assert len({row[:3] for row in report}) == len(report) == 56
    [best_trial] = [row for row in report if row.best]
    assert best_trial == min(report, key=lambda row: (-row.f1, *row[:3]))
    assert 0.92 < best_trial.f1 < 0.998


def test_trial_f1_matches_independently_fitted_model(spark, data_dir):
    flowers_df = species.usable(read_table(spark, data_dir, "flowers"))
    df = (
        StringIndexer(inputCol="species", outputCol="label")
        .fit(flowers_df)
        .transform(flowers_df)
    )
    assembler = VectorAssembler(
        inputCols=list(species.FEATURE_COLUMNS), outputCol="features"
    )
    df = assembler.transform(repartition_deterministically(df, "sample_id"))
    is_train = assign_split("sample_id", species.TUNING_SPLIT_WEIGHTS) == "fit"
    for trial in species.tune_forest(
        flowers_df, {"maxDepth": (2, 5), "numTrees": (3, 9)}
    ).trials:
        model = RandomForestClassifier(seed=DEFAULT_SEED, **trial.setting).fit(
            df.where(is_train)
        )
        f1 = MulticlassClassificationEvaluator().evaluate(
            model.transform(df.where(~is_train))
        )
        assert trial.score == pytest.approx(f1, rel=1e-9)


def test_refitted_forest_predicts_species_for_unlabelled_rows(spark, data_dir):
    flowers_df = read_table(spark, data_dir, "flowers").dropna()
    tuning_result = species.tune_forest(
        flowers_df, {"maxDepth": (1, 4), "numTrees": (3,)}
    )
    assert (
        tuning_result.model.stages[1].getMaxDepth()
        == tuning_result.best.setting["maxDepth"]
        == 4
    )
    scored_pdf = tuning_result.model.transform(
        flowers_df.withColumnRenamed("species", "truth")
    ).toPandas()
    assert (scored_pdf.truth == scored_pdf.predicted_species).mean() > 0.92
