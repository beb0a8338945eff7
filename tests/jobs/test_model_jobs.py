import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyframe.jobs import clickstream_scores, survival_model, survival_predict
from tallyframe.plans.ads.features import build_training_set
from tallyframe.plans.passengers import survival
from tallyframe.sources.files import write_csv
from tallyframe.sources.tables import SchemaError, read_table
from tallyframe.sources.versions import VersionedDirectory
from tests.support import assert_rows


def rmse(labels, predictions):
    return np.sqrt(np.mean((labels - predictions) ** 2))


def assert_leaf_means(train_pdf):
    """Assert that the predictions are the per-leaf mean training labels of a depth-7 regression tree."""
    leaf_means = train_pdf.groupby("prediction").ctr.mean()
    assert 1 < len(leaf_means) <= 128 and leaf_means.tolist() == pytest.approx(
        leaf_means.index.tolist()
    )


def test_clickstream_scoring_end_to_end(spark, data_dir):
    scored = clickstream_scores.clickstream_to_ctr_scores(spark, data_dir).toPandas()
    expected = (
        build_training_set(read_table(spark, data_dir, "ads_data"))
        .dropna()
        .select("ad_id", "day_count", "ctr")
    )
    assert_rows(list(scored[expected.columns].itertuples(index=False)), expected)
    assert (scored.split == "train").mean() == pytest.approx(0.75, abs=0.08)
    assert_leaf_means(scored[scored.split == "train"])


def test_reloaded_survival_model_matches_original_and_supersedes_previous_version(
    spark, data_dir, tmp_path
):
    passengers = read_table(spark, data_dir, "passengers")
    write_csv(passengers.where("survived = '0'"), f"{tmp_path}/earlier", header=True)
    write_csv(passengers, f"{tmp_path}/later", header=True)
    survival_model.main([f"{tmp_path}/earlier", f"{tmp_path}/model"])
    validation_df = survival_model.run(spark, f"{tmp_path}/later", f"{tmp_path}/model")

    examples = survival.prepare_examples(passengers)
    original_model = survival.fit_forest(examples.where("split = 'train'"))
    reloaded_model = PipelineModel.load(
        VersionedDirectory(spark, f"{tmp_path}/model").current()
    )
    for model in (original_model, reloaded_model):
        assert_rows(validation_df, survival.validate(model, examples))
    assert validation_df.first().test_accuracy > 0.75


def test_predictions_for_unlabelled_passengers_match_in_memory_model(
    spark, data_dir, tmp_path
):
    passengers = read_table(spark, data_dir, "passengers")
    write_csv(passengers.drop("survived"), f"{tmp_path}/in", header=True)
    write_csv(passengers.drop("fare"), f"{tmp_path}/no-fare", header=True)
    with pytest.raises(FileNotFoundError, match="no saved model"):
        survival_predict.run(
            spark, f"{tmp_path}/in", f"{tmp_path}/model", f"{tmp_path}/out"
        )
    model = survival.fit_forest(survival.prepare_examples(passengers))
    model.save(f"{tmp_path}/model")
    with pytest.raises(SchemaError, match="fare"):
        survival_predict.run(
            spark, f"{tmp_path}/no-fare", f"{tmp_path}/model", f"{tmp_path}/out"
        )

    survival_predict.main([f"{tmp_path}/in", f"{tmp_path}/model", f"{tmp_path}/out"])
    scored = model.transform(passengers.where(survival.is_scorable())).selectExpr(
        "passenger_id", "int(prediction)"
    )
    expected = passengers.select("passenger_id").join(scored, "passenger_id", "left")
    assert 0 < scored.count() < expected.count()
    assert_rows(survival_predict.read_predictions(spark, f"{tmp_path}/out"), expected)
