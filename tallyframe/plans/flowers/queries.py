"""Species classification queries over the ``flowers`` table in a data directory."""

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.sampling import DEFAULT_SEED
from tallyframe.plans.flowers import species
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import read_table


def flower_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flower's species with a decision tree and report the test accuracy."""
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=5, seed=DEFAULT_SEED)
    return species.fit_and_predict(read_table(spark, data_dir, "flowers"), tree)


def flower_forest_classifier(
    spark: SparkSession, data_dir: str, trees: int = 20
) -> DataFrame:
    """Predict each flower's species with a random forest and report the test accuracy."""
    forest = RandomForestClassifier(
        numTrees=trees, impurity="gini", maxDepth=5, seed=DEFAULT_SEED
    )
    return species.fit_and_predict(read_table(spark, data_dir, "flowers"), forest)


def flower_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation F1 of each random forest hyperparameter combination and flag the best one."""
    tuned = species.tune_forest(read_table(spark, data_dir, "flowers"))
    rows = [
        (*trial.setting.values(), tuned.usable_rows, trial.score, trial is tuned.best)
        for trial in tuned.trials
    ]
    schema = "impurity string, max_depth int, num_trees int, usable_rows bigint, f1 double, best boolean"
    return create_inline_df(spark, rows, schema)
