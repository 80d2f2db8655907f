"""Jobs that each fit a classifier on the panel's training set and report its results."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.errors import InputError
from cohortlab.models import base
from cohortlab.models.logistic import fit_logistic
from cohortlab.models.scoring import Scorer
from cohortlab.operators import markers
from cohortlab.operators.evaluation import NETWORK_MODEL
from cohortlab.operators.markers import FOREST_MODEL, L1_MODEL, L2_MODEL
from cohortlab.operators.splitting import Split
from cohortlab.plans.panel import prepare_panel, read_panel
from cohortlab.runtime.blocks import Blocks
from cohortlab.runtime.workspace import checkpoint
from cohortlab.sources.model_store import ModelStore
from cohortlab.sources.reports import Reports, to_single_sorted_partition
from cohortlab.sources.tables import read_table
from cohortlab.study.training import (
    coefficient_table,
    fit_model,
    run_table,
    weight_table,
)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the majority training class for every test sample as a no-feature baseline."""
    split = Split.of(read_table(spark, data_dir, "panel_profiles"))
    test_df = split.assign(split.samples).where("subset = 'test'")
    scored = base.MajorityModel(np.array(list(split.n_train.values()))).score(test_df)
    return base.held_out_predictions(scored, split.class_names).drop("probability")


def logistic_l2_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with L2 logistic regression; write all probabilities and coefficients."""
    data = prepare_panel(spark, data_dir)
    model = fit_model(data, L2_MODEL)
    scored = checkpoint(model.score(data.test))
    Reports.at(spark, output_dir).write_all(
        {
            "coefficients": to_single_sorted_partition(
                coefficient_table(data, model), "cancer_type", "gene"
            )
        },
        {"class_probabilities": base.class_probabilities(scored, data.class_names)},
    )
    return base.held_out_predictions(scored, data.class_names)


def logistic_l1_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-vs-rest L1 logistic regression and return its coefficients with a nonzero flag."""
    data = prepare_panel(spark, data_dir)
    coefficients = coefficient_table(data, fit_model(data, L1_MODEL))
    return coefficients.withColumn("nonzero", F.abs("coef") > markers.NONZERO_THRESHOLD)


def logistic_l1_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with L1 logistic regression to evaluate its sparse gene selection."""
    data = prepare_panel(spark, data_dir)
    return base.held_out_predictions(
        fit_model(data, L1_MODEL).score(data.test), data.class_names
    )


def binary_logistic_markers(
    spark: SparkSession, data_dir: str, top_n: int = markers.GENES_PER_CLASS
) -> DataFrame:
    """Fit logistic regression on the two largest classes and return top marker genes for each."""
    data = prepare_panel(spark, data_dir)
    if len(data.class_names) < 2:
        raise InputError(
            "Telling two cancer types apart takes two types with train samples."
        )
    class_pair = np.sort(np.argsort(-data.train_sizes, kind="stable")[:2]).tolist()
    train_df = data.train.where(F.col("class_idx").isin(class_pair)).select(
        "sample_col",
        "features",
        (F.col("class_idx") == class_pair[1]).cast("int").alias("class_idx"),
    )
    class_sizes = data.train_sizes[class_pair]
    with Blocks.of(train_df, class_sizes.sum(), len(data.feature_names)) as blocks:
        weights = weight_table(spark, {L2_MODEL: fit_logistic(blocks, class_sizes)})
    run = run_table(
        spark, [data.class_names[index] for index in class_pair], data.feature_names
    )
    top_genes = markers.top_genes_per_class(weights, run, top_n)
    return top_genes.selectExpr(
        "class_name AS cancer_type",
        "rank",
        "gene",
        "coef",
        "class_direction_score",
        "abs_coef",
    )


def random_forest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with a random forest and write all class probabilities."""
    data = prepare_panel(spark, data_dir)
    scored = checkpoint(fit_model(data, FOREST_MODEL).score(data.test))
    probabilities = base.class_probabilities(scored, data.class_names)
    Reports.at(spark, output_dir).write_table("class_probabilities", probabilities)
    return base.held_out_predictions(scored, data.class_names)


def random_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all usable genes by a random forest's impurity-based feature importance."""
    data = prepare_panel(spark, data_dir)
    weights = weight_table(spark, {FOREST_MODEL: fit_model(data, FOREST_MODEL)})
    run = run_table(spark, data.class_names, data.feature_names)
    ranked = markers.forest_top_genes(weights, run, len(data.feature_names))
    is_top_gene = F.col("rank") <= markers.FOREST_GENES
    return ranked.select("gene", "importance", "rank", is_top_gene.alias("in_top"))


def mlp_training_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the MLP, save the weights from its best epoch, and return the training history."""
    data = prepare_panel(spark, data_dir)
    network = fit_model(data, NETWORK_MODEL)
    scorer = Scorer(data.preparation, data.class_names, network)
    ModelStore.at(spark, output_dir).save_scorer(scorer)
    return network.history_table(spark)


def mlp_latent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MLP's last hidden layer activations for all samples, labelled or not."""
    data = prepare_panel(spark, data_dir)
    encoded = fit_model(data, NETWORK_MODEL).encode(data.rows)
    return encoded.selectExpr(
        "sample_col", "cancer_type", "subset", "features AS latent"
    )


def unlabelled_sample_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model, then score the unlabelled samples using only the saved artifacts."""
    writer = Reports.at(spark, output_dir)
    store = ModelStore.at(spark, writer.folder)
    store.save_scorer(fit_panel_scorer(spark, data_dir))
    unlabelled = read_panel(spark, data_dir).where("cancer_type IS NULL")
    predictions = checkpoint(
        store.load_scorer().predict(unlabelled).drop("cancer_type")
    )
    writer.write("predictions", predictions)
    return predictions


def fit_panel_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Fit preprocessing and L2 logistic regression on the panel's training set."""
    data = prepare_panel(spark, data_dir)
    return Scorer(data.preparation, data.class_names, fit_model(data, L2_MODEL))
