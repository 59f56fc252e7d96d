"""Splits, folds, samples, class weights and feature selection over the customer table
and over fitted model terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import select as S
from churnscope.operators import split as SP
from churnscope.plans import presets as PR
from churnscope.sources import tables


def stratified_split(spark: SparkSession, data_dir: str, seed: int = PR.DEFAULT_SEED) -> DataFrame:
    df = tables.customers(spark, data_dir, raw=True)
    return SP.stratified_split(df, PR.LABEL, seed).select(PR.ID, PR.LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = PR.DEFAULT_SEED) -> DataFrame:
    df = tables.customers(spark, data_dir, raw=True)
    return SP.stratified_folds(df, PR.LABEL, k, seed).select(PR.ID, PR.LABEL, "fold")


def sample_n(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = PR.DEFAULT_SEED) -> DataFrame:
    df = tables.customers(spark, data_dir, raw=True)
    return SP.sample_n(df, n, seed).select(PR.ID, PR.LABEL)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.class_weights(tables.customers(spark, data_dir, raw=True), PR.LABEL)


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.variance_report(tables.customers(spark, data_dir), PR.NUMERIC_FEATURES)


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.correlation_report(tables.customers(spark, data_dir), PR.NUMERIC_FEATURES)


def term_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.model_terms(spark, data_dir)
    return t.select("run_id", S.term_name(F.col("feature"), F.col("level")).alias("term"), F.abs("weight").alias("importance"))


def importance_rank_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.importance_rank_fusion(term_importances(spark, data_dir))


def top_k_features(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return S.top_k_terms(importance_rank_fusion(spark, data_dir), k)


def selection_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.selection_sets(term_importances(spark, data_dir))


def model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.linear_importance(tables.model_terms(spark, data_dir))
