"""Model training and inference jobs, exposed as queries over a data directory.

The `load_model` arguments default to the offline models, so every job can run without model
weights or network access.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.functions.dates import truncate_to_month
from labor_signals.functions.statistics import percent_of
from labor_signals.marts import digests, news, themes
from labor_signals.marts.build import ARTICLE_MARTS, BuildSettings, build_marts
from labor_signals.marts.inputs import open_inputs
from labor_signals.models import learned
from labor_signals.models.clustering import cluster_themes
from labor_signals.models.fitted_embedding import DEFAULT_MODEL_NAME, FittedScorer
from labor_signals.models.generation import LanguageModel, TextGenerator
from labor_signals.models.offline import ExtractiveModel, SimilarityModel
from labor_signals.models.scorers import ModelScorer, TextModel
from labor_signals.sources.tables import HEADLINE_LABELS, read_table
from labor_signals.storage.warehouse import Warehouse


def train_headline_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train the six-category classifier on hand-labelled headlines and classify the whole corpus."""
    (classifier,) = _train_targets(spark, data_dir, warehouse, learned.CATEGORY_TARGET)
    features_df = learned.with_features(open_inputs(spark, data_dir).articles())
    return classifier.predict(features_df, "category").select(
        "article_id", "published_at", "category"
    )


def train_ai_causal_flagger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a classifier for headlines that attribute job losses to AI and flag the whole corpus."""
    (classifier,) = _train_targets(spark, data_dir, warehouse, learned.AI_CAUSAL_TARGET)
    features_df = learned.with_features(open_inputs(spark, data_dir).articles())
    flagged_df = classifier.predict(features_df, "ai_causal_flag", score="score")
    return flagged_df.select("article_id", "score", "ai_causal_flag")


def train_ipo_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train the listing sentiment and funding flag classifiers and label all listing headlines."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _train_targets(
        spark,
        data_dir,
        warehouse,
        learned.LISTING_CATEGORY_TARGET,
        learned.LISTING_FLAG_TARGET,
    )
    listings_df = open_inputs(spark, data_dir).listing_articles()
    classified_df = news.classify_listings(
        listings_df, learned.LearnedScorer(warehouse)
    )
    return classified_df.select("article_id", "target_company", "category", "ipo_flag")


def learned_fear_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the monthly fear index with a trained classifier and compare it with the keyword rules."""
    (classifier,) = _train_targets(spark, data_dir, warehouse, learned.CATEGORY_TARGET)
    features_df = learned.with_features(open_inputs(spark, data_dir).classified())
    is_rule_fear = news.is_fearful("category")
    is_model_fear = news.is_fearful("learned_category")
    return (
        classifier.predict(features_df, "learned_category")
        .groupBy(truncate_to_month("published_at").alias("month"))
        .agg(
            F.count("*").alias("headline_count"),
            F.count_if(is_rule_fear).alias("rule_fear_count"),
            F.count_if(is_model_fear).alias("model_fear_count"),
            percent_of(F.count_if(is_model_fear), F.count("*")).alias(
                "model_fear_share_pct"
            ),
            F.count_if(is_rule_fear != is_model_fear).alias("disagreement_count"),
        )
    )


def train_headline_embeddings(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Train an embedding model on the headlines, save it as `model_name`, and embed every headline."""
    articles_df = open_inputs(spark, data_dir).articles()
    scorer = FittedScorer(warehouse or Warehouse.scratch(spark), model_name)
    scorer.train(articles_df, read_table(spark, data_dir, HEADLINE_LABELS))
    return scorer.embed(articles_df, "full_text").select(
        "article_id", "published_at", "embedding"
    )


def cluster_headline_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each month's headlines into up to five themes, without using labels."""
    return cluster_themes(open_inputs(spark, data_dir).articles())


def enrich_with_supplied_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_model: Callable[[], TextModel] = SimilarityModel,
) -> DataFrame:
    """Classify, flag and embed new headlines into the three article marts with the supplied model.

    Returns the rows added to `news_embeddings`.
    """
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    added_by_mart = build_marts(
        warehouse, ARTICLE_MARTS, BuildSettings(scorer=ModelScorer(load_model))
    )
    return added_by_mart["news_embeddings"].read()


def summarize_months_with_model(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], LanguageModel] = ExtractiveModel,
    instruction: str = themes.LABOUR_SUMMARY_CONFIG.instruction,
) -> DataFrame:
    """Summarize all headlines per month by prompting the supplied language model with `instruction`."""
    articles_df = (
        open_inputs(spark, data_dir)
        .articles()
        .withColumn("month", truncate_to_month("published_at"))
    )
    return TextGenerator(load_model).summarize(
        articles_df, "month", "article_id", "full_text", instruction
    )


def generate_digest_narratives(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], LanguageModel] = ExtractiveModel,
) -> DataFrame:
    """Generate each month's economic and market narratives with the supplied language model."""
    generator = TextGenerator(load_model)
    economic_df = (
        open_inputs(spark, data_dir)
        .economic_figures()
        .select(
            "month", digests.economic_narrative(generator).alias("narrative_digest")
        )
    )
    market_df = (
        open_inputs(spark, data_dir)
        .integrated_figures()
        .select("month", digests.market_narrative(generator).alias("ipo_market_digest"))
    )
    return economic_df.join(market_df, "month")


def _train_targets(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    *targets: learned.Target
) -> list[learned.LearnedClassifier]:
    warehouse = warehouse or Warehouse.scratch(spark)
    labels_df = read_table(spark, data_dir, HEADLINE_LABELS)
    articles_df = open_inputs(spark, data_dir).articles()
    return learned.train_classifiers(warehouse, articles_df, labels_df, targets)
