import re
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from labor_signals.marts.build import BuildSettings, build_marts
from labor_signals.marts.inputs import open_inputs
from labor_signals.models import queries, tasks
from labor_signals.models.generation import TextGenerator
from labor_signals.models.offline import ExtractiveModel, SimilarityModel
from labor_signals.models.scorers import ModelScorer
from labor_signals.sources.tables import HEADLINES
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    make_df,
    make_headline,
    collect_sorted_rows,
    make_table_df,
    write_data_dir,
)


def make_call_counting_model(text_counter):
    """Return a stub text model that adds each call's number of input texts to the accumulator."""

    class CountingModel:
        def classify(self, texts, labels):
            text_counter.add(len(texts))
            return [labels[0] if "cuts" in text else "not a label" for text in texts]

        def flag(self, texts, statement):
            text_counter.add(len(texts))
            return ["cuts" in text for text in texts]

        def embed(self, texts):
            text_counter.add(len(texts))
            return np.array([[len(text), 1] for text in texts])

    return CountingModel


def make_x_counting_llm(context_chars):
    """Return a stub LLM that counts "x" characters in its context and adds any partial counts."""

    class XCountingModel:
        def complete(self, prompts):
            contexts = [prompt.removeprefix("Count.\n\n") for prompt in prompts]
            assert max(map(len, contexts)) <= context_chars
            return [
                str(text.count("x") + sum(map(int, re.findall(r"\d+", text))))
                for text in contexts
            ]

    return XCountingModel


def test_supplied_model_processes_each_article_once(spark, tmp_path):
    rows = [
        make_headline(1, "IPO cuts"),
        make_headline(1, "reloaded", loaded="2026-02-01"),
        make_headline(2, ""),
    ]
    data_dir = write_data_dir(tmp_path, raw_news_headlines=rows * 2)
    warehouse = Warehouse.scratch(spark, data_dir)
    text_counter = spark.sparkContext.accumulator(0)

    def run_enrichment():
        new_rows = queries.enrich_with_supplied_model(
            spark, data_dir, warehouse, make_call_counting_model(text_counter)
        )
        return collect_sorted_rows(
            new_rows, "article_id", "category", "ai_causal_flag", "embedding"
        )

    assert run_enrichment() == [
        ("1", "layoff", True, [8.0, 1.0]),
        ("2", "neutral", False, [0.0, 1.0]),
    ]
    assert text_counter.value == 2 * 3 + 2
    warehouse.append(
        HEADLINES.name,
        make_table_df(spark, HEADLINES, [make_headline(3, "new"), *rows]),
    )
    assert run_enrichment() == [("3", "neutral", False, [3.0, 1.0])]
    assert run_enrichment() == []
    assert text_counter.value == 3 * 3 + 2


def test_job_fails_when_model_returns_too_few_predictions(spark):
    class MissingPredictionModel(SimilarityModel):
        def flag(self, texts, statement):
            return [True] * (len(texts) - 1)

    labelled = ModelScorer(MissingPredictionModel).label(
        make_df(spark, "text string", [("a",)]), "text", tasks.NEWS_TASK
    )
    with pytest.raises(PySparkException, match="0 answers to 1 texts"):
        labelled.collect()


def test_summary_covers_all_text_in_groups_exceeding_context_window(spark):
    rows = [("huge", i, "x y" * (i % 7)) for i in range(1500)]
    rows += [("long", 0, "x\n" * 5000), ("blank", 0, ""), ("single", 0, "x")]
    texts = make_df(spark, "g string, id int, text string", rows)
    generator = TextGenerator(make_x_counting_llm(40), context_chars=40, batch_size=2)
    summaries = dict(
        collect_sorted_rows(generator.summarize(texts, "g", "id", "text", "Count."))
    )
    huge_x_count = sum(i % 7 for i in range(1500))
    assert summaries == {
        "huge": str(huge_x_count),
        "long": "5000",
        "blank": "0",
        "single": "1",
    }


def test_summaries_too_long_to_merge_raise_instead_of_truncating(spark):
    class EchoModel:
        def complete(self, prompts):
            return prompts

    texts = make_df(
        spark, "g int, id int, text string", [(1, i, "word " * 6) for i in range(9)]
    )
    with pytest.raises(PySparkException, match="no shorter"):
        TextGenerator(EchoModel, context_chars=40).summarize(
            texts, "g", "id", "text", "Repeat."
        )


def test_long_partial_summaries_are_resummarized_and_final_summary_is_not_truncated(
    spark,
):
    class VerboseModel:
        def complete(self, prompts):
            contexts = [prompt.partition("\n\n")[2] for prompt in prompts]
            return [
                "y" * 4000 if text == "alone" else text[: len(text) * 2 // 3]
                for text in contexts
            ]

    rows = [("one", 0, "alone"), *(("many", i, "z" * 40) for i in range(5))]
    texts = make_df(spark, "g string, id int, text string", rows)
    generator = TextGenerator(VerboseModel, context_chars=40)
    summaries = dict(
        collect_sorted_rows(generator.summarize(texts, "g", "id", "text", ""))
    )
    assert summaries["one"] == "y" * 4000 and "z" in summaries["many"]


def test_monthly_summaries_include_content_from_very_long_headlines(spark, tmp_path):
    rows = [make_headline(i, f"plant {i} announces layoffs " * 200) for i in range(2)]
    rows += [
        make_headline(2, "Rain today"),
        make_headline(3, "more layoffs " * 400, "2024-04-01"),
    ]
    data_dir = write_data_dir(tmp_path, raw_news_headlines=rows)
    summaries = collect_sorted_rows(
        queries.summarize_months_with_model(spark, data_dir), "summary"
    )
    assert len(summaries) == 2 and all("layoffs" in text for (text,) in summaries)


def test_inference_tasks_scale_with_row_count_and_score_each_row_once(spark):
    text_counter = spark.sparkContext.accumulator(0)
    cores = spark.sparkContext.defaultParallelism
    scorer = ModelScorer(make_call_counting_model(text_counter), task_rows=10)
    for num_rows, expected_tasks in ((10 * cores, cores), (30 * cores, 3 * cores)):
        texts = spark.range(num_rows, numPartitions=1).selectExpr("string(id) as text")
        embedded = (
            scorer.embed(texts, "text")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        assert len({row.task for row in embedded}) == expected_tasks
    assert text_counter.value == 40 * cores


def test_model_input_is_staged_with_zstd_compression(spark):
    texts = spark.range(3, numPartitions=1).selectExpr("string(id) as text")
    (path,) = ModelScorer(SimilarityModel).embed(texts, "text").inputFiles()
    assert (
        pq.read_metadata(path.removeprefix("file:")).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_summary_tasks_scale_with_input_size(spark):
    load_counter = spark.sparkContext.accumulator(0)
    cores = spark.sparkContext.defaultParallelism

    class LoadCountingModel:
        def __init__(self):
            load_counter.add(1)

        def complete(self, prompts):
            return [""] * len(prompts)

    texts = spark.range(4 * cores).selectExpr("id as g", "id", "'text' as text")
    TextGenerator(LoadCountingModel, task_batches=1).summarize(
        texts, "g", "id", "text", ""
    )
    assert load_counter.value > cores


def test_monthly_summaries_do_not_depend_on_row_order(spark, tiny_dir):
    summaries = collect_sorted_rows(
        queries.summarize_months_with_model(spark, tiny_dir)
    )
    articles = (
        open_inputs(spark, tiny_dir)
        .articles()
        .selectExpr("*", "trunc(published_at, 'month') month")
    )
    shuffled_summaries = TextGenerator(ExtractiveModel).summarize(
        articles.repartition(7), "month", "article_id", "full_text", ""
    )
    assert summaries == collect_sorted_rows(shuffled_summaries)
    assert [month for month, _ in summaries] == [
        month for (month,) in collect_sorted_rows(articles.select("month").distinct())
    ]


def test_both_narratives_are_generated_for_every_reporting_month(spark, tiny_dir):
    narratives = queries.generate_digest_narratives(spark, tiny_dir).collect()
    assert len(narratives) == open_inputs(spark, tiny_dir).economic_figures().count()
    for row in narratives:
        assert (
            str(row.month) in row.narrative_digest
            and str(row.month) in row.ipo_market_digest
        )


def test_narratives_are_generated_from_per_month_metrics(spark, tmp_path):
    class PromptParsingModel:
        def complete(self, prompts):
            rates = [
                re.search(r"unemployment was (\S+)%", prompt)[1] for prompt in prompts
            ]
            topics = ["markets" if "QQQ" in prompt else "jobs" for prompt in prompts]
            return [f"{topic} at {rate}" for topic, rate in zip(topics, rates)]

    series = [
        {"series_id": "UNRATE", "observation_date": date(2024, 3, 1), "value": 4.25},
        {"series_id": "ICSA", "observation_date": date(2024, 4, 6), "value": 210.0},
    ]
    data_dir = write_data_dir(tmp_path, raw_fred_series=series)
    assert collect_sorted_rows(
        queries.generate_digest_narratives(spark, data_dir, PromptParsingModel)
    ) == [
        (date(2024, 3, 1), "jobs at 4.3", "markets at 4.3"),
        (date(2024, 4, 1), "jobs at N/A", "markets at N/A"),
    ]


def test_supplied_llm_generates_stored_themes_and_digests(spark, tmp_path):
    class LastLineModel:
        def complete(self, prompts):
            return [f"<{prompt.splitlines()[-1]}>" for prompt in prompts]

    series = [
        {"series_id": "UNRATE", "observation_date": date(2024, 3, 1), "value": 4.0}
    ]
    data_dir = write_data_dir(
        tmp_path, raw_news_headlines=[make_headline(1, "Cuts")], raw_fred_series=series
    )
    warehouse = Warehouse.scratch(spark, data_dir)
    build_marts(
        warehouse,
        ["monthly_digest"],
        BuildSettings(writer=TextGenerator(LastLineModel)),
    )
    narratives = collect_sorted_rows(
        warehouse.read("monthly_digest"), "narrative_digest"
    )
    assert narratives == [("<The news themes were: <Cuts>>",)]


def test_offline_models_classify_and_summarize():
    labels = tasks.NEWS_TASK.categories
    predictions = SimilarityModel().classify(["Layoffs mount", "Hiring", ""], labels)
    assert predictions == ["layoff", "hiring", None]
    prompt = "Summarise.\n\nBank cuts jobs\nRain\nBank cuts more jobs\nPlant cuts jobs"
    assert ExtractiveModel(sentences=1).complete([prompt]) == ["Bank cuts jobs."]
