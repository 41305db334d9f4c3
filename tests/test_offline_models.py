from labor_signals.models.offline import SimilarityModel


def test_texts_labels_and_statement_are_each_embedded_once():
    embedded_texts = []

    class SpyModel(SimilarityModel):
        def embed(self, texts):
            embedded_texts.extend(texts)
            return super().embed(texts)

    model, predictions = SpyModel(), []
    for texts in (["rain today"], ["more layoffs"]):
        predictions += zip(
            model.classify(texts, ("rain", "layoffs")), model.flag(texts, "layoff news")
        )
    assert predictions == [("rain", False), ("layoffs", True)]
    assert embedded_texts == [
        "rain today",
        "rain",
        "layoffs",
        "layoff news",
        "more layoffs",
    ]
