import numpy as np

from labor_signals.operators.matrices import normalize_rows
from labor_signals.search import quantizer
from labor_signals.search.quantizer import Quantizer


def test_sparse_vectors_encode_to_nearest_codewords_with_few_searches(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(
        rng.random((500, 254)) * (rng.random((500, 254)) < 0.03)
    ).astype("f4")
    model = Quantizer.fit(vectors, 4)
    original_nearest = quantizer._nearest
    search_sizes = []
    brute_force_codes = map(
        original_nearest, quantizer._parts(vectors), quantizer._parts(model.codewords)
    )
    expected = quantizer.decode(
        np.column_stack(list(brute_force_codes)), model.codewords
    )

    def spy_nearest(points, centroids):
        search_sizes.append(len(points))
        return original_nearest(points, centroids)

    monkeypatch.setattr(quantizer, "_nearest", spy_nearest)
    _, codes = model.encode(vectors)
    assert np.allclose(quantizer.decode(codes, model.codewords), expected, atol=1e-3)
    assert sum(search_sizes) < codes.size / 4
