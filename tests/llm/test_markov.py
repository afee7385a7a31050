import numpy as np
from strata.llm import markov


def random_model(rng, states, symbols):
    rows = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[0])
    return markov.Model(rows(1, states)[0], rows(states, states), rows(states, symbols).T)


def plain_forward_backward(text, model):
    """Textbook recursion for one text, in plain probabilities."""
    steps = [model.move * model.emit[symbol] for symbol in text]
    ahead, behind = [model.before], [np.ones(len(model.move))]
    for step in steps:
        ahead.append(ahead[-1] @ step)
    for step in reversed(steps):
        behind.append(step @ behind[-1])
    behind.reverse()
    total = ahead[-1].sum()
    moves = sum(np.outer(a, b) * step for a, b, step in zip(ahead, behind[1:], steps)) / total
    emissions = np.zeros_like(model.emit)
    for symbol, a, b in zip(text, ahead[1:], behind[1:]):
        emissions[symbol] += a * b / total
    return np.log(total), ahead[0] * behind[0] / total, moves, emissions


def test_counts_and_likelihood_equal_the_plain_recursion():
    rng = np.random.default_rng(5)
    model = random_model(rng, 3, 9)
    texts = [rng.integers(0, 9, n) for n in (1, 5, 31, 32, 33, 64, 100, 2, 70)]
    pieces = markov.cut(texts, 9)
    plain = [plain_forward_backward(text, model) for text in texts]
    assert np.allclose(markov.forward(pieces, model)[0], [p[0] for p in plain])
    before, moves, emissions, total = markov.expected_counts(pieces, model)
    for got, part in ((total, 0), (before, 1), (moves, 2), (emissions, 3)):
        assert np.allclose(got, sum(p[part] for p in plain))
    assert np.isclose(emissions.sum(), sum(map(len, texts)))


def test_long_text_does_not_underflow():
    rng = np.random.default_rng(6)
    model = random_model(rng, 4, 5_000)
    text = rng.integers(0, 5_000, 100_000)
    assert np.isfinite(markov.forward(markov.cut([text], 5_000), model)[0][0])
