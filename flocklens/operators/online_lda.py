"""One step of online variational Bayes for LDA, over blocks of documents of many groups.

This follows Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet
Allocation" (NIPS 2010), with the settings of Spark ML's online optimiser:
symmetric priors 1/k that are not learned, a Gamma(100, 1/100) initialisation
and a Bernoulli mini-batch per iteration.  Spark joins blocks with their
group's topics and adds up what the blocks report.
"""

import numpy as np

GAMMA_SHAPE = 100.0
E_STEP_TOLERANCE = 1e-3
E_STEP_MAX_ITER = 100


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma for positive arguments.

    Shifts every argument by six with the recurrence
    ``psi(x) = psi(x + 6) - sum(1 / (x + i), i < 6)``, then uses the
    asymptotic series, which is accurate to double precision from six on.
    """
    x = np.asarray(x, dtype=np.float64)
    shift = 1.0 / x + 1.0 / (x + 1) + 1.0 / (x + 2) + 1.0 / (x + 3) + 1.0 / (x + 4) + 1.0 / (x + 5)
    y = x + 6.0
    f = 1.0 / (y * y)
    series = f * (1.0 / 12 - f * (1.0 / 120 - f * (1.0 / 252 - f * (1.0 / 240 - f / 132))))
    return np.log(y) - 0.5 / y - series - shift


def initial_topics(vocab_size: int, k: int, seed: list[int]) -> np.ndarray:
    """Random term weights (``vocab_size x k``) that a group's topics start from."""
    return np.random.default_rng(seed).gamma(GAMMA_SHAPE, 1.0 / GAMMA_SHAPE, size=(vocab_size, k))


def topic_shares(beta: np.ndarray, counts: np.ndarray, doc: np.ndarray, gamma: np.ndarray) -> np.ndarray:
    """``exp(E[log theta])`` of each document, from the start values ``gamma`` (documents x k).

    An entry is one term of one document: ``beta`` has its weight under each
    topic, ``counts`` how often it occurs, ``doc`` its document, ascending.
    Documents that have converged are left as they are.
    """
    expected = lambda g: np.exp(digamma(g) - digamma(g.sum(axis=1, keepdims=True)))
    theta, active = expected(gamma), np.arange(len(gamma))
    for _ in range(E_STEP_MAX_ITER):
        now = theta[active]
        share = counts / (np.einsum("ij,ij->i", now[doc], beta) + 1e-100)
        starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        new = 1.0 / gamma.shape[1] + now * np.add.reduceat(beta * share[:, None], starts, axis=0)
        going = np.abs(new - gamma[active]).mean(axis=1) > E_STEP_TOLERANCE
        gamma[active], theta[active] = new, expected(new)
        if not going.any():
            break
        active, entries = active[going], going[doc]
        beta, counts, doc = beta[entries], counts[entries], (np.cumsum(going) - 1)[doc[entries]]
    return theta


def block_statistics(blocks: list[tuple], rate: float) -> tuple[np.ndarray, list[int]]:
    """Expected topic counts of every term of every block (stacked), and documents drawn per block.

    A block is ``(weights, sizes, terms, counts, seed)``: its group's term
    weights (vocabulary x k), the number of entries of each document, the
    entries' terms and counts, and the seed of this iteration's draws.
    """
    k = blocks[0][0].shape[1]
    beta, counts, doc, place, gamma, drawn, docs, offset = [], [], [], [], [], [], 0, 0
    for weights, sizes, terms, n, seed in blocks:
        rng = np.random.default_rng(seed)
        picked = rng.random(len(sizes)) < rate
        entries = np.repeat(picked, sizes)
        drawn.append(int(picked.sum()))
        log_beta = digamma(weights) - digamma(weights.sum(axis=0))
        beta.append(np.exp(log_beta)[terms[entries]])
        counts.append(n[entries])
        doc.append(docs + np.repeat(np.arange(drawn[-1]), sizes[picked]))
        place.append(offset + terms[entries])
        gamma.append(rng.gamma(GAMMA_SHAPE, 1.0 / GAMMA_SHAPE, size=(drawn[-1], k)))
        docs, offset = docs + drawn[-1], offset + len(weights)
    if not docs:
        return np.zeros((offset, k)), drawn
    beta, counts, doc, place = (np.concatenate(x) for x in (beta, counts, doc, place))
    theta = topic_shares(beta, counts, doc, np.concatenate(gamma))[doc]
    found = theta * beta * (counts / (np.einsum("ij,ij->i", theta, beta) + 1e-100))[:, None]
    return np.stack([np.bincount(place, found[:, i], offset) for i in range(k)], axis=1), drawn


def top_terms(weights: np.ndarray, n: int = 5) -> list[tuple[int, int, int, float]]:
    """``(topic, rank, term_index, weight)`` of the ``n`` heaviest terms per topic of ``weights`` (vocabulary x k)."""
    out = []
    for topic, row in enumerate((weights / weights.sum(axis=0)).T):
        order = np.argsort(-row, kind="stable")[:n]
        out.extend((topic, rank + 1, int(j), float(row[j])) for rank, j in enumerate(order))
    return out
