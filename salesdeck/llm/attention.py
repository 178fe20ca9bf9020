"""A small causal self-attention language model over subword ids in numpy.

Every id of the context has an embedding of its own, the sum of three: of its class, its high
and its low byte. The next id is predicted in three steps: one of 32 groups of classes, one of
the group's 16 classes, and the id's share of its class. The first two start from corpus bigram
counts, to which one attention layer adds what it takes from the context; the share comes from
corpus counts. The most frequent ids have a class each, the rest share classes of about equal weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SINGLES, SHARED = 448, 64
CLASSES = SINGLES + SHARED
IN_GROUP = 16
GROUPS = CLASSES // IN_GROUP
IDS = 1 << 16
START = IDS - 1  # the id before the first token; its class is CLASSES
WINDOW, FRESH, WIDTH = 64, 48, 16
SHAPES = {
    "class": (CLASSES + 1, WIDTH), "high": (256, WIDTH), "low": (256, WIDTH), "place": (WINDOW, WIDTH),
    "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
    "group": (WIDTH, GROUPS), "member": (GROUPS, WIDTH, IN_GROUP),
}
EARLIER = np.tri(WINDOW, dtype=np.float32)


def classes_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every id and log10 of its share of the class, from the ids' corpus counts."""
    weight = counts + 0.5
    order = np.argsort(-weight, kind="stable")
    rest = weight[order[SINGLES:]]
    group = np.arange(len(counts))
    group[SINGLES:] = SINGLES + np.minimum(SHARED * (np.cumsum(rest) - rest) // rest.sum(), SHARED - 1)
    of_id = np.empty(len(counts), np.int32)
    of_id[order] = group
    total = np.bincount(of_id, weight, CLASSES)
    return of_id, np.log10(weight / np.maximum(total[of_id], 1e-9))


@dataclass(frozen=True)
class Counts:
    """What corpus counts say about the next class."""

    of_id: np.ndarray  # class of every id
    groups: np.ndarray  # log probability of each group after each class
    members: np.ndarray  # log probability of each class within its group after each class


def counts_of(of_id: np.ndarray, pairs: np.ndarray) -> Counts:
    """From the classes of the ids and how often each class (columns) follows each class or the start (rows)."""
    base = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * CLASSES)
    strength = 20.0
    p = (pairs + strength * base) / (pairs.sum(axis=1, keepdims=True) + strength)
    p = p.reshape(-1, GROUPS, IN_GROUP)
    groups = p.sum(axis=2)
    classes = np.full(IDS, CLASSES, np.int32)
    classes[: len(of_id)] = of_id
    return Counts(classes, np.log(groups).astype(np.float32), np.log(p / groups[:, :, None]).astype(np.float32))


def first_weights() -> np.ndarray:
    """Random weights with no say in the prediction yet."""
    rng = np.random.default_rng(1)
    parts = {n: rng.normal(0, 0.3, s).astype(np.float32) for n, s in SHAPES.items()}
    parts["group"][:] = parts["member"][:] = 0
    return np.concatenate([p.ravel() for p in parts.values()])


def _parts(weights: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
    return {n: p.reshape(s) for (n, s), p in zip(SHAPES.items(), np.split(weights, ends[:-1]), strict=True)}


@dataclass
class Windows:
    """Overlapping windows over several texts; ``fresh`` marks each token in just one of them."""

    inputs: np.ndarray
    targets: np.ndarray
    fresh: np.ndarray
    at: np.ndarray  # place of each target among all tokens of the texts

    def __getitem__(self, rows) -> Windows:
        return Windows(self.inputs[rows], self.targets[rows], self.fresh[rows], self.at[rows])


def windows(texts: list[np.ndarray]) -> Windows:
    """Windows over the id sequences ``texts``, none of them empty."""
    sizes = np.array([len(t) for t in texts])
    flat = np.concatenate([x for t in texts for x in ([START], t)]).astype(np.int32)
    first = np.cumsum(sizes + 1) - sizes - 1
    n = 1 + np.maximum(0, -(-(sizes - WINDOW) // FRESH))
    text = np.repeat(np.arange(len(texts)), n)
    start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * FRESH
    step = np.arange(WINDOW)
    place = start[:, None] + step
    inside = place < sizes[text][:, None]
    at = np.minimum(first[text][:, None] + place, len(flat) - 2)
    fresh = inside & ((start == 0)[:, None] | (step >= WINDOW - FRESH))
    return Windows(np.where(inside, flat[at], 0), np.where(inside, flat[at + 1], 0), fresh, at - text[:, None])


def _attend(w: dict[str, np.ndarray], counts: Counts, inputs: np.ndarray):
    x = w["class"][counts.of_id[inputs]] + w["high"][inputs >> 8] + w["low"][inputs & 255] + w["place"]
    q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
    a = (q * WIDTH**-0.5) @ k.transpose(0, 2, 1)
    np.clip(a, -60, 60, out=a)  # so that neither the exponentials nor their sum leave the range of numbers
    np.exp(a, out=a)
    a *= EARLIER
    a /= a.sum(axis=2, keepdims=True)
    return x, q, k, v, a, a @ v


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def _predict(w: dict[str, np.ndarray], counts: Counts, z: np.ndarray, before: np.ndarray, targets: np.ndarray):
    """Log probabilities of all groups and of the classes in each target's group, and the target's place in both."""
    last = counts.of_id[before]
    group, member = np.divmod(counts.of_id[targets], IN_GROUP)
    groups = _log_softmax(counts.groups[last] + z @ w["group"])
    members = _log_softmax(counts.members[last, group] + (z[:, None] @ w["member"][group])[:, 0])
    row = np.arange(len(z))
    return groups, members, (row, group), (row, member)


def log10_of_classes(weights: np.ndarray, counts: Counts, batch: Windows, rows: int = 48) -> np.ndarray:
    """log10 probability of every token's class, in the order of the tokens."""
    w, result = _parts(weights), np.zeros(int(batch.fresh.sum()), np.float64)
    for i in range(0, len(batch.inputs), rows):
        part = batch[i : i + rows]
        seen = part.fresh
        z = _attend(w, counts, part.inputs)[5][seen]
        groups, members, group, member = _predict(w, counts, z, part.inputs[seen], part.targets[seen])
        result[part.at[seen]] = (groups[group].astype(np.float64) + members[member]) / np.log(10)
    return result


def _summed(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sums of ``rows`` by their place ``at`` among ``size``."""
    cells = at[:, None] * WIDTH + np.arange(WIDTH)
    return np.bincount(cells.ravel(), rows.ravel(), size * WIDTH).reshape(size, WIDTH)


def gradient(weights: np.ndarray, counts: Counts, batch: Windows) -> tuple[float, np.ndarray]:
    """Mean negative log likelihood of the fresh tokens' classes and its gradient."""
    w = _parts(weights)
    x, q, k, v, a, z = _attend(w, counts, batch.inputs)
    seen = batch.fresh
    fresh = z[seen]
    groups, members, group, member = _predict(w, counts, fresh, batch.inputs[seen], batch.targets[seen])
    loss = -float((groups[group] + members[member]).mean())
    # From here on both hold the gradient of their logits.
    for p, own in ((groups, group), (members, member)):
        np.exp(p, out=p)
        p[own] -= 1
        p /= len(p)
    spread = np.zeros((len(fresh), GROUPS, IN_GROUP), members.dtype)
    spread[group] = members
    g = {"group": fresh.T @ groups, "member": (fresh.T @ spread.reshape(len(fresh), -1)).reshape(WIDTH, GROUPS, IN_GROUP).transpose(1, 0, 2)}
    dz = np.zeros_like(z)
    dz[seen] = groups @ w["group"].T + (w["member"][group[1]] @ members[:, :, None])[:, :, 0]
    da = dz @ v.transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(axis=2, keepdims=True)) * WIDTH**-0.5
    dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dz
    flat = x.reshape(-1, WIDTH)
    for name, d in (("query", dq), ("key", dk), ("value", dv)):
        g[name] = flat.T @ d.reshape(-1, WIDTH)
    dx = dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    g["place"] = dx.sum(axis=0)
    flat, ids = dx.reshape(-1, WIDTH), batch.inputs.ravel()
    for name, at in (("class", counts.of_id[ids]), ("high", ids >> 8), ("low", ids & 255)):
        g[name] = _summed(at, flat, SHAPES[name][0])
    return loss, np.concatenate([g[n].ravel() for n in SHAPES]).astype(weights.dtype)


class Trainer:
    """Adam steps over batches of windows."""

    def __init__(self, weights: np.ndarray, counts: Counts, rate: float = 0.01):
        self.weights, self.counts, self.rate = weights.copy(), counts, rate
        self.mean, self.square, self.steps, self.seen = np.zeros_like(weights), np.zeros_like(weights), 0, 0

    def learn(self, batch: Windows, rows: int = 16) -> None:
        for i in range(0, len(batch.inputs), rows):
            part = batch[i : i + rows]
            _, g = gradient(self.weights, self.counts, part)
            self.steps += 1
            self.seen += int(part.fresh.sum())
            self.mean += 0.1 * (g - self.mean)
            self.square += 0.01 * (g * g - self.square)
            mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
            self.weights -= self.rate * mean / (np.sqrt(square) + 1e-8)
