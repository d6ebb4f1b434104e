"""A small causal self-attention model over subword ids, trained and run in numpy.

The model reads a window of subwords and predicts the class of each next one; classes gather
subwords that keep the same company.  Which subword of the class follows is told by counts from the
whole training corpus, given the subword before it in the same word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 32
#: Subwords that a later window scores; the others give it context.
STRIDE = 24
WIDTH = 24
CLASSES = 64
#: Windows scored at once; few enough that their numbers stay in a core's cache.
BATCH = 128
#: Exponents are kept within this when scoring, so no row needs its largest one taken off first.
LARGEST = np.float32(60)

_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
_VISIBLE = np.tri(WINDOW, dtype=np.float32)


def keep_memory() -> None:
    """Let this process keep freed arrays of a few MB, which each step takes again.

    The C library gives memory back to the system at once until it has seen a large block freed;
    taking it again costs about a third of a step.  The block itself is never touched.
    """
    np.empty(16 << 20, np.uint8)


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x @ w`` as one product of flat matrices, which is faster than one for each window."""
    return (x.reshape(-1, x.shape[-1]) @ w).reshape(*x.shape[:-1], -1)


@dataclass
class Attention:
    """Predicts the class of the next subword; id ``start`` stands before a text."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        h = w["embed"][x] + w["place"]
        q, k, v = (_times(h, w[name]) for name in ("q", "k", "v"))
        a = q @ k.transpose(0, 2, 1)
        a *= np.float32(WIDTH**-0.5)
        a = _softmax(a + _MASK)
        o = a @ v
        z = h + _times(o, w["out"])
        return h, q, k, v, a, o, z, _softmax(_times(z, w["class"]) + w["bias"])

    def log_probabilities(self, x: np.ndarray, y: np.ndarray, first: int) -> np.ndarray:
        """Of the classes ``y`` that follow the places from ``first`` on; the places before only give context."""
        w = self.weights
        h = w["embed"][x] + w["place"]
        late = h[:, first:]
        q = (late.reshape(-1, WIDTH) @ (w["q"] * np.float32(WIDTH**-0.5))).reshape(late.shape)
        k = (h.reshape(-1, WIDTH) @ w["k"]).reshape(h.shape)
        # A last column of ones adds up the weights, by which their sum is divided.
        v = np.ones((*x.shape, WIDTH + 1), np.float32)
        v[..., :-1] = (h.reshape(-1, WIDTH) @ (w["v"] @ w["out"])).reshape(h.shape)
        a = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(a, -LARGEST, LARGEST, out=a), out=a)
        a *= _VISIBLE[first:]
        o = a @ v
        z = late + o[..., :-1] / o[..., -1:]
        scores = z.reshape(-1, WIDTH) @ w["class"] + w["bias"]
        np.clip(scores, -LARGEST, LARGEST, out=scores)
        chosen = scores[np.arange(len(scores)), y.ravel()]
        return (chosen - np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))).reshape(y.shape)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy of the next classes ``y``."""
        w, n, scale = self.weights, x.size, np.float32(WIDTH**-0.5)
        # Queries, keys and values stand side by side, so one product makes all three.
        joint = np.concatenate([w["q"] * scale, w["k"], w["v"]], axis=1)
        by_window = lambda flat: flat.reshape(*x.shape, -1)
        parts = lambda flat: (by_window(flat[:, low : low + WIDTH]) for low in (0, WIDTH, 2 * WIDTH))
        h = (w["embed"][x] + w["place"]).reshape(n, WIDTH)
        qkv = h @ joint
        q, k, v = parts(qkv)
        a = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(a, -LARGEST, LARGEST, out=a), out=a)
        a *= _VISIBLE
        a /= a @ np.ones((WINDOW, 1), np.float32)
        o = (a @ v).reshape(n, WIDTH)
        z = h + o @ w["out"]
        p = z @ w["class"]
        p += w["bias"]
        np.exp(np.clip(p, -LARGEST, LARGEST, out=p), out=p)
        p /= p @ np.full((CLASSES, 1), n, np.float32)
        p[np.arange(n), y.ravel()] -= np.float32(1 / n)

        dz = p @ w["class"].T
        do = dz @ w["out"].T
        ds = by_window(do) @ v.transpose(0, 2, 1)
        ds -= by_window(np.einsum("ij,ij->i", do, o))
        ds *= a
        dqkv = np.empty_like(qkv)
        dq, dk, dv = parts(dqkv)
        np.matmul(ds, k, out=dq)
        np.matmul(ds.transpose(0, 2, 1), q, out=dk)
        np.matmul(a.transpose(0, 2, 1), by_window(do), out=dv)
        dh = dz + dqkv @ joint.T
        joint = h.T @ dqkv
        at = x.reshape(n, 1).astype(np.int64) * WIDTH + np.arange(WIDTH)
        embed = np.bincount(at.ravel(), dh.ravel(), w["embed"].size).astype(np.float32).reshape(-1, WIDTH)
        return {"embed": embed, "place": by_window(dh).sum(axis=0), "q": joint[:, :WIDTH] * scale, "k": joint[:, WIDTH : 2 * WIDTH], "v": joint[:, 2 * WIDTH :], "out": o.T @ dz, "class": z.T @ p, "bias": p.sum(axis=0)}


def train(windows: np.ndarray, classes: np.ndarray, ids: int, steps: int = 1200) -> Attention:
    """Fit to windows of ``WINDOW`` + 1 ids, each starting with what stands before the first prediction."""
    rng = np.random.default_rng(5)
    shapes = {"embed": (ids, WIDTH), "place": (WINDOW, WIDTH), **{x: (WIDTH, WIDTH) for x in ("q", "k", "v", "out")}, "class": (WIDTH, CLASSES), "bias": (CLASSES,)}
    model = Attention({name: (rng.normal(size=shape) * (0.3 if name == "embed" else 0.1)).astype(np.float32) for name, shape in shapes.items()})
    first = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    second = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    for step in range(1, (steps if len(windows) else 0) + 1):
        chosen = windows[rng.integers(0, len(windows), 48)]
        rate = 0.01 * min(1, step / 50, 1.2 * (1 - step / (steps + 1)))
        for name, g in model.gradients(chosen[:, :-1], classes[chosen[:, 1:]]).items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            corrected = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8
            model.weights[name] -= (rate / (1 - 0.9**step) * first[name] / corrected).astype(np.float32)
    return model


def refine(model: Attention, windows: np.ndarray, classes: np.ndarray, rate: float) -> Attention:
    """A copy of the model that has learned from each of the windows once."""
    weights = {name: w.copy() for name, w in model.weights.items()}
    copy, second = Attention(weights), {name: np.zeros_like(w) for name, w in weights.items()}
    order = np.random.default_rng(7).permutation(len(windows))
    for step, low in enumerate(range(0, len(order), BATCH), 1):
        chosen = windows[order[low : low + BATCH]]
        for name, g in copy.gradients(chosen[:, :-1], classes[chosen[:, 1:]]).items():
            second[name] += 0.01 * (g * g - second[name])
            weights[name] -= (rate * min(1, step / 20) * g / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return copy


def class_log_probabilities(model: Attention, ids: np.ndarray, bounds: np.ndarray, start: int, classes: np.ndarray) -> np.ndarray:
    """Log probability of each subword's class given the subwords before it in its text.

    Text i is ``ids[bounds[i]:bounds[i + 1]]``.  Long texts are read in overlapping windows, in which
    each subword is scored once, with at least ``WINDOW - STRIDE`` subwords of context where the text
    has them.
    """
    out = np.zeros(len(ids), np.float32)
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    for windows, first in ((begin == 0, 0), (begin > 0, WINDOW - STRIDE)):
        texts, begins = text[windows], begin[windows]
        for low in range(0, len(texts), BATCH):
            t, b = texts[low : low + BATCH], begins[low : low + BATCH]
            at = b[:, None] + np.arange(WINDOW)
            inside = at < lengths[t][:, None]
            target = np.where(inside, bounds[t][:, None] + at, 0)
            before = np.where(at > 0, ids[np.maximum(target - 1, 0)], start)
            scored, target = inside[:, first:], target[:, first:]
            out[target[scored]] = model.log_probabilities(before, classes[ids[target]], first)[scored]
    return out


def company(windows: np.ndarray, ids: int) -> np.ndarray:
    """How often each id stands up to three places before each other one."""
    near = np.zeros(ids * ids, np.int64)
    for gap in (1, 2, 3):
        near += np.bincount((windows[:, :-gap].astype(np.int64) * ids + windows[:, gap:]).ravel(), minlength=ids * ids)
    return near.reshape(ids, ids)


def group_by_company(near: np.ndarray) -> np.ndarray:
    """Put ids that stand near the same others, as counted by :func:`company`, into one of ``CLASSES`` classes."""
    rng = np.random.default_rng(3)
    ids = len(near)
    near = (near + near.T).astype(np.float32)
    seen = near.sum(axis=1, keepdims=True) + 1
    near = np.sqrt(near / seen) - np.sqrt(seen.T / seen.sum())
    mixed = near @ rng.normal(size=(ids, 40)).astype(np.float32)
    basis, _ = np.linalg.qr(near @ (near.T @ mixed))
    points = near @ (near.T @ basis)
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-9
    centres = points[np.argsort(-seen[:, 0], kind="stable")[:CLASSES]]
    for _ in range(15):
        own = (points @ centres.T).argmax(axis=1)
        for c in np.unique(own):
            centres[c] = points[own == c].sum(axis=0)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    return own
