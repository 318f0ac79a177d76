"""A small causal self-attention model of subword ids, trained and run in numpy.

A token's vector plus what one attention head gathers from the tokens before it gives the class of the next token
by a softmax; within its class a token has its share of the training tokens. Texts are laid out in blocks of BLOCK
places. A block attends to itself and the block before, masked to earlier places of the same text, so that windows
of two blocks overlap by one and every token is scored once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 16
WIDTH = 16
CLASSES = 128
#: Places whose classes are weighed at once, few enough for a processor's cache.
SOFTMAX = 256
#: Scales logits for powers of two, which take half the time of powers of e.
LOG2_E = np.float32(np.log2(np.e))
#: The score of a place that is not attended to; no other is larger than its opposite.
MASKED = -40


@dataclass
class AttentionModel:
    """`weights`: token vectors, query, key and value matrices, a bias per distance, output matrix and bias.
    `within` is a token's log10 share of its class `classes`, and `begun` the number of words, ends of texts among them,
    that begin with each class. The last id ends a text, and precedes each."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    within: np.ndarray
    begun: np.ndarray


def _laid_out(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets in blocks, whether a place holds a target, and whether a block begins a text.

    `ids` has the texts' tokens, each text closed by `end`; a text's inputs are `end` and all its tokens but the last.
    """
    lengths = np.diff(offsets)
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    place = np.arange(len(ids)) + np.repeat(first * BLOCK - offsets[:-1], lengths)
    shape = int(blocks.sum()) * BLOCK
    inputs, targets, used = np.full(shape, end, dtype=np.int32), np.full(shape, end, dtype=np.int32), np.zeros(shape, dtype=bool)
    targets[place] = ids
    used[place] = True
    inputs[1:] = targets[:-1]
    begins = np.zeros(shape // BLOCK, dtype=bool)
    begins[first[lengths > 0]] = True
    inputs.reshape(-1, BLOCK)[begins, 0] = end
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), used.reshape(-1, BLOCK), begins


def _with_before(rows: np.ndarray) -> np.ndarray:
    """Each block's rows behind those of the block before it, without copying. BLOCK rows stand before the first block."""
    down, right = rows.strides
    return np.ndarray((len(rows) // BLOCK - 1, 2 * BLOCK, rows.shape[1]), rows.dtype, rows, strides=(BLOCK * down, down, right))


def _turned(rows: np.ndarray) -> np.ndarray:
    """The same as columns, copied, since a product reads them faster that way."""
    columns = np.ascontiguousarray(rows.T)
    down, right = columns.strides
    return np.ndarray((len(rows) // BLOCK - 1, len(columns), 2 * BLOCK), rows.dtype, columns, strides=(BLOCK * right, down, right))


#: Where each place's classes begin.
_FIRST = np.arange(SOFTMAX) * CLASSES
_DISTANCE = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :]


def _distance_bias(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.where(_DISTANCE >= 0, w["distance"][np.maximum(_DISTANCE, 0)], MASKED).astype(np.float32)


def _forward(w: dict[str, np.ndarray], inputs: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Token vectors, queries, keys, values, attention before it is divided by its sum, what it gathers, that sum, and the
    states that predict the next class. Keys and values begin with a block of zeros; a one follows each value."""
    x = w["token"].take(inputs, axis=0)
    flat = x.reshape(-1, WIDTH)
    keys, values = np.zeros((BLOCK + len(flat), WIDTH), x.dtype), np.zeros((BLOCK + len(flat), WIDTH + 1), x.dtype)
    np.matmul(flat, w["key"], out=keys[BLOCK:])
    values[BLOCK:, :-1] = flat @ w["value"]
    values[:, -1] = 1
    q = (flat @ w["query"]).reshape(x.shape)
    attention = q @ _turned(keys)
    attention += _distance_bias(w)
    attention[begins, :, :BLOCK] = MASKED
    if attention.max(initial=0) > -MASKED:
        np.minimum(attention, -MASKED, out=attention)
    np.exp(attention, out=attention)
    gathered = attention @ _with_before(values)
    total = gathered[..., WIDTH:]
    gathered = gathered[..., :WIDTH] / total
    return x, q, keys, values, attention, gathered, total, x + gathered


def log10_probabilities(model: AttentionModel, ids: np.ndarray, offsets: np.ndarray, end: int, step: int = 128) -> np.ndarray:
    """The log10 probability of each token of texts that `end` closes, given those before it."""
    inputs, targets, used, begins = _laid_out(ids, offsets, end)
    w, ones = model.weights, np.ones(CLASSES, np.float32)
    output, bias = w["output"] * LOG2_E, w["bias"] * LOG2_E
    own, total = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
    classes, done = model.classes[ids], 0
    for first in range(0, len(inputs), step):
        before = min(first, 1)  # the block before is context only
        part = slice(first - before, first + step)
        states = _forward(w, inputs[part], begins[part])[-1][before:][used[first : first + step]]
        for at in range(0, len(states), SOFTMAX):
            logits = states[at : at + SOFTMAX] @ output
            logits += bias
            now = slice(done, done + len(logits))
            own[now] = logits.ravel().take(_FIRST[: len(logits)] + classes[now])
            total[now] = np.exp2(logits, out=logits) @ ones
            done += len(logits)
    return (own - np.log2(total)) * np.float32(np.log10(2)) + model.within[ids]


def _numbered(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that occur, and each token's place in them."""
    seen = np.flatnonzero(np.bincount(ids, minlength=end + 1))
    places = np.zeros(end + 1, dtype=np.int64)
    places[seen] = np.arange(len(seen))
    return seen, places[ids]


def neighbour_signs(size: int) -> np.ndarray:
    """Random whole numbers for each token, so that their sums do not depend on an order."""
    return np.rint(np.random.default_rng(7).standard_normal((size, 24)) * 1024).astype(np.int64)


def neighbour_sums(ids: np.ndarray, end: int, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of texts that `end` closes, and for each its count and the sums of `signs` of the tokens before and
    after it. The sums of all parts of a corpus add up to those of the whole."""
    seen, place = _numbered(np.append(end, ids), end)
    pairs, counts = np.unique(place[:-1] * len(seen) + place[1:], return_counts=True)
    first, second = pairs // len(seen), pairs % len(seen)
    own = signs[seen]
    sums = [np.bincount(second, counts, len(seen))]
    sums += [np.bincount(second, counts * own[first, c], len(seen)) for c in range(own.shape[1])]
    sums += [np.bincount(first, counts * own[second, c], len(seen)) for c in range(own.shape[1])]
    return seen, np.stack(sums, axis=1).astype(np.int64)


def _token_classes(counts: np.ndarray, profile: np.ndarray) -> np.ndarray:
    """Classes of tokens with like neighbours, by k-means on random projections; unseen tokens are spread evenly."""
    seen = np.flatnonzero(counts)
    if not len(seen):
        return np.arange(len(counts)) % CLASSES
    rows = (profile[seen] / 1024 / np.maximum(counts[seen], 1)[:, None] ** 0.75).astype(np.float32)
    centres = rows[np.argsort(-counts[seen], kind="stable")][:CLASSES]
    for _ in range(8):
        nearest = (np.square(centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        sums = np.stack([np.bincount(nearest, rows[:, c], len(centres)) for c in range(rows.shape[1])], axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    classes = np.arange(len(counts)) % CLASSES
    classes[seen] = nearest
    return classes


def untrained(sums: np.ndarray, words: np.ndarray) -> AttentionModel:
    """A model with the classes and shares that follow from every token's `neighbour_sums` and the number of `words` that
    begin with it, and random weights."""
    rng = np.random.default_rng(11)
    counts, size = sums[:, 0], len(sums)
    classes = _token_classes(counts, sums[:, 1:])
    share = counts + 0.02
    within = np.log10(share / np.bincount(classes, share, CLASSES)[classes]).astype(np.float32)
    frequency = np.bincount(classes, counts, CLASSES) + 1.0
    w = {"token": rng.standard_normal((size, WIDTH)) * 0.3, "distance": np.zeros(2 * BLOCK), "output": rng.standard_normal((WIDTH, CLASSES)) * 0.1, "bias": np.log(frequency / frequency.sum())}
    w |= {name: rng.standard_normal((WIDTH, WIDTH)) * 0.2 for name in ("query", "key", "value")}
    return AttentionModel({name: value.astype(np.float32) for name, value in w.items()}, classes.astype(np.int32), within, np.bincount(classes, words, CLASSES))


def train(model: AttentionModel, ids: np.ndarray, offsets: np.ndarray, end: int, passes: int, rate: float, batch: int = 128) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Weights after `passes` over texts laid out as in `log10_probabilities`, by Adam on the cross-entropy of the next
    class. Of the token vectors only those of the returned tokens, the ones that occur, are given."""
    rng = np.random.default_rng(12)
    seen, place = _numbered(np.append(ids, end), end)
    classes = model.classes[seen]
    start = model.weights | {"token": model.weights["token"][seen]}
    # All weights lie in one row, so that a step takes a few operations for all of them together.
    borders = np.cumsum([0, *(value.size for value in start.values())])
    row = np.concatenate([value.ravel() for value in start.values()])

    def parts(row: np.ndarray) -> dict[str, np.ndarray]:
        return {name: row[a:b].reshape(value.shape) for (name, value), a, b in zip(start.items(), borders, borders[1:])}

    grad, mean, square, change = (np.zeros_like(row) for _ in range(4))
    w, grads = parts(row), parts(grad)
    inputs, targets, used, begins = _laid_out(place[:-1], offsets, int(place[-1]))
    steps = passes * -(-len(inputs) // batch)
    done = 0
    for _ in range(passes):
        for first in rng.permutation(np.arange(0, len(inputs), batch)):
            part = slice(first, first + batch)
            for name, value in _gradients(w, inputs[part], classes[targets[part]], used[part], begins[part]).items():
                grads[name][...] = value
            done += 1
            now = rate * min(1, done / 20) * (1 - done / (steps + 1))
            # Decayed sums of the gradients and their squares, a tenth and a hundredth of which are the means.
            mean *= np.float32(0.9)
            mean += grad
            np.multiply(grad, grad, out=grad)
            square *= np.float32(0.99)
            square += grad
            np.sqrt(square, out=change)
            change *= np.float32(np.sqrt(0.01 / (1 - 0.99**done)))
            change += np.float32(1e-8)
            np.divide(mean, change, out=change)
            change *= np.float32(now * 0.1 / (1 - 0.9**done))
            row -= change
    return seen, w


def _gradients(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, used: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of the mean cross-entropy by every weight."""
    x, q, keys, values, attention, gathered, sums, state = _forward(w, inputs, begins)
    share = (used.ravel() / np.float32(max(1, used.sum()))).astype(np.float32)
    # The bias is the output of a state that is always one.
    states = np.ones((inputs.size, WIDTH + 1), np.float32)
    states[:, :-1] = state.reshape(-1, WIDTH)
    output, back = np.concatenate((w["output"], w["bias"][None])) * LOG2_E, np.ascontiguousarray(w["output"].T)
    # Behind each state's gradient stands what keeps the sum of its attention at one.
    d_state, d_output, ones = np.empty_like(states), np.zeros_like(output), np.ones(CLASSES, np.float32)
    targets = targets.ravel()
    for first in range(0, len(states), SOFTMAX):
        part = slice(first, first + SOFTMAX)
        wrong = states[part] @ output
        np.exp2(wrong, out=wrong)
        total = wrong @ ones
        wrong.ravel()[_FIRST[: len(wrong)] + targets[part]] -= total
        scale = (share[part] / total)[:, None]
        np.multiply(wrong @ back, scale, out=d_state[part, :-1])
        d_output += (states[part] * scale).T @ wrong

    def times(a: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return a.reshape(-1, WIDTH) @ matrix.T

    def outer(a: np.ndarray) -> np.ndarray:
        return x.reshape(-1, WIDTH).T @ a.reshape(-1, WIDTH)

    def folded(both: np.ndarray) -> np.ndarray:
        own = both[:, BLOCK:].copy()
        own[:-1] += both[1:, :BLOCK]
        return own

    d_x = d_state[:, :-1].copy()
    d_state = d_state.reshape(*x.shape[:2], WIDTH + 1)
    d_state[..., -1] = -np.einsum("bik,bik->bi", d_state[..., :-1], gathered)
    d_state /= sums
    d_scores = d_state @ _turned(values)
    d_scores *= attention
    d_q, d_k, d_v = d_scores @ _with_before(keys), folded(d_scores.transpose(0, 2, 1) @ q), folded(attention.transpose(0, 2, 1) @ d_state[..., :-1])
    d_x += times(d_q, w["query"])
    d_x += times(d_k, w["key"])
    d_x += times(d_v, w["value"])
    places = inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    token = np.bincount(places.ravel(), d_x.ravel(), w["token"].size).reshape(-1, WIDTH)
    distance = np.bincount(np.maximum(_DISTANCE, 0).ravel(), np.where(_DISTANCE >= 0, d_scores.sum(axis=0), 0).ravel(), 2 * BLOCK)
    return {"token": token, "distance": distance, "output": d_output[:-1], "bias": d_output[-1], "query": outer(d_q), "key": outer(d_k), "value": outer(d_v)}
