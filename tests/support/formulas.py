"""NumPy reference implementations of networks and metrics, following their definitions directly."""

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def dense_layer(tensors, name, x):
    return x @ tensors[f"{name}/w"] + tensors[f"{name}/b"]


def deep_logits(tensors, x):
    for name in sorted(
        name[:-2] for name in tensors if name.startswith("layer") and "/w" in name
    ):
        x = np.maximum(dense_layer(tensors, name, x), 0)
    return dense_layer(tensors, "out", x)


def logits(tensors, x):
    x = np.array(x, float)
    wide_logits = dense_layer(tensors, "wide", x) if "wide/w" in tensors else 0
    return wide_logits + (deep_logits(tensors, x) if "out/w" in tensors else 0)


def to_dense_vector(entries, n_features=124):
    x = np.zeros(n_features)
    for id_, value in entries:
        x[id_] += value
    return x


def conv_relu(tensors, name, image):
    height, width, _ = image.shape
    padded = np.pad(image, ((1, 1), (1, 1), (0, 0)))
    total = tensors[f"{name}/b"]
    for i, j in np.ndindex(3, 3):
        total = (
            total + padded[i : i + height, j : j + width] @ tensors[f"{name}/w"][i, j]
        )
    return np.maximum(total, 0)


def max_pool(image):
    return np.max([image[i::4, j::4] for i, j in np.ndindex(4, 4)], axis=0)


def lstm(tensors, name, sequence):
    h = c = np.zeros((len(sequence[0]), len(tensors[f"{name}/b"]) // 4))
    for x in sequence:
        i, j, f, o = np.hsplit(dense_layer(tensors, name, np.hstack([x, h])), 4)
        c = c * sigmoid(f + 1) + sigmoid(i) * np.tanh(j)
        h = np.tanh(c) * sigmoid(o)
    return h


def gru(tensors, sequence):
    h = np.zeros((len(sequence[0]), len(tensors["cand/b"])))
    for x in sequence:
        r, u = np.hsplit(sigmoid(dense_layer(tensors, "gates", np.hstack([x, h]))), 2)
        h = u * h + (1 - u) * np.tanh(
            dense_layer(tensors, "cand", np.hstack([x, r * h]))
        )
    return h


def pairwise_auc(scores, is_positive):
    positives = scores[is_positive][:, None]
    negatives = scores[~is_positive]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def bucketed_auc(outputs, labels):
    buckets = np.maximum(np.ceil(199 * softmax(outputs)) - 1, 0)
    return pairwise_auc(buckets, np.eye(outputs.shape[1], dtype=bool)[labels])


def mean_loss(outputs, labels):
    return (
        np.logaddexp.reduce(outputs, axis=1) - outputs[np.arange(len(labels)), labels]
    ).mean()


def adagrad_steps(tensors, x, labels):
    """Yield a dense network's tensors after each full-batch Adagrad step (learning rate 0.01)."""
    hidden_layers = sorted(
        name[:-2] for name in tensors if name.startswith("layer") and "/w" in name
    )
    accumulators = dict.fromkeys(tensors, 0.1)
    while True:
        inputs = [x]
        for name in hidden_layers:
            inputs.append(np.maximum(dense_layer(tensors, name, inputs[-1]), 0))
        error = (softmax(logits(tensors, x)) - np.eye(2)[labels]) / len(labels)
        gradients = {"wide/w": x.T @ error, "wide/b": error.sum(axis=0)}
        for name, layer_input in zip(["out", *hidden_layers[::-1]], inputs[::-1]):
            gradients |= {
                f"{name}/w": layer_input.T @ error,
                f"{name}/b": error.sum(axis=0),
            }
            error = (
                error @ tensors[f"{name}/w"].T * (layer_input > 0)
                if layer_input is not x
                else None
            )
        accumulators = {
            name: accumulators[name] + gradients[name] ** 2 for name in tensors
        }
        tensors = {
            n: tensors[n] - 0.01 * gradients[n] / np.sqrt(accumulators[n])
            for n in tensors
        }
        yield tensors


def add_bias_column(x):
    """Prepend a column of ones so that the first row of a weight matrix acts as the bias."""
    return np.column_stack([np.ones(len(x)), x])


def descend(x, y, n_classes, optimizer, n_steps):
    """Fit zero-initialized linear classifier weights with full-batch steps (learning rate 0.01)."""
    x, lr = add_bias_column(x), 0.01
    w = m = v = s = z = np.zeros((x.shape[1], n_classes))
    acc = w + {"adagrad": 0.1, "ftrl": 0.1, "rmsprop": 1}.get(optimizer, 0)
    for t in range(1, n_steps + 1):
        g = x.T @ (softmax(x @ w) - np.eye(n_classes)[y]) / len(y)
        if optimizer in ("sgd", "sgd_decay"):
            w = w - lr * (0.96 ** ((t - 1) // 5) if optimizer == "sgd_decay" else 1) * g
        elif optimizer == "momentum":
            acc = 0.9 * acc + g
            w = w - lr * acc
        elif optimizer == "adagrad":
            acc = acc + g * g
            w = w - lr * g / acc**0.5
        elif optimizer == "rmsprop":
            acc = 0.9 * acc + 0.1 * g * g
            w = w - lr * g / (acc + 1e-10) ** 0.5
        elif optimizer == "adadelta":
            acc = 0.95 * acc + 0.05 * g * g
            update = g * (s + 1e-8) ** 0.5 / (acc + 1e-8) ** 0.5
            s = 0.95 * s + 0.05 * update * update
            w = w - lr * update
        elif optimizer == "adam":
            m = 0.9 * m + 0.1 * g
            v = 0.999 * v + 0.001 * g * g
            w = w - lr * (1 - 0.999**t) ** 0.5 / (1 - 0.9**t) * m / (v**0.5 + 1e-8)
        else:
            z = z + g - w * ((acc + g * g) ** 0.5 - acc**0.5) / lr
            acc = acc + g * g
            w = -lr * z / acc**0.5
    return w
