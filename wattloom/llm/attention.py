"""A multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance ``x`` in a bag is embedded as ``h = tanh(E x)`` and gets the attention weight ``softmax(w . (tanh(V h) *
sigmoid(U h)))`` within its bag. The bag score is a logistic function of the weighted sum of the embeddings. Only bags
are labelled, so instance importance is learned jointly with the classifier.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wattloom.llm.batches import positions_within_groups

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Activations from one forward pass. ``pooled`` and ``scores`` are per bag; the other fields are per instance."""

    inputs: np.ndarray
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and Adam optimiser hyperparameters."""

    embedding: int = 32
    attention: int = 16
    steps: int = 600
    bags_per_step: int = 96
    learning_rate: float = 0.01
    weight_penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class GatedAttention:
    """A trained model. Instances are rows of bytes, stored contiguously by bag; ``bag_sizes`` must all be positive."""

    weights: Weights

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Run a forward pass and return the bag scores with the intermediate activations."""
        weights = self.weights
        bag_offsets = np.cumsum(bag_sizes) - bag_sizes
        inputs = instances / 255 - weights["centre"]
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        content = np.tanh(embedded @ weights["content"])
        gate = _sigmoid(embedded @ weights["gate"])
        attn_logits = (content * gate) @ weights["relevance"]
        exp_logits = np.exp(
            attn_logits
            - np.repeat(np.maximum.reduceat(attn_logits, bag_offsets), bag_sizes)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, bag_offsets), bag_sizes
        )
        pooled = np.add.reduceat(embedded * attention[:, None], bag_offsets)
        scores = _sigmoid(pooled @ weights["score"] + weights["score_bias"])
        return ForwardPass(inputs, embedded, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean log loss over bags with respect to the trainable weights."""
        weights = self.weights
        inputs, embedded, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.repeat(d_logit, bag_sizes)[:, None] * weights["score"]
        d_attn_logits = attention * (
            (embedded - np.repeat(pooled, bag_sizes, axis=0)) * d_pooled
        ).sum(axis=1)
        d_gated = d_attn_logits[:, None] * weights["relevance"]
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_embedded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_preactivation = d_embedded * (1 - embedded**2)
        return {
            "embed": inputs.T @ d_preactivation,
            "embed_bias": d_preactivation.sum(axis=0),
            "content": embedded.T @ d_content,
            "gate": embedded.T @ d_gate,
            "relevance": (content * gate).T @ d_attn_logits,
            "score": pooled.T @ d_logit,
            "score_bias": d_logit.sum(keepdims=True),
        }

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> "GatedAttention":
        """Train on bags labelled 0 or 1. If the training set is empty, the model scores every bag 0.5."""
        rng = np.random.default_rng(config.seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        model = cls(
            {
                "centre": instances.sum(axis=0) / 255 / max(len(instances), 1),
                "embed": init_weights(instances.shape[1], config.embedding),
                "embed_bias": np.zeros(config.embedding),
                "content": init_weights(config.embedding, config.attention),
                "gate": init_weights(config.embedding, config.attention),
                "relevance": init_weights(config.attention),
                "score": np.zeros(config.embedding),
                "score_bias": np.log(
                    [(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]
                ),
            }
        )
        bag_offsets = np.cumsum(bag_sizes) - bag_sizes
        first_moment = {}
        second_moment = {}
        for step in range(1, config.steps + 1 if len(labels) else 0):
            bag_ids = rng.integers(len(labels), size=config.bags_per_step)
            batch = instances[
                np.repeat(bag_offsets[bag_ids], bag_sizes[bag_ids])
                + positions_within_groups(bag_sizes[bag_ids])
            ]
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, gradient in model.gradients(
                batch, bag_sizes[bag_ids], labels[bag_ids]
            ).items():
                if name in ("embed", "score"):
                    gradient = gradient + config.weight_penalty * model.weights[name]
                first_moment[name] = 0.9 * first_moment.get(name, 0) + 0.1 * gradient
                second_moment[name] = (
                    0.99 * second_moment.get(name, 0) + 0.01 * gradient**2
                )
                denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
                model.weights[name] -= (
                    learning_rate * first_moment[name] / (1 - 0.9**step) / denominator
                )
        return model

    def to_json(self) -> str:
        """Serialize the weights to a JSON string."""
        return json.dumps(
            {name: values.tolist() for name, values in self.weights.items()}
        )

    @classmethod
    def from_json(cls, json_str: str) -> "GatedAttention":
        """Load a model serialized by :meth:`to_json`."""
        return cls(
            {name: np.array(values) for name, values in json.loads(json_str).items()}
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
