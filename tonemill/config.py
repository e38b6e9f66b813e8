"""Settings shared by every job: column names, cleaning flags and training options."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

DEFAULT_THRESHOLD = 0.5
DEFAULT_SEED = 42
# Default names for class 0 and class 1; can be overridden per corpus.
SENTIMENTS = ("negative", "positive")

# Default stop words: English pronouns, auxiliaries, function words and their contractions.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself yourselves
    he him his himself she she's her hers herself it it's its itself they them their theirs themselves
    what which who whom this that that'll these those am is are was were be been being have has had
    having do does did doing a an the and but if or because as until while of at by for with about
    against between into through during before after above below to from up down in out on off over
    under again further then once here there when where why how all each few more most other some such
    no nor not only own same so than too very s t can will just don don't should should've now d ll m o
    re ve y ain aren aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't haven
    haven't isn isn't ma mightn mightn't mustn mustn't needn needn't shan shan't shouldn shouldn't wasn
    wasn't weren weren't won won't wouldn wouldn't
    """.split())


@dataclass(frozen=True)
class CorpusColumns:
    """Unique key, text and label column names for a corpus, plus its positive label and class names."""

    id: str = "review_id"
    text: str = "review"
    label: str = "sentiment"
    positive: str | int | bool = "positive"
    class_names: tuple[str, str] = SENTIMENTS


@dataclass(frozen=True)
class Cleaning:
    """Text cleaning steps, in execution order. ``stem`` is skipped when ``lemmatize`` is enabled."""

    remove_html: bool = True
    lowercase: bool = True
    remove_special: bool = True
    remove_stop: bool = False
    lemmatize: bool = False
    stem: bool = False
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS

    @classmethod
    def from_dict(cls, config: dict[str, Any]) -> Cleaning:
        return cls(**{**config, "stop_words": tuple(config["stop_words"])})


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(settings, name)
        if value is not None and value <= 0:
            raise ValueError(f"{name} must be positive, got {value}")


@dataclass(frozen=True)
class Preparation:
    """Settings for splitting a corpus and encoding it as token ID sequences.

    ``max_words`` includes the padding and out-of-vocabulary IDs, leaving room for ``max_words - 2`` words.
    ``test_size`` and ``val_size`` are fractions of the whole corpus.
    """

    max_words: int = 10_000
    max_len: int = 200
    test_size: float = 0.2
    val_size: float = 0.1
    seed: int = DEFAULT_SEED
    cleaning: Cleaning = Cleaning()

    def __post_init__(self) -> None:
        _require_positive(self, "max_len")
        if self.max_words < 2:
            raise ValueError(f"max_words must be at least 2, got {self.max_words}")
        if (
            min(self.test_size, self.val_size) < 0
            or self.test_size + self.val_size >= 1
        ):
            raise ValueError(
                "test_size and val_size must not be negative and must leave rows to train on"
            )

    @classmethod
    def from_dict(cls, config: dict[str, Any]) -> Preparation:
        return cls(**{**config, "cleaning": Cleaning.from_dict(config["cleaning"])})


@dataclass(frozen=True)
class StoppingRules:
    """Settings for early stopping and learning rate reduction, both based on validation loss."""

    stop_patience: int = 5
    rate_patience: int = 3
    rate_min_gain: float = 1e-4
    rate_factor: float = 0.5
    min_rate: float = 1e-6


@dataclass(frozen=True)
class Training:
    """Hyperparameters for training an iterative model. All are independent of the row count.

    An epoch runs up to ``steps_per_epoch`` iterations of MLlib's L-BFGS, each a full pass over the training set.
    Training has converged once the objective's relative improvement over half an epoch is at most ``tolerance``.
    Later epochs run a single iteration, unless ``stop_on_convergence`` ends training at that point.
    ``learning_rate`` scales each epoch's weight update. ``batch_size`` is the perceptron's block size in rows.

    For regression models, the L2 ``penalty`` applies per n-gram size to the summed loss, so its effect weakens as
    the dataset grows. Multi-word n-grams are hashed into ``2 ** hash_bits`` features. Setting ``rules`` to ``None``
    disables early stopping, learning rate reduction and restoring weights from an earlier epoch.
    """

    embedding_dim: int = 128
    batch_size: int = 64
    epochs: int = 10
    steps_per_epoch: int = 8
    tolerance: float = 1e-3
    learning_rate: float = 1.0
    penalty: float = 25.0
    hash_bits: int = 18
    seed: int = DEFAULT_SEED
    rules: StoppingRules | None = StoppingRules()
    stop_on_convergence: bool = False

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "embedding_dim",
            "batch_size",
            "epochs",
            "steps_per_epoch",
            "hash_bits",
        )
        _require_positive(self, "tolerance", "learning_rate", "penalty")
