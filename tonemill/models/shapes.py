"""Shapes (features and architecture) of the built-in iterative classifiers, with support for overrides."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

LOGISTIC = "logistic_regression"
# ModelShape fields that callers can override.
SHAPE_OPTIONS = ("phrase_widths", "hidden_units", "stretches")


@dataclass(frozen=True)
class ModelShape:
    """Input features and architecture of the classifier named ``model_type``. Unused options are ``None``.

    Features are n-grams of the sizes in ``phrase_widths`` (counts if ``counted``, otherwise binary) and
    word vectors pooled over ``stretches`` equal segments of the text. Setting ``hidden_units`` selects a
    multilayer perceptron, which only accepts word vectors; otherwise the model is a logistic regression.
    """

    model_type: str
    phrase_widths: tuple[int, ...] | None = None
    hidden_units: int | None = None
    stretches: int | None = None
    counted: bool = False

    def __post_init__(self) -> None:
        sizes = [
            size
            for size in (*(self.phrase_widths or ()), self.hidden_units, self.stretches)
            if size is not None
        ]
        if min(sizes, default=0) < 1 or not (self.phrase_widths or self.stretches):
            raise ValueError(
                f"A model needs phrase widths or stretches, and all its sizes must be positive: {self}"
            )
        if self.hidden_units and self.phrase_widths:
            raise ValueError(
                "A hidden layer takes pooled word vectors only, not phrases"
            )

    @classmethod
    def of(
        cls,
        model_type: str,
        name: str | None = None,
        phrase_widths: Iterable[int] | None = None,
        hidden_units: int | None = None,
        stretches: int | None = None,
    ) -> ModelShape:
        """Return the shape of a built-in model type with overrides applied, optionally renamed to ``name``."""
        if model_type not in BUILT_IN_SHAPES:
            raise ValueError(
                f"Only the model types {tuple(BUILT_IN_SHAPES)} have a shape, not {model_type!r}"
            )
        ngram_sizes = (
            None if phrase_widths is None else tuple(sorted(set(phrase_widths)))
        )
        base = BUILT_IN_SHAPES[model_type]
        options = dict(zip(SHAPE_OPTIONS, (ngram_sizes, hidden_units, stretches)))
        overrides = {
            option: value for option, value in options.items() if value is not None
        }
        if unsupported := [
            option for option in overrides if getattr(base, option) is None
        ]:
            raise ValueError(f"A {model_type} model has no {' or '.join(unsupported)}")
        return replace(base, model_type=name or model_type, **overrides)


BUILT_IN_SHAPES = {
    shape.model_type: shape
    for shape in (
        ModelShape(LOGISTIC, phrase_widths=(1,)),
        ModelShape("bag_of_words", phrase_widths=(1,), counted=True),
        ModelShape("ngram", phrase_widths=(1, 2, 3, 4, 5)),
        ModelShape("sequence", hidden_units=64, stretches=2),
        ModelShape("ensemble", phrase_widths=(1, 2, 3, 4, 5), stretches=2),
    )
}
