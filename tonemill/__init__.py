"""Sentiment analysis of labelled text on Apache Spark."""

import sys

from pyspark import cloudpickle

from tonemill.config import (
    Cleaning,
    CorpusColumns,
    Preparation,
    StoppingRules,
    Training,
)
from tonemill.models.feature_models import SuppliedModel
from tonemill.models.features import FeatureSpace
from tonemill.models.network import ForeignModel
from tonemill.models.network_export import NetworkExport
from tonemill.models.shapes import ModelShape
from tonemill.models.text_model import MODEL_TYPES, TextModel
from tonemill.models.word_vectors import WordVectors
from tonemill.operators.token_vectors import TokenVectors
from tonemill.operators.vocabulary import Vocabulary
from tonemill.plans.classify import classify_corpus
from tonemill.plans.cross_validation import cross_validate
from tonemill.plans.evaluate import evaluate_scores
from tonemill.plans.explore import explore_corpus
from tonemill.plans.ingest import ingest_files, ingest_uploads, load_corpus
from tonemill.plans.predict import (
    load_external_network,
    load_network,
    predict,
    score_with_networks,
    write_predictions,
)
from tonemill.plans.prepare import Dataset, prepare_dataset
from tonemill.plans.promotion import load_current, promote_best
from tonemill.plans.train import fit_baseline, train_model
from tonemill.sources.keyed import KeyedTables
from tonemill.sources.versions import read_published

__all__ = [
    "MODEL_TYPES",
    "Cleaning",
    "CorpusColumns",
    "Dataset",
    "FeatureSpace",
    "ForeignModel",
    "KeyedTables",
    "ModelShape",
    "NetworkExport",
    "Preparation",
    "StoppingRules",
    "SuppliedModel",
    "TextModel",
    "TokenVectors",
    "Training",
    "Vocabulary",
    "WordVectors",
    "classify_corpus",
    "cross_validate",
    "evaluate_scores",
    "explore_corpus",
    "fit_baseline",
    "ingest_files",
    "ingest_uploads",
    "load_corpus",
    "load_current",
    "load_external_network",
    "load_network",
    "predict",
    "prepare_dataset",
    "promote_best",
    "read_published",
    "score_with_networks",
    "train_model",
    "write_predictions",
]

# Pickle functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
