"""Preparing text for the training of language models: filtering, deduplicating, scoring and tokenizing it."""

from tonemill.llm.bpe import BpeCodec
from tonemill.llm.chat import audit_formatting, format_conversations
from tonemill.llm.collocations import (
    Phrasing,
    frequent_phrases,
    mine_collocations,
    top_collocations,
)
from tonemill.llm.decontamination import drop_contaminated, measure_contamination
from tonemill.llm.hard_negatives import Mining, mine_hard_negatives
from tonemill.llm.katz import KatzModel
from tonemill.llm.minhash import MinHashing
from tonemill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tonemill.llm.neighbours import CollisionHashing, measure_recall, nearest_neighbours
from tonemill.llm.phrase_index import PhraseIndex
from tonemill.llm.quality import QualityModel
from tonemill.llm.repeated_lines import drop_repeated_lines
from tonemill.llm.simhash import (
    SimHashing,
    drop_simhash_duplicates,
    find_simhash_groups,
)
from tonemill.llm.toxicity import ToxicityTagger
from tonemill.llm.url_filter import UrlRule, judge_urls

__all__ = [
    "BpeCodec",
    "CollisionHashing",
    "KatzModel",
    "MinHashing",
    "Mining",
    "PhraseIndex",
    "Phrasing",
    "QualityModel",
    "SimHashing",
    "ToxicityTagger",
    "UrlRule",
    "audit_formatting",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_repeated_lines",
    "drop_simhash_duplicates",
    "find_near_duplicates",
    "find_simhash_groups",
    "format_conversations",
    "frequent_phrases",
    "judge_urls",
    "measure_contamination",
    "measure_recall",
    "mine_collocations",
    "mine_hard_negatives",
    "nearest_neighbours",
    "top_collocations",
]
