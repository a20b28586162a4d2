"""A sharded n-gram language model with distributed training and scoring. Each shard is an Elias-Fano trie."""

from tunekin.llm.ngrams.corpus import EncodedCorpus, Vocabulary, encode_corpus
from tunekin.llm.ngrams.model import NgramModel, Smoothing, train_model

__all__ = [
    "EncodedCorpus",
    "NgramModel",
    "Smoothing",
    "Vocabulary",
    "encode_corpus",
    "train_model",
]
