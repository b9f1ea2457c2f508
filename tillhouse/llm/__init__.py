"""Corpus preparation for language-model training: filtering, deduplication, mixing and sharding."""

from tillhouse.session import ship_to_executors

ship_to_executors(__name__)
