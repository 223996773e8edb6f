"""Preparation of text corpora for language-model training: deduplication, filtering,
annotation, scoring, formatting, search, compression, sharding and mixing of documents."""

from peerlake.functions.shipping import ship_by_value

ship_by_value(__name__)
