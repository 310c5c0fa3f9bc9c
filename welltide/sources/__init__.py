"""Reading the raw feeds and the rule tables."""

from welltide.sources.feeds import (
    FEEDS, RULE_TABLES, REQUIRED_COLUMNS, Feeds, clean_header,
)

__all__ = ["FEEDS", "RULE_TABLES", "REQUIRED_COLUMNS", "Feeds", "clean_header"]
