"""Text patterns and token expressions (Java regular expressions, evaluated in the JVM)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Training tokenizer: runs of ASCII letters and digits after lower-casing.
ASCII_WORD = "[a-z0-9]+"
# Serving tokenizer: runs of Unicode letters, digits and '_', or one other non-space character.
WORD_OR_MARK = r"(?U)[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"
# Review words: runs of two or more Unicode letters, digits or '_'.
REVIEW_WORD = r"[\p{L}\p{N}_]{2,}"

# Noun suffix rules (ending, replacement), applied to words that end with the ending.
NOUN_SUFFIX_RULES = [
    ("s", ""), ("ses", "s"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
]


def ascii_words(text: Column) -> Column:
    """Lower-cased runs of a-z and 0-9; NULL text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(ASCII_WORD), 0)


def words_and_marks(text: Column) -> Column:
    """Runs of letters/digits/'_' and single other non-space characters, as written."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_OR_MARK), 0)


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of Unicode white space, without empty tokens."""
    return F.filter(F.split(text, r"(?U)\s+"), lambda t: t != F.lit(""))


def suffix_candidates(word: Column) -> Column:
    """Array of the forms the noun suffix rules make from ``word`` (NULL where a rule does not apply)."""
    forms = []
    for ending, repl in NOUN_SUFFIX_RULES:
        stem = F.substring(word, F.lit(1), F.length(word) - F.lit(len(ending)))
        forms.append(F.when(word.endswith(ending), F.concat(stem, F.lit(repl))))
    return F.array(*forms)


def inflected_forms(noun: Column) -> Column:
    """Array of the words that the noun suffix rules turn into ``noun``: :func:`suffix_candidates` backwards."""
    forms = []
    for ending, repl in NOUN_SUFFIX_RULES:
        stem = F.substring(noun, F.lit(1), F.length(noun) - F.lit(len(repl)))
        forms.append(F.when(noun.endswith(repl), F.concat(stem, F.lit(ending))))
    return F.array(*forms)
