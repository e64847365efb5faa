"""Extract entities and top-N limits from questions, and correct unambiguous typos.

The extractors expect a single space on each side of every word and return matches in order of first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.functions.addresses import DOTTED_QUAD
from logtide.functions.periods import SPAN_PLACEHOLDER
from logtide.functions.times import MONTH_NAMES

# Natural-language aliases for the status classes.
CLASS_NAMES = {"redirects": "3xx", "client errors": "4xx", "server errors": "5xx"}

# Phrases that still match with one character missing. Short month names alone would cause false positives.
_TYPO_TOLERANT_PHRASES = [
    "today",
    "yesterday",
    "this week",
    "last week",
    "this month",
    "last month",
    *CLASS_NAMES,
]
_TYPO_TOLERANT_PHRASES += [
    month if len(month) > 5 else f"in {month}"
    for month in MONTH_NAMES
    if len(month) > 4
]

_OUTSIDE_PATH = r"(?<![^\s\d])(?<!/\S{0,200})"
_WORD_END = r"(?![^\s?!,.;])"
_MONTH = f"(?:{'|'.join(MONTH_NAMES)})"

# Map variants of entities and time expressions to their canonical form.
_NORMALIZATION_RULES = {
    r"\s+": " ",
    r"""(?<!\S)[("']+(/\S*?)[)"':?!,.;]*(?!\S)""": "$1",
    r"(?<!\S)([1-5])xx?": "$1xx ",
    rf"(?<!\S)informational{_WORD_END}": "1xx",
    rf"(?<!\S)success(?:ful|es){_WORD_END}": "2xx",
    **{
        rf"(?<!\S)(?:{month[:3]}|{month[:4]}){_WORD_END}": month
        for month in MONTH_NAMES
        if len(month) > 3
    },
    rf"(?<!\S)(\d\d?)(?:st|nd|rd|th)(?: of)?(?= {_MONTH})|({_MONTH} \d\d?)(?:st|nd|rd|th)": "$1$2",
    r"(?<!\S)([a-z]+)(\d{4}-)": "$1 $2",
    r"(?<!\S)(\d{4}-\d\d-\d\d[t ]\d\d:\d\d)(?![\d:])": "$1:00",
    r"(?<!\S)past(?= \d+ days)": "last",
    r"(?<!\S)between (\S+(?: \S+){0,2}) and ": "from $1 to ",
    r" (?:till|through) ": " until ",
    r"((?:^| )from \S+(?: \S+){0,2}|\d-\d\d?|:\d\dz?) until ": "$1 to ",
}

# Time expressions that the period parser does not support.
_VAGUE_TIMES = (
    r"now|tomorrow|tonight|night|morning|noon|afternoon|evening|weekend|(?:mon|tues|wednes|thurs|fri|satur|sun)day",
    r"next|past|prior|onwards?|except|excluding|(?:hour|minute|year|quarter)s?|weeks|months",
    r"\d+(?:st|nd|rd|th| ?[ap]m)|\d\d?:\d\d\S*|\d+[/.]\d+[/.]\d+|on \d+|(?:in|during) \d{4}",
    rf"(?<!{SPAN_PLACEHOLDER} )to {SPAN_PLACEHOLDER}",
)


def mentioned_paths(words: Column) -> Column:
    return _extract_whole_words(words, r"/\S*")


def mentioned_addresses(words: Column) -> Column:
    return _extract_whole_words(words, DOTTED_QUAD)


def mentioned_classes(words: Column) -> Column:
    """Extract status classes written as a class (``4xx``), a status code (404) or an alias in ``CLASS_NAMES``."""
    alias_map = F.create_map(
        *(F.lit(text) for entry in CLASS_NAMES.items() for text in entry)
    )

    def to_status_class(mention: Column) -> Column:
        return F.coalesce(
            alias_map[F.lower(mention)],
            F.concat(F.substring(mention, 1, 1), F.lit("xx")),
        )

    matches = _extract_whole_words(words, "|".join([r"[1-5](?:xx|\d\d)", *CLASS_NAMES]))
    return F.array_distinct(F.transform(matches, to_status_class))


def mentioned_number(words: Column) -> Column:
    """Extract the first all-digit token, as in "top 5", as a double so that numbers of any length can be compared."""
    return F.get(_extract_whole_words(words, r"\d+"), 0).cast("double")


def mentions_vague_time(words: Column) -> Column:
    return words.rlike(f"(?i) (?:{'|'.join(_VAGUE_TIMES)}) ")


def normalize_question(text: Column) -> Column:
    """Correct typos and normalize wording. All-caps input is lowercased, since its path casing is not meaningful."""
    text = F.when(text == F.upper(text), F.lower(text)).otherwise(text)
    for phrase in _TYPO_TOLERANT_PHRASES:
        variants = "|".join(
            [phrase, *(phrase[:i] + phrase[i + 1 :] for i in range(len(phrase)))]
        )
        text = F.regexp_replace(
            text,
            f"(?i)(?={variants}){_OUTSIDE_PATH}(?:{variants}){_WORD_END}",
            f" {phrase}",
        )
    for pattern, replacement in _NORMALIZATION_RULES.items():
        text = F.regexp_replace(text, f"(?i){pattern}", replacement)
    return text


def _extract_whole_words(words: Column, pattern: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(words, F.lit(f"(?i)(?<= )(?:{pattern})(?= )"), 0)
    )
