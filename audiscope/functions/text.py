"""Column functions for comment text: lower-casing, tokens and stop words.

All of them are built-in Spark expressions or ML feature transformers, so
they run inside the JVM and take part in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiscope.config import EXTRA_STOP_WORDS

# Split points of the default tokenizer: any character that is not an ASCII
# letter, ASCII digit or underscore (Java's \W without the Unicode flag).
NON_WORD = r"\W+"


def lowercase(text: Column | str) -> Column:
    """Lower-case by the locale-independent Unicode default mapping."""
    return F.lower(F.col(text) if isinstance(text, str) else text)


def tokenize(text: Column | str, pattern: str = NON_WORD, gaps: bool = True,
             to_lowercase: bool = True) -> Column:
    """Split text into tokens, keeping order and repeats.

    With ``gaps`` the pattern matches the separators and empty pieces are
    dropped; without it the pattern matches the tokens themselves.  The text
    is lower-cased first unless ``to_lowercase`` is off.  A null text gives
    a null array.
    """
    col = F.col(text) if isinstance(text, str) else text
    if to_lowercase:
        col = F.lower(col)
    if gaps:
        return F.filter(F.split(col, pattern), lambda t: t != F.lit(""))
    return F.regexp_extract_all(col, F.lit(pattern), 0)


def stop_words(extra: Iterable[str] = EXTRA_STOP_WORDS, language: str = "english") -> list[str]:
    """Spark ML's default stop list for ``language`` plus ``extra`` words."""
    words = list(StopWordsRemover.loadDefaultStopWords(language))
    seen = set(words)
    for word in extra:
        if word not in seen:
            words.append(word)
            seen.add(word)
    return words


def without_stop_words(tokens: Column | str, words: Iterable[str] | None = None) -> Column:
    """Tokens with stop words removed, ignoring case, order and repeats kept.

    A native higher-order filter: the word list becomes a hash-set lookup,
    and a null array stays null.
    """
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    listed = list(words) if words is not None else stop_words()
    return F.filter(col, lambda t: ~F.lower(t).isin(listed))


def remove_stop_words(df: DataFrame, input_col: str = "tokens", output_col: str = "terms",
                      words: Iterable[str] | None = None) -> DataFrame:
    """Add ``output_col``: the tokens of ``input_col`` without stop words."""
    return df.withColumn(output_col, without_stop_words(input_col, words))
