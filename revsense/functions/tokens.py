"""Tokenisation and stop-word removal, shared by features, models and reports.

Both steps use Spark ML transformers so that training, batch scoring and
streaming scoring split text identically: lower-case, split at every single
whitespace character (space, tab, LF, VT, FF, CR), keep empty tokens from
leading or repeated separators and drop trailing ones.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame

# Locale used to compare tokens with stop words, ignoring case.
STOP_WORD_LOCALE = "en_US"


def english_stop_words() -> list[str]:
    """Spark's 181-word English list (includes no, nor, not, don't, it's)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenizer(input_col: str = "text", output_col: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(input_col: str = "words", output_col: str = "filtered",
                      stop_words: list[str] | None = None) -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=stop_words if stop_words is not None else english_stop_words(),
                            caseSensitive=False, locale=STOP_WORD_LOCALE)


def tokenize(df: DataFrame, input_col: str = "text", output_col: str = "words") -> DataFrame:
    """Add the token array of ``input_col``; the input must not be null."""
    return tokenizer(input_col, output_col).transform(df)


def remove_stop_words(df: DataFrame, input_col: str = "words",
                      output_col: str = "filtered") -> DataFrame:
    """Add the tokens without English stop words; order and repeats stay."""
    return stop_word_remover(input_col, output_col).transform(df)
