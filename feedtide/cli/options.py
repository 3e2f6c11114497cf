"""Command-line options and I/O helpers shared by several commands."""

import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators.lexicon import WORD_LIST_NAMES, Lexicon
from feedtide.sources.word_lists import read_lexicon

MAX_DISPLAY_ROWS = 20


def get_docstring_summary(obj: object) -> str:
    """Return the first line of an object's docstring with the markup removed."""
    return re.sub(r":\w+:(?=`)|`", "", obj.__doc__.splitlines()[0])


def positive_int(text: str) -> int:
    """Parse a positive integer, for use as an argparse ``type``."""
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def add_word_list_arguments(parser: ArgumentParser) -> None:
    """Add ``--stop-words``, ``--positive-words`` and ``--negative-words``."""
    group = parser.add_argument_group(
        "word lists", "text with one entry a line, or .parquet"
    )
    for name in WORD_LIST_NAMES:
        group.add_argument(f"--{name}-words", required=True, metavar="PATH")


def load_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    """Load the word lists specified by the options from :func:`add_word_list_arguments`."""
    return read_lexicon(
        spark, args.stop_words, args.positive_words, args.negative_words
    )


def write_or_show(df: DataFrame, output: str | None) -> None:
    """Write ``df`` to ``output`` as Parquet, or show its first rows if ``output`` is None."""
    if output is None:
        df.show(MAX_DISPLAY_ROWS, truncate=60)
    else:
        df.write.parquet(output)
